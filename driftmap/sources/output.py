"""Manage the output folder for a job's stores and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftmap.errors import RejectedInputError
from driftmap.scratch import new_scratch_path
from driftmap.sources.store import KeyedParquetStore

_MAX_ERROR_EXAMPLES = 5


class OutputFolder:
    """A job's output folder. Defaults to a new scratch folder if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark)

    def store(
        self, name: str, key_cols: Sequence[str], schema: str | None = None
    ) -> KeyedParquetStore:
        """Return the named store in this folder."""
        return KeyedParquetStore(self.spark, f"{self.path}/{name}", key_cols, schema)

    def save(
        self,
        name: str,
        key_cols: Sequence[str],
        df: DataFrame,
        scope: DataFrame | None = None,
    ) -> DataFrame:
        """Replace rows by key using ``KeyedParquetStore.replace`` and return the written rows."""
        store = self.store(name, key_cols)
        store.replace(df, scope)
        return store.last_written()


def fail_on_rejects(rejects: DataFrame) -> None:
    """Fail a strict run if there are rejects, reporting a few examples without their ``line_text``."""
    examples = rejects.drop("line_text").take(_MAX_ERROR_EXAMPLES)
    if examples:
        formatted_examples = "; ".join(str(row.asDict()) for row in examples)
        raise RejectedInputError(
            f"{rejects.count()} problems in the input, among them: {formatted_examples}"
        )
