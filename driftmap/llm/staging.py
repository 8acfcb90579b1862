"""Materialize expensive intermediate results and clean up their shuffle files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftmap.scratch import new_scratch_path
from driftmap.session import settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows can be megabytes wide, so the Parquet writer must check the page size from the first row.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet, by default in the shared scratch directory, and read it back.

    Spark deletes the step's shuffle files as soon as the write completes. Otherwise they would remain
    until garbage collection, and disk usage would grow with each step of the job.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    with settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def num_partitions_for(total_size: int | None, partition_size: int) -> int:
    """Return ``ceil(total_size / partition_size)``, or 1 if ``total_size`` is zero or None."""
    return max(1, -(-(total_size or 0) // partition_size))
