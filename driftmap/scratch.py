"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from driftmap.files import temporary_folder
from driftmap.session import settings

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temp_folder: ContextVar[str | None] = ContextVar("disposable_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is used until the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder all executors can reach."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="driftmap-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{_temp_folder.get() or get_shared_folder(spark)}/driftmap-{uuid.uuid4().hex}"
    )


@contextmanager
def disposable_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit.

    DataFrames that read them must be consumed inside the block.
    """
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _temp_folder.set(folder)
        try:
            yield
        finally:
            _temp_folder.reset(token)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each action's shuffle files when the action ends.

    Otherwise they remain until garbage collection and accumulate on disk across a job's steps.
    """
    return settings(
        spark,
        (
            {}
            if spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY) == "true"
            else {_SHUFFLE_CLEANUP_CONF_KEY: "true"}
        ),
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, using ``spark`` if given.

    This costs slightly more than a checkpoint, but enables column pruning downstream
    and gives the planner accurate size statistics for choosing a join strategy.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def save_with_metrics(
    rows: DataFrame, *aggregates: Column, save: Callable[[DataFrame], DataFrame] = stage
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Save ``rows`` and return the saved DataFrame followed by the value of each aggregate.

    The aggregates are observed during the write, so counts and checks do not trigger an extra Spark job.
    """
    observation = Observation()
    metrics = [
        aggregate.alias(f"measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    return save(rows.observe(observation, *metrics)), *observation.get.values()
