"""Spark session configuration and execution helpers for the jobs."""

from __future__ import annotations

import contextvars
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    # Joins skewed by a very large database or a heavily referenced table rely on AQE to split partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Graph algorithms checkpoint as they iterate; let Spark clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs run the same plans repeatedly; these let Spark reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # The first lower() would stall each executor for seconds while ICU maps the case of every code point.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site for every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A task can sort this many column records or log rows in about 150 MB, without spilling to disk.
ROWS_PER_SORT = 100_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("driftmap").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession) -> int:
    """Return the shuffle partition count, used as the parallelism for small but compute-heavy inputs."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sort_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed to sort ``rows`` rows in memory, at least ``task_count``."""
    return max(task_count(spark), math.ceil(rows / ROWS_PER_SORT))


def foreach_arrow_partition(
    rows: DataFrame, func: Callable[[Iterator], Iterator]
) -> None:
    """Run a generator function on each partition's Arrow batches for its side effects only."""
    rows.mapInArrow(func, rows.schema).write.format("noop").mode("append").save()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that one action's stragglers overlap with the next action.

    Returns the results in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
