"""Publish a run's reports atomically.

Reports are written to a hidden staging folder and moved to their final paths once all are complete. A single
move then commits them: the comparison manifest goes to ``finished_reports/<first report>``. The manifest
includes comparisons that produced no rows. ``_SUCCESS`` markers are written only after the commit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from driftmap.files import (
    create_file,
    exists,
    literally,
    move,
    list_directory,
    temporary_folder,
)
from driftmap.functions.text import EXACT_TIMESTAMP_FORMAT
from driftmap.schemas import VERSION_KEY_COLS, VERSION_FIELDS
from driftmap.sources.output import OutputFolder

COMMIT_FOLDER = "finished_reports"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": EXACT_TIMESTAMP_FORMAT,
}

_SUCCESS = "_SUCCESS"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class ReportSet:
    """Reports awaiting commit. Each is staged at ``pending(name)`` and published to ``paths[name]``."""

    def __init__(
        self, spark: SparkSession, hidden_folder: str, run_time: datetime | None
    ):
        self.spark = spark
        self.hidden_folder = hidden_folder
        self.stamp = f"{run_time or datetime.now():%Y%m%d_%H%M%S}"
        self.paths: dict[str, str] = {}

    def pending(self, name: str) -> str:
        """Return the staging path for a report or intermediate output, valid until the set is published."""
        return f"{self.hidden_folder}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        """Write a report as quoted CSV part files."""
        df.write.options(
            quoteAll=True, **CSV_OPTIONS, **_NO_SUCCESS_MARKER_OPTIONS
        ).csv(self.pending(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as Parquet. The returned DataFrame is readable only until the set is published."""
        df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(self.pending(name))
        return self.spark.read.schema(df.schema).parquet(literally(self.pending(name)))


@contextmanager
def report_set(
    output: OutputFolder,
    names: Sequence[str],
    run_time: datetime | None = None,
    comparisons: DataFrame | None = None,
) -> Iterator[ReportSet]:
    """Publish the named reports as ``<name>_<yyyyMMdd_HHmmss>`` if the ``with`` block writing them succeeds.

    Reports are never overwritten. If a run time is reused, such as on a retry, all of the run's reports go
    to the first available ``attempt-<n>`` subfolder. Without ``comparisons``, the commit marker is an empty file.
    """
    spark = output.spark
    with temporary_folder(spark, output.path, "_pending") as hidden_folder:
        reports = ReportSet(spark, hidden_folder, run_time)
        yield reports
        if comparisons is None:
            create_file(spark, reports.pending(COMMIT_FOLDER))
        else:
            reports.write(COMMIT_FOLDER, comparisons)

        timestamped_names = {name: f"{name}_{reports.stamp}" for name in names}
        retry_folders = (
            f"{output.path}/attempt-{attempt}" for attempt in itertools.count(2)
        )
        candidates = itertools.chain([output.path], retry_folders)
        target_folder = next(
            folder
            for folder in candidates
            if set(timestamped_names.values()).isdisjoint(list_directory(spark, folder))
        )
        reports.paths = {
            name: f"{target_folder}/{timestamped_names[name]}" for name in names
        }
        for name, path in reports.paths.items():
            move(spark, reports.pending(name), path)
        move(
            spark, reports.pending(COMMIT_FOLDER), _commit_path(reports.paths[names[0]])
        )
        for path in reports.paths.values():
            create_file(spark, f"{path}/{_SUCCESS}")


def is_committed(spark: SparkSession, report: str) -> bool:
    """Return whether the set starting with ``report`` was committed, even if it was later copied elsewhere."""
    return exists(spark, f"{report}/{_SUCCESS}") or exists(spark, _commit_path(report))


def read_comparison_manifest(spark: SparkSession, report: str) -> DataFrame | None:
    """Return each comparison's newer version for the set starting with ``report``, or None without a manifest."""
    if not exists(spark, _commit_path(report)):
        return None
    return (
        spark.read.schema(VERSION_FIELDS)
        .options(**CSV_OPTIONS)
        .csv(_commit_path(report))
        .select(*VERSION_KEY_COLS)
    )


def _commit_path(report: str) -> str:
    folder, _, name = report.rpartition("/")
    return f"{folder}/{COMMIT_FOLDER}/{name}"
