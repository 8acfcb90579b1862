"""Maintenance jobs for store retention and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftmap.sources.ingestion import snapshot_store
from driftmap.sources.output import OutputFolder
from driftmap.sources.retention import retain_snapshots


def snapshot_store_retention(
    spark: SparkSession, output_dir: str, keep: int = 2
) -> DataFrame:
    """Compact the ``snapshots`` store to the current documents of each database's latest ``keep`` versions.

    Returns per-version statistics before and after compaction. Superseded files from earlier runs are
    listed in the store's ``removable`` table rather than deleted, since readers may still be using them.
    """
    return retain_snapshots(snapshot_store(OutputFolder(spark, output_dir)), keep)
