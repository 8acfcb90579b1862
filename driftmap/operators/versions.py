"""Select the version pairs to compare.

A *comparison* identifies its new side by ``database_id`` and ``version_no`` and its old side by
``previous_database_id`` and ``previous_version_no``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from driftmap.operators.relational import join_lookup
from driftmap.schemas import VERSION_KEY_COLS

COMPARISON_KEY_COLS = [*VERSION_KEY_COLS, "previous_database_id", "previous_version_no"]
SOURCE_VERSION_COLS = ["_database", "_version"]


def placeholder_version(is_new: bool) -> list[Column]:
    """Return version key columns for an input without ids: database 0, version 1 (old) or 2 (new)."""
    return [
        lit(0).cast("bigint").alias("database_id"),
        lit(2 if is_new else 1).alias("version_no"),
    ]


def build_version_sequence(rows: DataFrame) -> DataFrame:
    """Return each distinct version in ``rows`` with its ``previous_version_no`` and ``next_version_no``."""
    version_window = Window.partitionBy("database_id").orderBy("version_no")
    return (
        rows.select(*VERSION_KEY_COLS)
        .distinct()
        .select(
            *VERSION_KEY_COLS,
            lag("version_no").over(version_window).alias("previous_version_no"),
            lead("version_no").over(version_window).alias("next_version_no"),
        )
    )


def get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the highest version number for each database in ``rows``."""
    return rows.groupBy("database_id").agg(F.max("version_no").alias("version_no"))


def successive_comparisons(rows: DataFrame) -> DataFrame:
    """Pair each version in ``rows`` with the previous version of the same database."""
    return to_same_database_comparisons(
        build_version_sequence(rows).filter(col("previous_version_no").isNotNull())
    )


def comparisons_between(
    rows: DataFrame, version_registry: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Pair each database's latest extracted version as of ``end`` with its latest as of ``start``."""

    def version_as_of(cutoff: datetime) -> Column:
        is_within_cutoff = col("extracted_at") <= lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        return max_by(
            "version_no", when(is_within_cutoff, struct("extracted_at", "version_no"))
        )

    return to_same_database_comparisons(
        version_registry.join(
            rows.select(*VERSION_KEY_COLS).distinct(), VERSION_KEY_COLS, "left_semi"
        )
        .groupBy("database_id")
        .agg(
            version_as_of(end).alias("version_no"),
            version_as_of(start).alias("previous_version_no"),
        )
        .filter(col("version_no") != col("previous_version_no"))
    )


def baseline_comparisons(rows: DataFrame, version_registry: DataFrame) -> DataFrame:
    """Pair each copied database with the baseline it was copied from, using the latest version of both."""
    latest_versions = get_latest_versions(rows)
    copies = latest_versions.join(version_registry, VERSION_KEY_COLS).withColumnRenamed(
        "baseline_id", "previous_database_id"
    )
    baselines = latest_versions.withColumnsRenamed(
        {name: f"previous_{name}" for name in VERSION_KEY_COLS}
    )
    return join_lookup(copies, baselines, ["previous_database_id"]).select(
        *COMPARISON_KEY_COLS
    )


def get_compared_versions(comparisons: DataFrame) -> DataFrame:
    """Return the versions on both sides of the comparisons. The result may contain duplicates."""
    return comparisons.select(*VERSION_KEY_COLS).union(
        comparisons.select(*COMPARISON_KEY_COLS[len(VERSION_KEY_COLS) :])
    )


def filter_comparisons_by_versions(
    versions: DataFrame, comparisons: DataFrame
) -> DataFrame:
    """Return the comparisons whose old or new side is in ``versions``."""
    return (
        assign_sides(versions.select(*VERSION_KEY_COLS).distinct(), comparisons)
        .select(*COMPARISON_KEY_COLS)
        .distinct()
    )


def source_version(database_col: str, version_col: str) -> list[Column]:
    """Alias two columns as ``SOURCE_VERSION_COLS``, the join key used to look up a version's rows."""
    return [
        col(name).alias(alias)
        for name, alias in zip((database_col, version_col), SOURCE_VERSION_COLS)
    ]


def explode_comparison_sides(comparisons: DataFrame) -> DataFrame:
    """Explode each comparison into one row per side, with ``SOURCE_VERSION_COLS`` and an ``is_new`` flag."""
    new_cols = source_version(*VERSION_KEY_COLS)
    old_cols = source_version(*COMPARISON_KEY_COLS[len(VERSION_KEY_COLS) :])
    side_structs = [
        struct(*side_cols, lit(side_cols is new_cols).alias("is_new"))
        for side_cols in (new_cols, old_cols)
    ]
    return comparisons.select(*COMPARISON_KEY_COLS, inline(array(*side_structs)))


def assign_sides(rows: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Join each row to every comparison that includes its version, and flag its side with ``is_new``.

    The four comparison key columns replace the row's own version key.
    """
    return join_lookup(
        rename_version_to_source(rows),
        explode_comparison_sides(comparisons),
        SOURCE_VERSION_COLS,
    ).drop(*SOURCE_VERSION_COLS)


def rename_version_to_source(rows: DataFrame) -> DataFrame:
    """Rename the version key columns to ``SOURCE_VERSION_COLS``."""
    return rows.withColumnsRenamed(dict(zip(VERSION_KEY_COLS, SOURCE_VERSION_COLS)))


def to_same_database_comparisons(version_pairs: DataFrame) -> DataFrame:
    """Convert versions with a ``previous_version_no`` into comparisons within the same database."""
    return version_pairs.withColumn("previous_database_id", col("database_id")).select(
        *COMPARISON_KEY_COLS
    )
