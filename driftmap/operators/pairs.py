"""Row pairing and change detection shared by all diffs.

A *sides* DataFrame contains rows from both versions, distinguished by ``is_new``. A *pairs* DataFrame has
one row per key, with each side's values in the ``new`` and ``old`` structs; a missing side is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    raise_error,
    struct,
    when,
    xxhash64,
)

from driftmap.functions.changes import select_flagged_names, classify_row_change


def latest_per_side(value: Column, order_col: Column) -> list[Column]:
    """Return ``new`` and ``old`` aggregates that select each side's latest value, or null if it has no rows.

    Grouping both sides together removes superseded rows and replaces a full outer join, using a single
    shuffle with partial aggregation.
    """
    return [
        max_by(value, when(col("is_new"), order_col)).alias("new"),
        max_by(value, when(~col("is_new"), order_col)).alias("old"),
    ]


def pair_adjacent_versions(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Pair rows by key across adjacent versions of a database, using one sort and shuffling each row once.

    The nullable ``previous_version_no`` and ``next_version_no`` columns identify the versions each row is
    compared with. If a key has several rows in one version, the last by ``order_cols`` is kept.
    """
    version_cols = ["previous_version_no", "version_no", "next_version_no"]
    previous_version, version, next_version = map(col, version_cols)
    partition_cols = ["database_id", *keys]
    # Lead with a hash: names often share a prefix, and Spark sorts fastest when the first key has few ties.
    window = Window.partitionBy("_owner", *partition_cols).orderBy(version, *order_cols)
    lag_version = lag(version).over(window)
    lead_version = lead(version).over(window)
    value = struct(
        *[name for name in df.columns if name not in (*partition_cols, *version_cols)]
    )
    overlap_error = raise_error(
        lit("Comparisons that overlap in time cannot be paired along a history")
    )
    old = when(lag_version == previous_version, lag("own").over(window)).when(
        lag_version > previous_version, overlap_error
    )
    paired = (
        df.select(
            *partition_cols,
            *version_cols,
            *order_cols,
            value.alias("own"),
            xxhash64(*partition_cols).alias("_owner"),
        )
        .withColumn("_later", lead_version)
        .filter(~col("_later").eqNullSafe(version))
        .select(
            *partition_cols,
            *version_cols,
            "own",
            old.alias("old"),
            (next_version.isNotNull() & ~lead_version.eqNullSafe(next_version)).alias(
                "ends"
            ),
        )
    )
    is_deleted = col("is_gone")
    return (
        paired.withColumn("is_gone", explode(lit([False, True])))
        .filter(when(is_deleted, col("ends")).otherwise(previous_version.isNotNull()))
        .select(
            "database_id",
            when(is_deleted, next_version).otherwise(version).alias("version_no"),
            col("database_id").alias("previous_database_id"),
            when(is_deleted, version)
            .otherwise(previous_version)
            .alias("previous_version_no"),
            *keys,
            when(~is_deleted, col("own")).alias("new"),
            when(is_deleted, col("own")).otherwise(col("old")).alias("old"),
        )
    )


def on_one_side_only(sides: DataFrame) -> DataFrame:
    """Return the distinct ``assign_sides`` rows found on only one side of a comparison (symmetric difference)."""
    return (
        sides.groupBy(*[name for name in sides.columns if name != "is_new"])
        .agg(bool_and("is_new").alias("is_new"), bool_or("is_new").alias("_in_new"))
        .filter(col("is_new") == col("_in_new"))
        .drop("_in_new")
    )


def is_matched() -> Column:
    """Return whether both sides of a pair are present."""
    return col("new").isNotNull() & col("old").isNotNull()


def newest(field: str) -> Column:
    """Return ``field`` from ``new``, even if null, falling back to ``old`` only when the new side is missing."""
    return when(col("new").isNotNull(), col("new")[field]).otherwise(col("old")[field])


def with_differences(pairs: DataFrame, tests: Mapping[str, Column]) -> DataFrame:
    """Add ``changed`` (the names of the ``tests`` that are true for a matched pair) and ``action``."""
    return with_change_status(pairs, select_flagged_names(tests))


def with_change_status(pairs: DataFrame, changed_names: Column) -> DataFrame:
    """Add ``changed`` (the ``changed_names`` array for matched pairs, otherwise null) and ``action``."""
    return pairs.withColumn("changed", when(is_matched(), changed_names)).withColumn(
        "action", classify_row_change(col("new"), col("old"), col("changed"))
    )
