"""Join, ranking and deduplication helpers that preserve parallelism under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from driftmap.scratch import checkpoint

# Target maximum number of right-side rows per key in each salt bucket (tile) of ``join_tiled``.
TILE_ROWS = 1000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(
        union_all(dfs[midpoint:]), allowMissingColumns=True
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by ``order_cols``, along with any additional aggregates."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_last")
    return (
        rows.groupBy(*keys)
        .agg(latest_row, *aggregates)
        .select("*", "_last.*")
        .drop("_last")
    )


def drop_superseded_rows(
    rows: DataFrame,
    existing_rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Keep rows that have a new key or sort after the existing row for their key. Assumes keys are unique."""
    existing_sort_keys = existing_rows.select(*keys, struct(*order_cols).alias("_held"))
    is_newer = col("_held").isNull() | (struct(*order_cols) > col("_held"))
    return (
        rows.join(existing_sort_keys, list(keys), "left").filter(is_newer).drop("_held")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits skewed
    partitions, but only if both sides come directly from a shuffle and no downstream step reuses the
    partitioning; a lookup aggregated by the join keys prevents this. Adding a derived join key
    guarantees both conditions.
    """
    key_hash = F.hash(*keys)
    left = rows.withColumn("_route", key_hash)
    right = lookup.withColumn("_route", key_hash)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def join_tiled(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a salted inner join on keys that may be skewed on both sides.

    Spark detects skew by input size, so it misses small inputs that produce very large outputs. For each
    skewed key, the right rows are salted into buckets (tiles) and the left rows are replicated to every bucket.
    """
    skewed_keys = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .filter(col("_tiles") > 1)
    )
    num_buckets = coalesce("_tiles", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_lookup(df, skewed_keys, keys, "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
        )

    replicated_left = add_salt(left, explode(sequence(lit(0), num_buckets - 1)))
    salted_right = add_salt(right, pmod(xxhash64(*right.columns), num_buckets))
    return replicated_left.join(salted_right, [*keys, "_tile"]).drop("_tile")


def with_dense_rank(
    rows: DataFrame, rank_col: str, group_cols: Sequence[str], *order_cols: Column
) -> DataFrame:
    """Add a 1-based dense rank within each group, ordered by ``order_cols`` ascending with nulls first.

    A plain window would sort each group in a single task. Instead, the distinct values are range-partitioned,
    numbered within each partition, and offset by the row counts of the preceding partitions.
    ``rows`` is read twice.
    """
    keyed_rows = rows.withColumn("_key", struct(*order_cols))
    # Checkpoint to fix the sampled range boundaries, which could change on recomputation.
    sorted_keys = checkpoint(
        keyed_rows.select(*group_cols, "_key")
        .distinct()
        .orderBy(*group_cols, "_key")
        .withColumns(
            {"_range": spark_partition_id(), "_number": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        sorted_keys.groupBy(*group_cols, "_range")
        .agg(count("*").alias("_size"), F.max("_number").alias("_last"))
        .select(
            *group_cols, "_range", (cumulative_count - col("_last")).alias("_shift")
        )
    )
    rank = (col("_number") + col("_shift")).cast("int").alias(rank_col)
    ranks = sorted_keys.join(offsets, [*group_cols, "_range"]).select(
        *group_cols, "_key", rank
    )
    return join_lookup(keyed_rows, ranks, [*group_cols, "_key"]).drop("_key")
