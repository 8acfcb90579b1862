"""Cardinality and similarity estimates for column definitions, using bounded-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    try_divide,
)

from driftmap.operators.pairs import latest_per_side
from driftmap.operators.snapshots import get_latest_documents
from driftmap.operators.versions import COMPARISON_KEY_COLS, assign_sides
from driftmap.schemas import VERSION_KEY_COLS

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

# Retain the 2^10 smallest hashes per version (8 KB). Results are exact up to that many definitions;
# beyond that, the similarity estimate has a standard error of at most 0.016.
THETA_LG_NOM_ENTRIES = 10


def estimate_distinct_definitions_by_month(documents_df: DataFrame) -> DataFrame:
    """Count hashes per ingestion month and estimate the monthly and cumulative distinct counts."""
    monthly_df = (
        documents_df.select(
            "write_id",
            trunc(col("written_at").cast("date"), "month").alias("month_start"),
            _non_empty_hashes(),
        )
        .dropDuplicates(["write_id"])
        .select("month_start", explode("hashes").alias("hash"))
        .groupBy("month_start")
        .agg(
            count("*").alias("record_count"),
            hll_sketch_agg("hash", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    # The unpartitioned window is safe: it receives one sketch per month regardless of store size.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return monthly_df.select(
        "month_start",
        "record_count",
        hll_sketch_estimate("sketch").alias("month_definitions"),
        hll_sketch_estimate(cumulative_sketch).alias("total_definitions"),
    )


def build_version_signatures(documents_df: DataFrame) -> DataFrame:
    """Build one theta sketch per version from the column hashes in its latest documents."""
    return (
        get_latest_documents(
            documents_df.select(
                "write_id", *VERSION_KEY_COLS, "file_name", _non_empty_hashes()
            )
        )
        .select(*VERSION_KEY_COLS, explode_outer("hashes").alias("hash"))
        .groupBy(*VERSION_KEY_COLS)
        .agg(theta_sketch_agg("hash", THETA_LG_NOM_ENTRIES).alias("signature"))
    )


def estimate_similarity(
    signatures_df: DataFrame, comparisons_df: DataFrame
) -> DataFrame:
    """Estimate the Jaccard similarity of each comparison's two sides using only their signatures."""
    # Size the union to hold both sketches so it samples at the same rate as the intersection.
    union_size = theta_sketch_estimate(
        theta_union("new", "old", THETA_LG_NOM_ENTRIES + 2)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("new", "old"))
    return (
        assign_sides(signatures_df, comparisons_df)
        .groupBy(*COMPARISON_KEY_COLS)
        .agg(*latest_per_side(col("signature"), lit(0)))
        .select(
            *VERSION_KEY_COLS,
            "previous_version_no",
            coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                "similarity"
            ),
        )
    )


def _non_empty_hashes() -> Column:
    return F.filter(
        "column_list.sha256_hash", lambda stored_hash: stored_hash != ""
    ).alias("hashes")
