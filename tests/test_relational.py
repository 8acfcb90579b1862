"""Tests for skew-resistant operators, with Spark configured to use large-data plans on small inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, xxhash64

from driftmap.operators.bloom import BloomFilter
from driftmap.operators.relational import (
    join_lookup,
    join_tiled,
    latest_per_key,
    with_dense_rank,
)
from tests.builders import make_dataframe
from tests.oracle import assert_same_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (None, 1, "a"), (None, 1, "a")]
    df = make_dataframe(spark, rows, "k INT, n INT, v STRING")
    assert_same_rows(latest_per_key(df, ["k"], ["n"]), [(1, 2, None), (None, 1, "a")])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_with_own_aggregate_uses_aqe_skew_join(spark, configure, how):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    configure(NO_BROADCAST | MANY_PARTITIONS | low_skew_thresholds)
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key.alias("k"), xxhash64("id").alias("v")
    )
    lookup_df = df.groupBy("k").count().filter("count > 1 OR k % 3 = 0")
    joined_df = join_lookup(df, lookup_df, ["k"], how)
    result_df = joined_df.groupBy("k").agg(*[F.max(name) for name in joined_df.columns])
    result_df.collect()
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_returns_each_pair_once(spark):
    left = [
        (key, n)
        for key, size in [(1, 9), (2, 1), (3, 2), (None, 2)]
        for n in range(size)
    ]
    right = [
        (key, n // 2)
        for key, size in [(1, 11), (2, 4), (4, 1), (None, 5)]
        for n in range(size)
    ]
    joined_df = join_tiled(
        make_dataframe(spark, left, "k INT, a INT"),
        make_dataframe(spark, right, "k INT, b INT"),
        ["k"],
        3,
    )
    pairs = itertools.product(left, right)
    assert_same_rows(
        joined_df,
        [(k, a, b) for (k, a), (right_k, b) in pairs if k is not None and k == right_k],
    )


def test_dense_rank_is_continuous_across_partitions(spark, configure):
    configure(NO_BROADCAST | MANY_PARTITIONS)
    choice = random.Random(1).choice
    rows = [
        (choice([1, 1, 1, 2, 3]), choice([None, *range(30)]), choice([None, "a", "b"]))
        for _ in range(600)
    ]

    def sort_key(row):
        return [(value is not None, value or type(value)()) for value in row[1:]]

    sorted_rows = {
        group: sorted({row for row in rows if row[0] == group}, key=sort_key)
        for group in (1, 2, 3)
    }
    ranked_df = with_dense_rank(
        make_dataframe(spark, rows, "g INT, a INT, b STRING"),
        "r",
        ["g"],
        col("a"),
        col("b"),
    )
    assert_same_rows(
        ranked_df, [(*row, sorted_rows[row[0]].index(row) + 1) for row in rows]
    )


@pytest.mark.parametrize("max_bytes, most_others", [(1 << 20, 2_000), (64, 200_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, most_others):
    bloom = BloomFilter(spark.range(50_000).select(xxhash64("id")), 50_000, max_bytes)
    matched_df = spark.range(250_000).filter(bloom.might_contain(xxhash64("id")))
    true_positives, false_positives = matched_df.agg(
        count_if(col("id") < 50_000), count_if(col("id") >= 50_000)
    ).first()
    assert true_positives == 50_000 and false_positives <= most_others
