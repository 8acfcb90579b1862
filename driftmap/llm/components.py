"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, posexplode, when

from driftmap.llm.staging import settle
from driftmap.operators.relational import join_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``leader``.

    The result has the same two columns and omits the root of each component. The edge count never grows,
    and high-degree nodes only appear in partial aggregations or as skewed join keys that Spark can split.
    The number of iterations grows with the logarithm of the component size.
    """
    edges = settle(edges.select("node", "leader").distinct())
    while not _is_star_forest(edges):
        edges = settle(_small_star(_large_star(edges)).distinct())
    return edges


def _join_min_neighbor(edges: DataFrame, join_key: str, how: str) -> DataFrame:
    min_neighbors = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("leader").alias("lowest")
    )
    return join_lookup(edges, min_neighbors, [join_key], how)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each node's parent (``leader``) with that parent's smallest parent, if it has one."""
    joined = _join_min_neighbor(edges, "leader", "left")
    return joined.select("node", coalesce("lowest", "leader").alias("leader"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and link its other parents to that one."""
    child = when(col("leader") == col("lowest"), col("node")).otherwise(col("leader"))
    return (
        _join_min_neighbor(edges, "node", "inner")
        .select(child, "lowest")
        .toDF("node", "leader")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and every parent is a root."""
    endpoints = edges.select(posexplode(array("node", "leader")).alias("leads", "id"))
    star_count = (F.sum(1 - col("leads")) + F.max("leads")).alias("ties")
    return endpoints.groupBy("id").agg(star_count).filter(col("ties") > 1).count() == 0
