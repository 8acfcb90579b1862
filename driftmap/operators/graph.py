"""Graph algorithms implemented as joins and aggregations over the graphs of all versions at once.

*Edges* have a version, a ``child`` and a ``parent``. *Links* are edges oriented for traversal,
from ``node`` to ``neighbor``; their remaining columns identify the graph they belong to.

No graph is ever collected into a single task. Each hop is a join that Spark can split on skewed
(high-degree) nodes, followed by an aggregation with a map-side combine. Loops run until convergence
with no depth limit, and checkpoint their state to the shared scratch directory every few hops.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
)

from driftmap.operators.relational import join_lookup, union_all
from driftmap.schemas import VERSION_KEY_COLS
from driftmap.scratch import checkpoint, save_with_metrics, stage

EDGE_KEY = [*VERSION_KEY_COLS, "child", "parent"]
NODE_KEY = [*VERSION_KEY_COLS, "node"]

# Number of hops planned as a single Spark job between checkpoints.
HOPS_PER_PASS = 4

# Prune links that are no longer needed at this interval, so later passes process only the few deep graphs.
PASSES_BEFORE_NARROWING = 5


def child_to_parent_links(edges: DataFrame) -> DataFrame:
    """Return links from each child to its parents."""
    return edges.select(*EDGE_KEY).toDF(*NODE_KEY, "neighbor")


def parent_to_child_links(edges: DataFrame) -> DataFrame:
    """Return links from each parent to its children."""
    return edges.select(*VERSION_KEY_COLS, "parent", "child").toDF(
        *NODE_KEY, "neighbor"
    )


def with_endpoint_values(
    edges: DataFrame, nodes: DataFrame, value_col: str, how: str = "inner"
) -> DataFrame:
    """Join a column of ``nodes`` to both edge endpoints, as ``child_<value_col>`` and ``parent_<value_col>``."""
    for endpoint in ("child", "parent"):
        values = nodes.select(*NODE_KEY, value_col).toDF(
            *VERSION_KEY_COLS, endpoint, f"{endpoint}_{value_col}"
        )
        edges = join_lookup(edges, values, [*VERSION_KEY_COLS, endpoint], how)
    return edges


def layers(edges: DataFrame) -> DataFrame:
    """Compute the topological ``level`` of each node in ``edges``: 1 plus its longest ancestor chain length.

    The level is null for nodes in a cycle and their descendants. Each pass resolves the next few levels.
    """
    links = stage(_with_self_loops(parent_to_child_links(edges)))
    not_self_loop = col("neighbor") != col("node")
    remaining = links.filter(~not_self_loop).select(*NODE_KEY)
    resolved = []
    for pass_no in itertools.count(1):
        depths = remaining.withColumn("depth", lit(0))
        for _ in range(HOPS_PER_PASS):
            messages = join_lookup(depths, links, NODE_KEY).groupBy(
                *VERSION_KEY_COLS, col("neighbor").alias("node")
            )
            depths = messages.agg(
                F.max(col("depth") + not_self_loop.cast("int")).alias("depth")
            )
        depths, last_level_count = save_with_metrics(
            depths, count_if(col("depth") == HOPS_PER_PASS - 1)
        )
        level = (col("depth") + HOPS_PER_PASS * len(resolved) + 1).alias("level")
        resolved.append(
            depths.filter(col("depth") < HOPS_PER_PASS).select(*NODE_KEY, level)
        )
        remaining = depths.filter(col("depth") == HOPS_PER_PASS).select(*NODE_KEY)
        # Levels are contiguous, so any node remaining after an empty level is in or downstream of a cycle.
        if not last_level_count:
            break
        if pass_no % PASSES_BEFORE_NARROWING == 0:
            links = stage(join_lookup(links, remaining, NODE_KEY, "left_semi"))
    return union_all([*resolved, remaining])


def find_nearest_source(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable node with its nearest ``source`` (lowest ID on ties) and the ``distance``."""
    return _breadth_first_search(sources, links, ["distance", "source"])


def find_min_source(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable node with the lowest ``source`` ID that reaches it and the ``distance``."""
    return _breadth_first_search(sources, links, ["source", "distance"])


def every_source(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from each ``source``, including itself, with the ``distance``.

    Each search is one row holding its visited set (``seen``) and its frontier (``news``). Only the frontier
    is expanded, and searches with an empty frontier are dropped, so finished sources add no further cost.
    """
    graph_cols = _graph_columns(links)
    search_keys = ["source", *graph_cols]
    initial_nodes = array("source")
    adjacency = stage(
        links.groupBy("node", *graph_cols).agg(
            collect_set("neighbor").alias("neighbors")
        )
    )
    source_nodes = sources.select("node", *graph_cols).distinct().toDF(*search_keys)
    searches = stage(
        source_nodes.withColumns({"seen": initial_nodes, "news": initial_nodes})
    )
    results = []
    for hop in itertools.count(1):
        frontier = searches.select(*graph_cols, explode("news").alias("node"), "source")
        results.append(frontier.withColumn("distance", lit(hop - 1)))
        # Force a sort-merge join: Spark would estimate the frontier at its pre-explode size and broadcast it.
        candidates = (
            join_lookup(frontier, adjacency.hint("merge"), ["node", *graph_cols])
            .select(*search_keys, explode("neighbors").alias("node"))
            .groupBy(*search_keys)
            .agg(collect_set("node").alias("offered"))
        )
        expanded = candidates.join(searches, search_keys).withColumn(
            "news", array_except("offered", "seen")
        )
        visited = concat("seen", "news").alias("seen")
        active_searches = expanded.filter(size("news") > 0).select(
            *search_keys, visited, "news"
        )
        searches, active_count = save_with_metrics(active_searches, count("*"))
        if not active_count:
            return union_all(results)
        if hop % HOPS_PER_PASS == 0:
            adjacency = stage(
                join_lookup(
                    adjacency,
                    searches.select(*graph_cols).distinct(),
                    graph_cols,
                    "left_semi",
                )
            )


def propagate_bitmasks(bitmasks: DataFrame, links: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the bitwise OR of all ``bits`` that reach it, per ``word``.

    Each bit represents one source, so a row tracks 64 sources at once and source-node pairs are never
    materialized (Then et al., "The more the merrier: efficient multi-source graph traversal",
    2014). Only a node's newly set bits are propagated.
    """
    graph_cols = _graph_columns(links)
    links = stage(_with_self_loops(links))
    is_self_loop = col("neighbor") == col("node")
    has_new_bits = col("news") != 0
    current_bits = bit_or(when(is_self_loop, col("bits")).otherwise(0))
    new_bits = bit_or("news").bitwiseAND(bitwise_not(current_bits))
    bitmasks = bitmasks.groupBy(*graph_cols, "node", "word").agg(
        bit_or("bits").alias("bits")
    )
    bitmasks = bitmasks.withColumn("news", col("bits"))
    while True:
        for _ in range(HOPS_PER_PASS):
            bitmasks = (
                join_lookup(links, bitmasks, [*graph_cols, "node"])
                .filter(is_self_loop | has_new_bits)
                .groupBy(*graph_cols, col("neighbor").alias("node"), "word")
                .agg(
                    current_bits.bitwiseOR(new_bits).alias("bits"),
                    new_bits.alias("news"),
                )
            )
        bitmasks, frontier_size = save_with_metrics(bitmasks, count_if(has_new_bits))
        if not frontier_size:
            return bitmasks.drop("news")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in ``edges`` with its weakly connected ``component``.

    Each pass contracts nodes into a pseudo-randomly chosen nearby representative, which shrinks even a
    long chain by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = stage(_assign_local_components(edges, seed=len(contractions)))
        contractions.append(representatives)
        edges = stage(
            with_endpoint_values(edges, representatives, "component")
            .select(*VERSION_KEY_COLS, "child_component", "parent_component")
            .toDF(*EDGE_KEY)
            .filter(col("child") != col("parent"))
            .distinct()
        )
    labels = contractions.pop()
    for previous_labels in reversed(contractions):
        label_mapping = labels.select(*NODE_KEY, "component").toDF(
            *VERSION_KEY_COLS, "component", "merged_into"
        )
        labels = join_lookup(
            previous_labels, label_mapping, [*VERSION_KEY_COLS, "component"], "left"
        ).select(*NODE_KEY, coalesce("merged_into", "component").alias("component"))
    return labels


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the members of each strongly connected component that has more than one node.

    ``component`` is the component's lowest node ID, ``size`` is its node count, and ``distance`` is the
    length of the shortest child-to-parent path from that node.

    Each node is labeled with the lowest ID among its ancestors and among its descendants, itself included.
    If the two labels match, they identify its component. Otherwise only edges whose endpoints share both
    labels can be part of a cycle, and the search repeats on those edges.
    """
    empty_df = edges.select(*EDGE_KEY, lit(0)).limit(0)
    results = [empty_df.toDF(*NODE_KEY, "component", "distance")]
    while not (edges := stage(_trim_acyclic_edges(edges))).isEmpty():
        links = _to_bidirectional_links(edges)
        is_upward = col("is_upward")
        is_downward = ~col("is_upward")
        labels = (
            find_min_source(links.drop("neighbor"), links)
            .groupBy(*NODE_KEY)
            .agg(
                F.min(when(is_upward, col("source"))).alias("component"),
                F.min(when(is_upward, col("distance"))).alias("distance"),
                F.min(when(is_downward, col("source"))).alias("above"),
            )
        )
        is_resolved = col("component") == col("above")
        results.append(labels.filter(is_resolved).drop("above"))
        unresolved = labels.filter(~is_resolved).withColumn(
            "label", struct("component", "above")
        )
        edges = (
            with_endpoint_values(edges, unresolved, "label")
            .filter(col("child_label") == col("parent_label"))
            .select(*EDGE_KEY)
            .transform(stage)
        )
    members = checkpoint(union_all(results))
    sizes = members.groupBy(*VERSION_KEY_COLS, "component").agg(
        count("*").alias("size")
    )
    return join_lookup(
        members, sizes.filter(col("size") > 1), [*VERSION_KEY_COLS, "component"]
    )


def _to_bidirectional_links(edges: DataFrame) -> DataFrame:
    def build_link(node_col: str, neighbor_col: str) -> Column:
        endpoints = col(node_col).alias("node"), col(neighbor_col).alias("neighbor")
        return struct(*endpoints, lit(node_col == "child").alias("is_upward"))

    return edges.select(
        *VERSION_KEY_COLS,
        inline(array(build_link("child", "parent"), build_link("parent", "child"))),
    )


def _with_self_loops(links: DataFrame) -> DataFrame:
    """Add a self-loop to each node so that an inner join preserves the node's current state."""

    def build_link(node_col: str, neighbor_col: str) -> Column:
        return struct(col(node_col).alias("node"), col(neighbor_col).alias("neighbor"))

    variants = array(
        build_link("node", "neighbor"),
        build_link("node", "node"),
        build_link("neighbor", "neighbor"),
    )
    return links.select(*_graph_columns(links), inline(variants)).distinct()


def _graph_columns(links: DataFrame) -> list[str]:
    return [name for name in links.columns if name not in ("node", "neighbor")]


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Trim root and leaf nodes for ``HOPS_PER_PASS`` rounds, since their edges cannot be part of a cycle."""
    links = active_links = _to_bidirectional_links(edges)
    has_both_directions = (F.min("is_upward") != F.max("is_upward")).alias("is_live")
    for _ in range(HOPS_PER_PASS):
        nodes = active_links.groupBy(
            *VERSION_KEY_COLS, col("node").alias("neighbor")
        ).agg(has_both_directions)
        active_links = join_lookup(
            links, nodes.filter("is_live"), [*VERSION_KEY_COLS, "neighbor"], "left_semi"
        )
    child = when(col("is_upward"), col("node")).otherwise(col("neighbor"))
    parent = when(col("is_upward"), col("neighbor")).otherwise(col("node"))
    return (
        active_links.groupBy(
            *VERSION_KEY_COLS, child.alias("child"), parent.alias("parent")
        )
        .agg(has_both_directions)
        .filter("is_live")
        .select(*EDGE_KEY)
    )


def _assign_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``component`` to the node with the lowest hash within ``HOPS_PER_PASS`` hops."""
    links = _with_self_loops(_to_bidirectional_links(edges).drop("is_upward"))
    representative = min_by("component", xxhash64("component", lit(seed))).alias(
        "component"
    )
    labels = (
        links.withColumnRenamed("neighbor", "component")
        .groupBy(*NODE_KEY)
        .agg(representative)
    )
    for _ in range(HOPS_PER_PASS - 1):
        messages = join_lookup(links, labels, NODE_KEY)
        labels = messages.groupBy(*VERSION_KEY_COLS, col("neighbor").alias("node")).agg(
            representative
        )
    return labels


def _breadth_first_search(
    sources: DataFrame, links: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Run a breadth-first search, keeping the path to each node that sorts first by ``order_by``.

    The ``hop`` column records which hop of the current pass found a path. Paths found by the last hop
    form the frontier, and only those are extended in the next pass.
    """
    graph_cols = _graph_columns(links)
    keys = [*graph_cols, "node"]
    links = stage(_with_self_loops(links))
    visited = frontier = _initial_paths(sources, links)
    finished = []
    for pass_no in itertools.count(1):
        paths = _expand_frontier(frontier, links, keys, order_by)
        best_paths = _select_best_paths(
            visited.withColumn("hop", lit(0)).unionByName(paths), keys, order_by
        )
        visited, frontier_size = save_with_metrics(best_paths, count_if(_is_frontier()))
        frontier = visited.filter(_is_frontier())
        if not frontier_size:
            break
        if pass_no % PASSES_BEFORE_NARROWING == 0:
            active_graphs = frontier.select(*graph_cols).distinct()
            finished.append(
                join_lookup(visited, active_graphs, graph_cols, "left_anti")
            )
            visited = join_lookup(visited, active_graphs, graph_cols, "left_semi")
            links = stage(join_lookup(links, active_graphs, graph_cols, "left_semi"))
    return union_all([*finished, visited]).drop("hop")


def _is_frontier() -> Column:
    return col("hop") == HOPS_PER_PASS


def _initial_paths(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return a zero-length path from each source to itself."""
    nodes = sources.select(*_graph_columns(links), "node").distinct()
    return nodes.withColumns({"source": col("node"), "distance": lit(0)})


def _select_best_paths(
    paths: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    best_path = F.min(struct(*order_by, "hop")).alias("best")
    return paths.groupBy(*keys).agg(best_path).select(*keys, "best.*")


def _expand_frontier(
    frontier: DataFrame, links: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the frontier paths plus the paths found by extending them for one pass."""
    paths = _extend_paths(frontier.withColumn("hop", lit(0)), links, hop=1)
    for hop in range(2, HOPS_PER_PASS + 1):
        paths = _extend_paths(_select_best_paths(paths, keys, order_by), links, hop)
    return paths


def _extend_paths(paths: DataFrame, links: DataFrame, hop: int) -> DataFrame:
    """Return all ``paths`` plus one-link extensions of those found by the previous hop."""
    graph_cols = _graph_columns(links)
    not_self_loop = col("neighbor") != col("node")
    return (
        join_lookup(paths, links, [*graph_cols, "node"])
        .filter(~not_self_loop | (col("hop") == hop - 1))
        .select(
            *graph_cols,
            col("neighbor").alias("node"),
            "source",
            (col("distance") + not_self_loop.cast("int")).alias("distance"),
            when(not_self_loop, hop).otherwise(col("hop")).alias("hop"),
        )
    )
