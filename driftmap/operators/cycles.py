"""Detect foreign key cycles and compute a load order that handles them."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from driftmap.operators.dependencies import DependencyGraph
from driftmap.operators.graph import (
    EDGE_KEY,
    NODE_KEY,
    layers,
    propagate_bitmasks,
    strong_components,
    child_to_parent_links,
    with_endpoint_values,
)
from driftmap.operators.relational import join_lookup, union_all, with_dense_rank
from driftmap.schemas import TABLE_KEY_COLS, VERSION_KEY_COLS, VERSION_FIELDS
from driftmap.scratch import save_with_metrics, stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Backward edges resolved per batch in each cycle group. Bitmasks take 1 KB per node and 8 MB per task.
BATCH_EDGES = 8192

_COMPONENT_KEY = [*VERSION_KEY_COLS, "component"]
_EDGE_DECISION_SCHEMA = f"{VERSION_FIELDS}, child BIGINT, parent BIGINT, closes BOOLEAN"
_KEPT = "kept"
_DEFERRED = "deferred"
_OPEN = "open"


def find_cycle_groups(graph: DependencyGraph) -> DataFrame:
    """Return tables with circular dependencies, identifying each group by its lowest object id."""
    members = strong_components(graph.edges).select(*NODE_KEY, "component", "size")
    table_names = graph.tables.select(*TABLE_KEY_COLS, "schema_name", "table_name")
    return table_names.join(
        members.toDF(*TABLE_KEY_COLS, "cycle_id", "cycle_size"), TABLE_KEY_COLS
    )


def load_waves(graph: DependencyGraph) -> DataFrame:
    """Assign each involved table a load wave later than those of all its parents.

    Tables in the same cycle group form one load unit and share a wave.
    """
    members = strong_components(graph.edges).select(*NODE_KEY, "component")
    load_units = stage(
        graph.involved_tables.select(*TABLE_KEY_COLS)
        .toDF(*NODE_KEY)
        .join(members, NODE_KEY, "left")
        .select(*NODE_KEY, coalesce("component", "node").alias("unit_id"))
    )
    condensed_edges = (
        with_endpoint_values(graph.edges, load_units, "unit_id")
        .select(*VERSION_KEY_COLS, "child_unit_id", "parent_unit_id")
        .toDF(*EDGE_KEY)
        .filter(col("child") != col("parent"))
    )
    waves = layers(condensed_edges).withColumnsRenamed(
        {"node": "unit_id", "level": "wave"}
    )
    return join_lookup(
        load_units, waves, [*VERSION_KEY_COLS, "unit_id"], "left"
    ).select(
        *VERSION_KEY_COLS,
        col("node").alias("object_id"),
        "unit_id",
        coalesce("wave", lit(1)).alias("wave"),
    )


def cycle_breaking_edges(edges: DataFrame, batch_edges: int = BATCH_EDGES) -> DataFrame:
    """Return a minimal feedback arc set: removing it breaks all cycles, and restoring any edge creates one.

    Within a cycle group, nodes are sorted by distance from the lowest node. Forward edges in that order
    cannot form a cycle and are kept; edges back to the lowest node always close one and are deferred.
    This resolves every group that is a simple cycle. The remaining backward edges are processed in the
    same order, and each is kept unless it closes a cycle with the edges kept so far.

    One traversal of the kept edges resolves ``batch_edges`` edges per group. It stores one bit per batch
    edge and node, so its state grows linearly with the graph. The batch size does not affect the result.
    """
    if batch_edges < 1:
        raise ValueError(f"A batch must hold at least one edge, not {batch_edges}.")
    members = strong_components(edges).withColumn(
        "place", struct("component", "distance", "node")
    )
    child = col("child_place")
    parent = col("parent_place")
    edge_status = (
        when(child < parent, _KEPT)
        .when(parent["distance"] == 0, _DEFERRED)
        .otherwise(_OPEN)
    )
    is_unresolved = col("verdict") == _OPEN
    classified_edges, unresolved_count = save_with_metrics(
        with_endpoint_values(edges, members, "place")
        .filter(child["component"] == parent["component"])
        .select(
            *EDGE_KEY,
            child,
            parent,
            child["component"].alias("component"),
            edge_status.alias("verdict"),
        ),
        count_if(is_unresolved),
    )
    kept_edges, deferred_edges = (
        [classified_edges.filter(col("verdict") == status).select(*EDGE_KEY)]
        for status in (_KEPT, _DEFERRED)
    )
    if unresolved_count:
        ranked_edges = with_dense_rank(
            classified_edges.filter(is_unresolved),
            "turn",
            _COMPONENT_KEY,
            child,
            parent,
        )
        ranked_edges, max_rank = save_with_metrics(
            ranked_edges.select(*EDGE_KEY, "component", "turn"), F.max("turn")
        )
        for batch_start in range(1, max_rank + 1, batch_edges):
            batch = ranked_edges.withColumn("turn", col("turn") - batch_start)
            resolved_edges = _flag_cycle_closing_edges(
                batch.filter(col("turn").between(0, batch_edges - 1)),
                union_all(kept_edges),
            )
            kept_edges.append(resolved_edges.filter(~col("closes")).select(*EDGE_KEY))
            deferred_edges.append(resolved_edges.filter("closes").select(*EDGE_KEY))
    return union_all(deferred_edges)


def _flag_cycle_closing_edges(batch: DataFrame, kept_edges: DataFrame) -> DataFrame:
    """Flag whether each edge in a batch ``closes`` a cycle. ``turn`` is the edge's zero-based index.

    Each edge sets the bit for its index on its parent node. The bits propagated to an edge's child identify
    the edges that reach it, so a task needs only this square bit matrix to resolve a whole group.
    """
    word_index = shiftright("turn", 6).alias("word")
    bit_mask = expr("shiftleft(1L, turn % 64)").alias("bits")
    bitmasks = propagate_bitmasks(
        batch.select(
            *VERSION_KEY_COLS, col("parent").alias("node"), word_index, bit_mask
        ),
        child_to_parent_links(kept_edges),
    )
    edge_bitmasks = join_lookup(
        batch,
        bitmasks.withColumnRenamed("node", "child"),
        [*VERSION_KEY_COLS, "child"],
        "left",
    )
    return stage(
        edge_bitmasks.fillna(0, ["word", "bits"])
        .groupBy(*_COMPONENT_KEY)
        .applyInArrow(_resolve_edges_in_order, _EDGE_DECISION_SCHEMA)
    )


def _resolve_edges_in_order(arrived: pa.Table) -> pa.Table:
    """Flag edges that reach themselves as closing a cycle. Kept edges propagate their bitmasks to later edges."""
    edge_indices, word_indices, bits = (
        arrived[name].to_numpy() for name in ("turn", "word", "bits")
    )
    _, first_row_indices = np.unique(edge_indices, return_index=True)
    reachability = np.zeros(
        (len(first_row_indices), len(first_row_indices) // 64 + 1), np.int64
    )
    reachability[edge_indices, word_indices] = bits
    closes_cycle = np.zeros(len(reachability), bool)
    for edge_index in range(len(reachability)):
        is_reachable = (
            reachability[edge_index:, edge_index // 64] >> edge_index % 64 & 1
        )
        closes_cycle[edge_index] = is_reachable[0]
        if not closes_cycle[edge_index]:
            reachability[edge_index + np.flatnonzero(is_reachable)] |= reachability[
                edge_index
            ]
    return (
        arrived.select(EDGE_KEY)
        .take(first_row_indices)
        .append_column("closes", pa.array(closes_cycle))
    )
