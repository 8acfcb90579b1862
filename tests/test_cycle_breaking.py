"""Tests for cycle breaking in large strongly connected components, against an edge-by-edge reference."""

from collections import defaultdict

import pytest

from driftmap.operators import graph
from driftmap.operators.cycles import BATCH_EDGES, cycle_breaking_edges
from driftmap.schemas import VERSION_FIELDS
from driftmap.session import run_concurrently
from tests.builders import make_dataframe
from tests.oracle import assert_same_rows
from tests.test_graph import (
    EDGE_SCHEMA,
    compute_distances,
    make_cycle,
    make_random_graph,
)


def reference_deferred_edges(edges):
    """Return the edges to defer to make a single strongly connected component acyclic."""
    rank = {
        node: (distance, node)
        for node, distance in compute_distances(edges, min(edges)[0]).items()
    }
    dag_edges = {
        (child, parent) for child, parent in edges if rank[child] < rank[parent]
    }
    for child, parent in sorted(
        edges - dag_edges, key=lambda edge: (rank[edge[0]], rank[edge[1]])
    ):
        if child not in compute_distances(dag_edges, parent):
            dag_edges.add((child, parent))
    return edges - dag_edges


def test_deferred_edges_are_independent_of_batch_size(spark):
    large_scc = make_cycle(range(-3, 60)) | make_random_graph(7, nodes=60, edges=330)
    small_scc = {
        (child + 100, parent + 100)
        for child, parent in make_cycle(range(-3, 9)) | make_random_graph(8, 9, 40)
    }
    edges_df = make_dataframe(
        spark,
        [(1, 1, *edge) for edge in large_scc | small_scc | {(5, 105)}],
        EDGE_SCHEMA,
    )
    expected = [
        (1, 1, *edge)
        for edge in reference_deferred_edges(large_scc)
        | reference_deferred_edges(small_scc)
    ]
    runs = [
        lambda size=size: cycle_breaking_edges(edges_df, size)
        for size in (70, BATCH_EDGES)
    ]
    for deferred_df in run_concurrently(spark, *runs):
        assert_same_rows(deferred_df, expected)


def test_bitmasks_propagate_to_reachable_nodes_with_one_row_per_word(spark):
    edges = make_random_graph(9, nodes=150, edges=400)
    sources = sorted({child for child, _ in edges})
    expected = defaultdict(int)
    source_masks = []
    for i, source in enumerate(sources):
        word = i // 64
        bit = -(1 << 63) if i % 64 == 63 else 1 << i % 64
        source_masks.append((1, 1, source, word, bit))
        for node in compute_distances(edges, source):
            expected[1, 1, node, word] |= bit
    propagated_df = graph.propagate_bitmasks(
        make_dataframe(
            spark, source_masks, f"{VERSION_FIELDS}, node BIGINT, word INT, bits BIGINT"
        ),
        graph.child_to_parent_links(
            make_dataframe(spark, [(1, 1, *edge) for edge in edges], EDGE_SCHEMA)
        ),
    )
    assert_same_rows(propagated_df, [(*key, bits) for key, bits in expected.items()])


def test_zero_batch_size_raises(spark):
    with pytest.raises(ValueError, match="batch"):
        cycle_breaking_edges(make_dataframe(spark, [], EDGE_SCHEMA), 0)
