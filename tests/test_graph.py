"""Test the graph algorithms against pure Python references on topologies that are rare in real schemas."""

import itertools
import random
from collections import defaultdict
from functools import cache

import pytest

from driftmap.operators import graph
from driftmap.operators.cycles import cycle_breaking_edges
from driftmap.schemas import VERSION_FIELDS
from driftmap.session import run_concurrently
from tests.builders import make_dataframe
from tests.oracle import assert_same_rows
from tests.scans import collect_job_exchanges

EDGE_SCHEMA = f"{VERSION_FIELDS}, child BIGINT, parent BIGINT"


def path(nodes):
    return set(itertools.pairwise(nodes))


def make_cycle(nodes):
    return path([*nodes, nodes[0]])


def make_random_graph(seed, nodes, edges):
    return set(
        random.Random(seed).sample(
            list(itertools.permutations(range(-3, nodes), 2)), edges
        )
    )


# Each graph is a separate version. Node IDs overlap so that any leakage between versions is detected.
GRAPHS = [
    path(range(27)),
    path(random.Random(0).sample(range(99), 24)) | {(100, 101)},
    make_cycle(range(9)) | path([20, 21, 22, 3]) | path([5, 30, 31]),
    make_cycle([1, 2])
    | make_cycle([5, 6])
    | make_cycle([3, 4])
    | make_cycle([7, 8])
    | {(2, 5), (6, 0), (0, 3), (4, 7)},
    set(itertools.permutations(range(5), 2)),
    path(range(7)) | path(range(6, -1, -1)),
    {(2 * n + step, 2 * n + 1) for n in range(60) for step in (0, 2)},
    {(n, 0) for n in range(1, 200)} | {(0, 7)},
    *[
        make_random_graph(seed, nodes=22, edges=count)
        for seed, count in enumerate([15, 25, 32, 40, 60])
    ],
]
SOURCES = [0, 4, 5, 999]


def compute_distances(edges, start):
    distances, frontier, depths = {}, {start}, itertools.count()
    while frontier:
        distances |= dict.fromkeys(frontier, next(depths))
        frontier = {parent for child, parent in edges if child in frontier} - set(
            distances
        )
    return distances


def compute_all_distances(edges):
    return {
        node: compute_distances(edges, node) for node in set(itertools.chain(*edges))
    }


def find_cycle_nodes(edges):
    distances = compute_all_distances(edges)
    return {child for child, parent in edges if child in distances[parent]}


def build_expected_rows(reference_fn):
    return [
        (1, version_no, *row)
        for version_no, edges in enumerate(GRAPHS)
        for row in reference_fn(edges)
    ]


@pytest.fixture(scope="module")
def found(spark):
    """Collect each algorithm's results for all graphs. Run concurrently, since one alone leaves most cores idle."""
    edges_df = make_dataframe(spark, build_expected_rows(sorted), EDGE_SCHEMA)
    shuffled_df = make_dataframe(
        spark, build_expected_rows(sorted)[::-1], EDGE_SCHEMA
    ).repartition(3)
    sources_df = make_dataframe(
        spark,
        build_expected_rows(lambda _: zip(SOURCES)),
        f"{VERSION_FIELDS}, node BIGINT",
    )
    links_df = graph.child_to_parent_links(edges_df)
    jobs = {
        "layers": lambda: graph.layers(edges_df),
        "every_source": lambda: graph.every_source(links_df, links_df).select(
            *graph.NODE_KEY, "distance", "source"
        ),
        "nearest": lambda: graph.find_nearest_source(sources_df, links_df).select(
            *graph.NODE_KEY, "distance", "source"
        ),
        "connected": lambda: graph.connected_components(edges_df),
        "strong": lambda: graph.strong_components(edges_df).select(
            *graph.NODE_KEY, "component", "size", "distance"
        ),
        "deferred": lambda: cycle_breaking_edges(edges_df),
        "deferred_when_shuffled": lambda: cycle_breaking_edges(shuffled_df),
    }
    return {
        name: df.collect()
        for name, df in zip(jobs, run_concurrently(spark, *jobs.values()))
    }


def test_layers_use_longest_path_and_stop_at_cycles(found):
    def reference(edges):
        distances = compute_all_distances(edges)
        cycle_nodes = find_cycle_nodes(edges)

        @cache
        def get_level(node):
            return 1 + max(
                (get_level(parent) for child, parent in edges if child == node),
                default=0,
            )

        return [
            (node, None if cycle_nodes & set(reachable) else get_level(node))
            for node, reachable in distances.items()
        ]

    assert_same_rows(found["layers"], build_expected_rows(reference))


def test_find_reachable_nodes_returns_all_shortest_distances(found):
    def reference(edges):
        children = {child for child, _ in edges}
        return [
            (*entry, source)
            for source in children
            for entry in compute_distances(edges, source).items()
        ]

    assert_same_rows(found["every_source"], build_expected_rows(reference))


def test_nearest_source_breaks_ties_by_lowest_id(found):
    def reference(edges):
        candidates_by_node = defaultdict(list)
        for source in SOURCES:
            for node, distance in compute_distances(edges, source).items():
                candidates_by_node[node].append((distance, source))
        return [
            (node, *min(candidates)) for node, candidates in candidates_by_node.items()
        ]

    assert_same_rows(found["nearest"], build_expected_rows(reference))


def test_connected_components_match_undirected_reachability(found):
    def reference(edges):
        undirected_edges = edges | {(parent, child) for child, parent in edges}
        return {
            tuple(sorted(nodes))
            for nodes in compute_all_distances(undirected_edges).values()
        }

    components = defaultdict(list)
    for row in found["connected"]:
        components[row.version_no, row.component].append(row.node)
    assert_same_rows(
        [(1, key[0], *sorted(nodes)) for key, nodes in components.items()],
        build_expected_rows(reference),
    )


def test_strong_components_group_mutually_reachable_nodes(found):
    def reference(edges):
        distances = compute_all_distances(edges)
        for node in find_cycle_nodes(edges):
            component = [other for other in distances[node] if node in distances[other]]
            yield node, min(component), len(component), distances[min(component)][node]

    assert_same_rows(found["strong"], build_expected_rows(reference))


def test_deferred_edges_form_minimal_cycle_breaking_set(found):
    for version_no, edges in enumerate(GRAPHS):
        deferred = {
            (row.child, row.parent)
            for row in found["deferred"]
            if row.version_no == version_no
        }
        assert deferred <= edges
        assert not find_cycle_nodes(edges - deferred)
        assert all(
            child in compute_distances(edges - deferred, parent)
            for child, parent in deferred
        )


def test_deferred_edges_do_not_depend_on_row_order(found):
    assert_same_rows(found["deferred_when_shuffled"], found["deferred"])


@pytest.mark.parametrize(
    "algorithm",
    [
        graph.layers,
        graph.connected_components,
        graph.strong_components,
        cycle_breaking_edges,
    ],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_dataframe(spark, [], EDGE_SCHEMA)).isEmpty()


def test_deep_chain_does_not_reshuffle_converged_pairs(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = [(1, 1, *edge) for edge in path(range(13))] + [
        (1, 2, leaf, 0) for leaf in range(1, 1001)
    ]
    links_df = graph.child_to_parent_links(make_dataframe(spark, edges, EDGE_SCHEMA))
    exchanges = collect_job_exchanges(lambda: graph.every_source(links_df, links_df))
    assert (
        sum(exchange.rows for exchange in exchanges if '"source"' in exchange.schema)
        < 6000
    )
