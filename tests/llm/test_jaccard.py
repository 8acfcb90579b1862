"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from driftmap.llm import jaccard, jobs, jobs_sql, ngram_tables, words
from driftmap.llm.components import connected_components
from tests import builders as build
from tests.llm import corpus
from tests.oracle import assert_matches_sql, assert_same_rows


def make_near_duplicate_corpus():
    """Build a corpus of near-threshold clusters, sliding windows, shared passages, duplicates and edge cases."""
    rng, texts = random.Random(3), []
    shared_passage = corpus.words(rng, 60)
    for n_words, n_variants in [(12, 6), (40, 25), (90, 60), (300, 8)]:
        original = corpus.words(rng, n_words)
        texts += [
            corpus.apply_random_edits(rng, original, rng.randrange(2 + n_words // 20))
            for _ in range(n_variants)
        ]
    window_source = corpus.words(rng, 400)
    texts += [window_source[start : start + 80] for start in range(0, 300, 9)]
    texts += [shared_passage + corpus.words(rng, rng.randrange(30)) for _ in range(40)]
    texts += [corpus.words(rng, rng.randrange(4, 14), vocabulary=2) for _ in range(60)]
    long_doc = corpus.words(rng, 40_000)
    texts += [long_doc, long_doc[:31_000], long_doc[:20_000], *[texts[30]] * 30]
    texts = [" ".join(tokens) for tokens in texts]
    texts += ["a b c d e f g", "a b c d e f g h", "A\tb", "a  B\n", "É", "é"]
    texts += ["x " * 50, "x " * 5, "", "", " ", None]
    rng.shuffle(texts)
    return list(enumerate(texts, -10))


def brute_force_clusters(rows, threshold):
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = tuple((text or "").encode().lower().split())
        shingle_sets[doc_id] = (
            {tokens[start : start + 5] for start in range(max(1, len(tokens) - 4))}
            if tokens
            else set()
        )

    def is_similar(a, b):
        intersection_size = len(a & b)
        return intersection_size > 0 and intersection_size >= threshold * (
            len(a) + len(b) - intersection_size
        )

    neighbors = {
        a: [
            b
            for b in shingle_sets
            if a != b and is_similar(shingle_sets[a], shingle_sets[b])
        ]
        for a in shingle_sets
    }
    components = {}
    for root in sorted(shingle_sets):
        frontier = [root]
        while frontier := [node for node in set(frontier) if node not in components]:
            components |= dict.fromkeys(frontier, root)
            frontier = [neighbor for node in frontier for neighbor in neighbors[node]]
    return [
        (doc_id, len(shingles), components[doc_id], len(neighbors[doc_id]))
        for doc_id, shingles in shingle_sets.items()
    ]


@pytest.mark.parametrize(
    "threshold, cell_sets, count_links",
    [("0.75", 7, True), ("0.75", 2, False), ("0.5", 1000, True)],
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, threshold, cell_sets, count_links
):
    monkeypatch.setattr(jaccard, "CELL_SETS", cell_sets)
    monkeypatch.setattr(jaccard, "TILE_BLOCKS", 3)
    monkeypatch.setattr(words, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(ngram_tables, "SHARD_NGRAMS", 20_000)
    rows = make_near_duplicate_corpus()
    with_duplicates_df = corpus.documents(
        spark, rows + rows[:50] + [(None, rows[0][1]), (rows[1][0], None)]
    )
    result_df = jaccard.jaccard_components(
        with_duplicates_df, float(threshold), count_links=count_links
    )
    assert_same_rows(
        result_df,
        [
            row[: 3 + count_links]
            for row in brute_force_clusters(rows, Fraction(threshold))
        ],
    )


def test_large_near_duplicate_cluster_avoids_comparing_all_cell_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_candidate_cells = jaccard._candidate_cells

    def candidate_cells_spy(cells, searches):
        pair_counts.append(
            (pairs_df := original_candidate_cells(cells, searches)).count()
        )
        return pairs_df

    monkeypatch.setattr(jaccard, "CELL_SETS", 10)
    monkeypatch.setattr(jaccard, "_candidate_cells", candidate_cells_spy)
    rng = random.Random(13)
    original = corpus.words(rng, 200)
    rows = [
        (doc_id, " ".join(corpus.apply_random_edits(rng, original, 2)))
        for doc_id in range(4000)
    ]
    result_df = jaccard.jaccard_components(corpus.documents(spark, rows))
    assert_same_rows(result_df.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) < 10 * len(rows) / jaccard.CELL_SETS


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.jaccard_join(spark, sample_dir), jobs_sql.JACCARD_JOIN, sample_dir
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.jaccard_components(corpus.documents(spark, []), 0)


def test_connected_components_labels_long_shuffled_chain_with_smallest_node(spark):
    nodes = random.Random(4).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:])] + [
        (301, 300)
    ]
    components_df = connected_components(
        build.make_dataframe(spark, edges, "node BIGINT, leader BIGINT")
    )
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 200)] + [(301, 300)]
    )
