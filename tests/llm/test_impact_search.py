"""Tests for top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from driftmap.llm import impact_search, jobs, jobs_sql
from driftmap.llm.impact_search import build_index, quantize_embeddings, search
from tests.llm import corpus
from tests.oracle import assert_matches_sql, assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-min(score, 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def search_all_vectors(spark, rows, k):
    vectors_df = quantize_embeddings(corpus.documents(spark, rows, EMBEDDINGS_SCHEMA))
    return search(build_index(vectors_df), vectors_df, k)


def test_search_is_exact_across_shards_with_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "SHARD_COMPONENTS", 1200)
    rng = random.Random(2)
    vectors = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(250)]
    vectors += [vectors[0]] * 40 + [
        [0.0] * 12,
        [],
        [0.5],
        [0.1] * 15,
        [3e9] * 12,
        [-0.001] * 12,
    ]
    valid_rows = list(enumerate(vectors, -20))
    invalid_rows = [
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan]),
        (903, [-math.inf]),
        (None, [1.0]),
    ]
    assert_same_rows(
        search_all_vectors(spark, valid_rows + valid_rows[:9] + invalid_rows, 5),
        brute_force_top_k(valid_rows, 5),
    )


def test_search_handles_fewer_than_k_vectors_and_empty_input(spark):
    rows = [(1, [0.5]), (2, [-0.5]), (3, [0.0])]
    assert_same_rows(search_all_vectors(spark, rows, 5), brute_force_top_k(rows, 5))
    assert search_all_vectors(spark, [], 5).count() == 0


def test_pruning_leaves_few_candidates_to_rescore(monkeypatch):
    vectors = np.random.default_rng(3).normal(0, 32, (4000, 64)).astype(np.int64)
    table = pa.table(
        {"vec_id": np.arange(4000), "vector": list(vectors), "shard": [0] * 4000}
    )
    rescored_counts = []
    original_exact_scores = impact_search._exact_scores

    def exact_scores_spy(candidates, query):
        rescored_counts.append(len(candidates))
        return original_exact_scores(candidates, query)

    monkeypatch.setattr(impact_search, "_exact_scores", exact_scores_spy)
    hits = impact_search._search_shard(
        impact_search._index_shard(table), table[:50], 5, skip_own_id=False
    )
    assert sorted(hits["score"].to_pylist()) == sorted(
        np.sort(vectors[:50] @ vectors.T)[:, -5:].ravel()
    )
    assert max(rescored_counts) < 150


def search_one_shard(vectors, n_queries, k):
    """Return the actual and brute-force top-k hits for the first n_queries vectors, excluding self-matches."""
    table = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "vector": list(vectors),
            "shard": [0] * len(vectors),
        }
    )
    hits = impact_search._search_shard(
        impact_search._index_shard(table), table[:n_queries], k, True
    )
    expected = []
    for query_id, scores in enumerate(vectors[:n_queries] @ vectors.T):
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ]
        expected += [(query_id, vec_id, scores[vec_id]) for vec_id in neighbor_ids[:k]]
    return list(zip(*hits.to_pydict().values())), expected


def test_later_segments_are_read_only_for_remaining_candidates(monkeypatch):
    candidate_counts = []
    original_gains = impact_search._gains

    def gains_spy(segment, candidates, weights):
        candidate_counts.append(len(candidates))
        return original_gains(segment, candidates, weights)

    monkeypatch.setattr(impact_search, "_gains", gains_spy)
    monkeypatch.setattr(impact_search, "RESCORED_SHARE", -1)
    hits, expected = search_one_shard(
        np.random.default_rng(4).normal(0, 32, (4000, 64)).astype(int), 50, 5
    )
    assert hits == expected
    assert sum(candidate_counts[1::2]) < sum(candidate_counts[::2]) < 0.1 * 50 * 4000


@pytest.mark.parametrize("rescored_share", [0, 0.02])
@pytest.mark.parametrize("seed", range(12))
def test_rounding_does_not_drop_top_k_hits(monkeypatch, seed, rescored_share):
    monkeypatch.setattr(impact_search, "RESCORED_SHARE", rescored_share)
    rng = np.random.default_rng(seed)
    shape = rng.integers(2, 900), rng.integers(1, 40)
    tied = rng.integers(-1, 2, shape)
    nearly_tied = 10**8 + tied
    heavy_tailed = (rng.standard_cauchy(shape) * 50).clip(-1e8, 1e8).astype(int)
    sparse = rng.integers(0, 999, shape) * (rng.random(shape) < 0.05)
    for vectors in (tied, nearly_tied, heavy_tailed, sparse, 0 * tied):
        hits, expected = search_one_shard(vectors, 30, int(rng.integers(1, 12)))
        assert hits == expected


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_top_k(spark, sample_dir), jobs_sql.EXACT_TOP_K, sample_dir
    )
