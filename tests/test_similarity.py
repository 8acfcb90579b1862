"""Tests that check similarity joins against brute-force comparison and sketches against exact results."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from driftmap.operators import sketches
from driftmap.operators.similarity import minhash_similarity_join, exact_similarity_join
from driftmap.operators.versions import successive_comparisons
from driftmap.plans import insights, insights_sql
from driftmap.schemas import SNAPSHOT_DOCS_SCHEMA
from tests import builders as build
from tests.oracle import assert_same_rows, run_sql
from tests.scans import collect_job_exchanges


def generate_near_duplicate_sets(seed):
    """Generate clusters of similar sets by removing and adding a few tokens to base sets of varying sizes."""
    rng = random.Random(seed)
    vocabulary = [f"t{n}" for n in range(120)]
    sets = [set()]
    for size in [1, 1, 2, 3, 4, 5, 8, 10, 20, 26, 30, 32, 33, 36, 40, 41, 64, 70]:
        base_tokens = rng.sample(vocabulary, size)
        for _ in range(7):
            num_removed, num_added = (
                rng.choice([0, 0, 1, size // 5, size // 4]) for _ in range(2)
            )
            sets.append(
                {
                    *rng.sample(base_tokens, size - num_removed),
                    *rng.sample(vocabulary, num_added),
                }
            )
    return dict(enumerate(sets))


def compute_exact_matches(pairs, sets, threshold):
    pair_sizes = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    ]
    return [
        (a, b, overlap, overlap / union_size)
        for a, b, overlap, union_size in pair_sizes
        if overlap >= threshold * union_size > 0
    ]


def sets_to_dataframe(spark, sets):
    rows = [
        (group, item, sorted(tokens))
        for group in (1, 2)
        for item, tokens in sets.items()
    ]
    return build.make_dataframe(spark, rows, "g INT, item INT, tokens ARRAY<STRING>")


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)], ids=str
)
def test_exact_similarity_join_matches_brute_force(spark, threshold):
    sets = generate_near_duplicate_sets(1)
    expected = compute_exact_matches(itertools.combinations(sets, 2), sets, threshold)
    matches_df = exact_similarity_join(sets_to_dataframe(spark, sets), ["g"], threshold)
    assert_same_rows(
        matches_df, [(group, *pair) for group in (1, 2) for pair in expected]
    )


def test_join_of_two_collections_returns_only_cross_collection_pairs(spark):
    sets = generate_near_duplicate_sets(2)
    threshold = Fraction(4, 5)
    items_df = sets_to_dataframe(spark, sets).filter("g = 1")
    expected = compute_exact_matches(
        itertools.product(list(sets)[0::2], list(sets)[1::2]), sets, threshold
    )
    matches_df = exact_similarity_join(
        items_df.filter("item % 2 = 0"),
        ["g"],
        threshold,
        items_df.filter("item % 2 = 1"),
    )
    assert_same_rows(matches_df.drop("g"), expected)


def test_minhash_similarity_join_matches_brute_force_pairs_and_scores(spark):
    sets = generate_near_duplicate_sets(3)
    threshold = Fraction(7, 10)
    rows = [(item, token) for item, tokens in sets.items() for token in tokens]
    matches_df = minhash_similarity_join(
        build.make_dataframe(spark, rows * 2, "item INT, token STRING"), threshold
    )
    assert_same_rows(
        matches_df,
        compute_exact_matches(itertools.combinations(sets, 2), sets, threshold),
    )


def test_exact_similarity_join_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        exact_similarity_join(sets_to_dataframe(spark, {}), ["g"], Fraction(0))


def test_distinct_definitions_are_estimated_within_five_percent(spark, tables_root):
    data_dir = str(tables_root / "sf0.1")
    _, exact_rows = run_sql(insights_sql.EXACT_DISTINCT_DEFINITIONS, data_dir)
    estimates = insights.approx_distinct_definitions(spark, data_dir).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_version_similarity_is_within_tolerance(spark, fleet_dir):
    _, exact_rows = run_sql(insights_sql.EXACT_VERSION_SIMILARITY, fleet_dir)
    estimates = insights.approx_version_similarity(spark, fleet_dir).collect()
    for estimate, expected in zip(sorted(estimates), sorted(exact_rows), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate.similarity == pytest.approx(
            expected[3], abs=0 if expected[3] in (0, 1) else 0.1
        )


def test_signatures_stay_small_and_accurate_for_large_versions(spark):
    value_ranges = [(0, 9000), (0, 9000), (3000, 12000), (3000, 3900), (0, 0), (0, 0)]
    documents = [
        build.document(
            build.version(version_no),
            10 * version_no + table_no,
            f"t{table_no}",
            [
                {"sha256_hash": str(value)}
                for value in range(start + table_no, end, version_no + 1)
            ],
        )
        for version_no, (start, end) in enumerate(value_ranges)
        for table_no in range(version_no + 1)
    ]
    signatures_df = sketches.build_version_signatures(
        build.make_dataframe(spark, documents, SNAPSHOT_DOCS_SCHEMA)
    )
    estimates_df = sketches.estimate_similarity(
        signatures_df, successive_comparisons(signatures_df)
    )
    similarities = [
        row.similarity for row in estimates_df.orderBy("version_no").collect()
    ]
    assert similarities == [
        1,
        pytest.approx(0.5, abs=0.05),
        pytest.approx(0.1, abs=0.05),
        0,
        1,
    ]
    assert signatures_df.agg(F.max(length("signature"))).first()[0] < 9000


def test_signatures_are_not_shuffled_for_sets_with_unique_rare_tokens(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sets = {
        item: {"id", "name", *(f"{item}_{n}" for n in range(8))} for item in range(100)
    }
    sets |= {100: sets[0] | {"more"}, 101: sets[1]}
    results = []

    def run_join():
        results.append(
            exact_similarity_join(
                sets_to_dataframe(spark, sets).filter("g = 1"), ["g"], Fraction(4, 5)
            )
        )
        return results[0]

    assert (
        sum(
            exchange.rows
            for exchange in collect_job_exchanges(run_join)
            if "signature" in exchange.schema
        )
        < 100
    )
    assert_same_rows(results[0], [(1, 0, 100, 10, 10 / 11), (1, 1, 101, 10, 1.0)])
