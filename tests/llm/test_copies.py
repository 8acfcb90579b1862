"""Tests for exact deduplication against a reference that groups by full text. All texts are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import coalesce, lit, raise_error, when

from driftmap.llm import copies, jobs, jobs_sql
from tests.llm.corpus import documents
from tests.oracle import assert_matches_sql, assert_same_rows

LONG_TEXT = "long text " * 100_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Ab",
    "aB",
    "ab ",
    "É",
    "é",
    "ÉA",
    "Éa",
    "K",
    "K",
    "İ",
    "i",
]
EDGE_CASE_TEXTS += [f"{LONG_TEXT}a", f"{LONG_TEXT}b", f"{LONG_TEXT.upper()}B"]


def lowercase_ascii(text):
    return (text or "").encode().lower()


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowercase_ascii(text)].append(doc_id)
    return groups


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aAbé", k=rng.randrange(9))) for _ in range(600)
    ]
    return list(
        enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, *["one text in very many copies"] * 300],
            start=-5,
        )
    )


@pytest.mark.parametrize("prefix_chars", [2, copies.PREFIX_CHARS])
def test_duplicate_groups_match_grouping_by_full_text(spark, rows, prefix_chars):
    digest = copies.content_digest(coalesce("text", lit(""))).alias("digest")
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in group_duplicates(rows).items()
        for doc_id in ids
    ]
    assert_same_rows(
        copies.find_exact_duplicates(
            documents(spark, rows), digest, prefix_chars=prefix_chars
        ),
        expected,
    )


def test_deduplication_keeps_largest_id_and_all_columns(spark, rows):
    input_df = documents(spark, rows)
    expected_ids = {max(ids) for ids in group_duplicates(rows).values()}
    deduplicated_df = copies.drop_exact_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in rows if row[0] in expected_ids],
    )


def test_keeps_one_of_identical_rows_and_ranks_null_id_lowest(spark):
    input_df = documents(
        spark, [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (None, "b"), (1, "other")]
    )
    expected = [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (1, 1, 1, True)]
    assert_same_rows(
        copies.find_exact_duplicates(input_df),
        [*expected, (None, None, 2, True), (None, None, 2, False)],
    )
    assert_same_rows(
        copies.drop_exact_duplicates(input_df).select("text"),
        [("a",), ("b",), ("other",)],
    )


def test_empty_input_returns_no_rows(spark):
    assert copies.find_exact_duplicates(documents(spark, [])).isEmpty()
    assert copies.drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_computes_digest_only_for_texts_sharing_length_and_prefix(spark, monkeypatch):
    original_digest = copies.content_digest
    monkeypatch.setattr(
        copies,
        "content_digest",
        lambda text: when(text.startswith("twin"), original_digest(text)).otherwise(
            raise_error(text)
        ),
    )
    texts = ["twin a", "twin b", "twin a", "single", "a length of its own"]
    result_df = copies.find_exact_duplicates(
        documents(spark, list(enumerate(texts))), prefix_chars=4
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), enumerate([2, 1, 2, 3, 4]))


def test_job_matches_sql_without_python_udfs_or_shuffling_text(
    spark, sample_dir, capsys
):
    result_df = jobs.exact_dedup(spark, sample_dir)
    assert_matches_sql(result_df, jobs_sql.EXACT_DEDUP, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "text#" not in plan
