"""Tests for retrieval against brute-force scoring, and for detecting leaks injected into synthetic documents."""

import random

import numpy as np
import pytest

from driftmap.llm import decontamination, wand
from driftmap.llm.decontamination import (
    MatchCriteria,
    flag_contaminated,
    find_leaks,
    split_questions_and_answers,
)
from tests import builders as build
from tests.llm import corpus
from tests.oracle import assert_same_rows

ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


@pytest.mark.parametrize(
    "block, threshold", [(1, 150), (4, 1), (4, 220), (32, 120), (32, 10**6)]
)
def test_block_max_wand_matches_brute_force_scoring(monkeypatch, block, threshold):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", block)
    rng = np.random.default_rng(5)
    weights = rng.geometric(0.05, (60, 300)) * (
        rng.random((60, 300)) < rng.random((60, 1)) ** 3
    )
    weights[:, 7] += 1
    query_terms = rng.random((80, 60)) < 0.3
    index = wand.build_inverted_index(
        *np.nonzero(weights), weights[weights > 0], n_items=300
    )
    scores = query_terms @ weights
    expected = [
        (query, item, scores[query, item])
        for query, item in np.argwhere(scores >= threshold)
    ]
    assert_same_rows(
        wand.retrieve(index, *np.nonzero(query_terms), threshold).tolist(), expected
    )


@pytest.mark.parametrize("index_words", [500, 10**6])
def test_flags_injected_leaks_at_any_offset_without_false_positives(
    spark, monkeypatch, index_words
):
    monkeypatch.setattr(decontamination, "INDEX_WORDS", index_words)
    rng = random.Random(6)
    qa_pairs = [(corpus.words(rng, 30), corpus.words(rng, 10)) for _ in range(20)]
    qa_pairs.append((corpus.words(rng, 150), []))
    items = [
        (item_id, *map(" ".join, qa_pair)) for item_id, qa_pair in enumerate(qa_pairs)
    ]
    items += [
        items[0],
        (50, None, None),
        (51, "lone", ""),
        (52, "who wrote this line", None),
    ]

    def embed_leak(leak, offset):
        return " ".join(
            corpus.words(rng, offset) + leak + corpus.words(rng, rng.randrange(3) * 70)
        )

    def get_item_words(item_id):
        return sum(qa_pairs[item_id], [])

    cases = [
        (
            embed_leak(get_item_words(offset % 21), offset),
            offset % 21,
            1.0,
            1.0 if offset % 21 < 20 else None,
        )
        for offset in range(0, 450, 5)
    ]
    cases += [
        (embed_leak(get_item_words(1), 60_000), 1, 1.0, 1.0),
        (",\n".join(get_item_words(2)).upper(), 2, 1.0, 1.0),
        (embed_leak(qa_pairs[3][0], 9), 3, 1.0, 0.0),
        (
            embed_leak(
                get_item_words(4)[:12] + ["changed"] + get_item_words(4)[13:], 9
            ),
            4,
            29 / 30,
            1.0,
        ),
        ("And so: Who wrote this line?", 52, 1.0, None),
        ("A lone word", 51, 1.0, None),
    ]
    clean_texts = [
        None,
        "",
        "alone",
        embed_leak(get_item_words(5)[:7], 50),
        " ".join(sorted(get_item_words(6))),
        "who wrote this letter",
    ]
    rows = list(enumerate([text for text, *_ in cases] + clean_texts))
    expected = [(doc_id, True, 1, *case[1:]) for doc_id, case in enumerate(cases)]
    expected += [
        (doc_id, False, 0, None, None, None) for doc_id, _ in rows[len(cases) :]
    ]

    input_df = corpus.documents(spark, [*rows, rows[0], (None, rows[0][1])])
    result_df = flag_contaminated(
        input_df, corpus.documents(spark, items, ITEMS_SCHEMA)
    ).drop("score")
    assert_same_rows(result_df, [*expected, expected[0], (None, *expected[0][1:])])


def test_flags_excerpts_of_long_item_at_decisive_words_threshold_but_not_below(spark):
    rng = random.Random(7)
    excerpt_length = MatchCriteria().decisive_words
    repeated_phrase = corpus.words(rng, 4)
    item_words = corpus.words(rng, 150) + repeated_phrase * 3 + corpus.words(rng, 140)
    items = [(1, " ".join(item_words[:250]), " ".join(item_words[250:]))]
    items += [
        (item_id, " ".join(item_words[20:26] + corpus.words(rng, 40)), None)
        for item_id in range(2, 9)
    ]
    excerpts = [
        item_words[start : start + excerpt_length]
        for start in range(len(item_words) - excerpt_length + 1)
    ]
    short_excerpts = [
        item_words[start : start + excerpt_length - 1] for start in (0, 60, 245)
    ]
    rows = [
        (doc_id, f"before {' '.join(excerpt)} after")
        for doc_id, excerpt in enumerate(excerpts + short_excerpts)
    ]
    result_df = flag_contaminated(
        corpus.documents(spark, rows), build.make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    expected = [(doc_id, 1 if doc_id < len(excerpts) else None) for doc_id, _ in rows]
    assert_same_rows(result_df.select("doc_id", "item_id"), expected)
    assert all(
        0 < row.score < 0.06 for row in result_df.filter("contaminated").collect()
    )


def reference_contains(doc_words, question, answer, criteria):
    item_words = question + answer
    ngram_size = criteria.run_words
    stride = max(64, 1 << (len(item_words) - 1).bit_length())
    parts = [
        part
        for part in (range(len(question)), range(len(question), len(item_words)))
        if part
    ]
    spans = [
        range(i, i + ngram_size) for i in range(len(item_words) - ngram_size + 1)
    ] + [p for p in parts if len(p) < ngram_size]
    for start in range(0, len(doc_words), stride):
        passage = f" {' '.join(doc_words[start : start + 2 * stride])} "
        matched_positions = {
            i
            for span in spans
            if f" {' '.join(item_words[i] for i in span)} " in passage
            for i in span
        }
        has_part_match = any(
            len(matched_positions & set(part)) >= criteria.min_overlap * len(part)
            for part in parts
        )
        required_words = (
            min(criteria.min_words, len(item_words))
            if has_part_match
            else criteria.decisive_words
        )
        if len(matched_positions) >= min(required_words, criteria.decisive_words):
            return True
    return False


@pytest.mark.parametrize(
    "criteria",
    [MatchCriteria(), MatchCriteria(run_words=2, min_words=3, decisive_words=6)],
)
def test_find_leaks_matches_pairwise_reference(spark, criteria):
    rng = random.Random(8)
    qa_lengths = [
        (1, 0),
        (0, 2),
        (1, 1),
        (2, 2),
        (4, 4),
        (7, 1),
        (6, 2),
        (12, 3),
        (30, 10),
        (90, 4),
        (300, 0),
    ]
    qa_pairs = [
        [corpus.words(rng, length, 300) for length in lengths]
        for lengths in qa_lengths * 2
    ]

    def embed_random_fragments(item_words):
        starts = (
            rng.randrange(-2, len(item_words)) for _ in range(rng.randrange(1, 6))
        )
        fragments = (
            item_words[max(start, 0) : start + rng.randrange(1, 10)] for start in starts
        )
        return sum(
            (
                fragment + corpus.words(rng, rng.choice([1, 9, 90]), 300)
                for fragment in fragments
            ),
            [],
        )

    tokenized_docs = [
        embed_random_fragments(question + answer) for question, answer in qa_pairs * 15
    ]
    expected = [
        (doc_id, item_id)
        for doc_id, doc_words in enumerate(tokenized_docs)
        for item_id, qa_pair in enumerate(qa_pairs)
        if reference_contains(doc_words, *qa_pair, criteria)
    ]
    items_df = build.make_dataframe(
        spark,
        [
            (item_id, *map(" ".join, qa_pair))
            for item_id, qa_pair in enumerate(qa_pairs)
        ],
        ITEMS_SCHEMA,
    )
    result_df = find_leaks(
        corpus.documents(spark, list(enumerate(map(" ".join, tokenized_docs)))),
        items_df,
        criteria,
    )
    assert len({item_id % len(qa_lengths) for _, item_id in expected}) > 8
    assert_same_rows(result_df.select("doc_id", "item_id").distinct(), expected)


def test_empty_corpus_returns_no_rows(spark):
    assert flag_contaminated(
        corpus.documents(spark, []),
        build.make_dataframe(spark, [(1, "a b c", "d")], ITEMS_SCHEMA),
    ).isEmpty()


def test_match_criteria_rejects_zero_min_words():
    with pytest.raises(ValueError, match="min_words"):
        MatchCriteria(min_words=0)


def test_empty_benchmark_flags_no_documents(spark):
    result_df = flag_contaminated(
        corpus.documents(spark, [(1, "some text")]),
        build.make_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert_same_rows(result_df.select("doc_id", "contaminated"), [(1, False)])


def test_split_uses_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree 3.5. "), (2, "Only one."), (3, None)]
    result_df = split_questions_and_answers(
        build.make_dataframe(spark, rows, "item_id BIGINT, text STRING")
    )
    assert_same_rows(
        result_df,
        [(1, "One. Two?", "\nThree 3.5. "), (2, "Only one.", ""), (3, None, None)],
    )
