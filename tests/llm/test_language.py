"""Tests for language identification on synthetic languages and held-out sample documents."""

import itertools
import random
import zlib

import numpy as np
import pytest

from driftmap.llm import jobs
from driftmap.llm.language import (
    viterbi_decode_spans,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from driftmap.sources.tables import read_table
from tests.llm import corpus

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SYLLABLES = {
    "aa": "ka lo mi nu pe",
    "bb": "sch ung ter ein ück",
    "cc": "да не ко ми ра",
    "dd": "の は 東 京 です",
}
RNG = random.Random(8)


def generate_text(language, n_words):
    return " ".join(
        "".join(RNG.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(language, 50), language)
        for doc_id, language in enumerate([*SYLLABLES] * 20)
    ]
    rows += [
        (None, None, "aa"),
        (90, "1 2 3", "digits"),
        (91, "unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        corpus.documents(spark, rows, LABELLED_SCHEMA), rows_per_language=12
    )


def predict_languages(spark, model, texts):
    return sorted(
        identify_languages(
            corpus.documents(spark, list(enumerate(texts))), model
        ).collect()
    )


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_score_matches_exhaustive_search(penalty):
    rng = np.random.default_rng(9)
    counts = np.array([3, 0, 7, 1, 6, 7, 0])
    scores = rng.normal(0, 2, (3, 12))
    codes = rng.integers(0, 12, counts.sum())
    span_starts, labels = viterbi_decode_spans(scores, codes, counts, penalty)
    word_labels = np.repeat(labels, np.diff(span_starts, append=len(codes)))

    def score_path(path, doc_codes):
        return scores[list(path), doc_codes].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    for path, doc_codes in zip(
        *(np.split(values, np.cumsum(counts)) for values in (word_labels, codes))
    ):
        best_score = max(
            score_path(candidate, doc_codes)
            for candidate in itertools.product(range(3), repeat=len(doc_codes))
        )
        assert score_path(path, doc_codes) == pytest.approx(best_score)


@pytest.mark.parametrize("penalty", [0.0, 3.0, 1e6])
def test_blockwise_decoding_matches_single_block_decoding(monkeypatch, penalty):
    rng = np.random.default_rng(10)
    counts = np.array([700, 0, 16, 17, 3, 32, 401])
    scores = rng.normal(0, 2, (4, 30)).round()
    codes = np.repeat(rng.integers(0, 30, counts.sum()), 5)[: counts.sum()]
    expected = viterbi_decode_spans(scores, codes, counts, penalty)
    monkeypatch.setattr("driftmap.llm.language.BLOCK_WORDS", 16)
    assert np.array_equal(
        viterbi_decode_spans(scores, codes, counts, penalty), expected
    )


def test_learns_hundreds_of_labels_and_breaks_ties_by_first_label(spark):
    texts = [
        "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz   ", k=200)) for _ in range(300)
    ]
    rows = [(doc_id, text, f"l{doc_id:03}") for doc_id, text in enumerate(texts)] + [
        (300, texts[0], "twin")
    ]
    large_model = train_language_model(corpus.documents(spark, rows, LABELLED_SCHEMA))
    assert [row.lang_pred for row in predict_languages(spark, large_model, texts)] == [
        label for *_, label in rows[:-1]
    ]


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        (generate_text("aa", 12), "aa"),
        (generate_text("bb", 40), "bb"),
        (generate_text("cc", 1), "cc"),
        (generate_text("dd", 3), "dd"),
    ]
    mixed = "🙂 " + "… ".join(text for text, _ in parts) + "."
    with_foreign_word = f"{generate_text('aa', 9)} {generate_text('bb', 1)} {generate_text('aa', 9).upper()}"
    first, second = predict_languages(spark, model, [mixed, with_foreign_word])
    assert [
        (mixed[start:end], language) for start, end, language in first.spans
    ] == parts
    assert first.lang_pred == "bb" and 0.6 < first.score < 0.9
    assert [span.lang for span in second.spans] == ["aa"] and second.score > 0.99


def test_handles_edge_case_texts(spark, model):
    assert model.languages == list(SYLLABLES)
    long_text = f"{generate_text('aa', 10_000)} {generate_text('cc', 15_000)}"
    *no_letter_rows, unknown_row, long_row = predict_languages(
        spark, model, [None, "", "12 ™ ́!", "ελληνικά", long_text]
    )
    assert [tuple(row)[1:] for row in no_letter_rows] == [("und", 0.0, [])] * 3
    assert (unknown_row.lang_pred, unknown_row.score, long_row.lang_pred) == (
        "aa",
        0.0,
        "cc",
    )
    assert predict_languages(spark, model, [None])[0].lang_pred == "und"


def test_empty_model_predicts_undetermined(spark):
    empty_model = train_language_model(corpus.documents(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["some words"])[0].lang_pred == "und"
    assert predict_languages(spark, empty_model, []) == []


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    monolingual = generate_text("aa", 20)
    mixed = " ".join(generate_text(language, 20) for language in SYLLABLES)
    docs_df = corpus.documents(
        spark,
        [
            (1, monolingual),
            (1, monolingual),
            (None, monolingual),
            (2, mixed),
            (3, "123"),
            (4, None),
        ],
    )
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[:3]


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    rows = jobs.language_id(spark, sample_dir).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.95
