"""Tests for Stupid Backoff scoring against a word-by-word reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from driftmap.llm import ngram_tables, words
from driftmap.llm.backoff import count_ngrams, score_documents
from driftmap.llm.staging import settle
from tests.llm import corpus
from tests.oracle import assert_same_rows

RNG = random.Random(1)
TEXTS = [
    " ".join(corpus.words(RNG, RNG.randrange(60), vocabulary=25)) for _ in range(40)
]
ROWS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (None, "W1, w2... unheard W3"),
    (50, None),
    (51, ""),
    (52, "?!"),
    (53, "lonely " * 9),
    (54, " ".join(corpus.words(RNG, 30_000, vocabulary=400))),
]


@pytest.fixture(autouse=True)
def many_blocks_and_shards(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 700)
    monkeypatch.setattr(ngram_tables, "SHARD_NGRAMS", 5000)


def split(text):
    return tuple(re.findall(r"\w+", (text or "").lower()))


def counted(texts):
    """Count n-grams of up to three words. The empty tuple maps to the total word count."""
    counts = Counter()
    for tokens in map(split, texts):
        counts[()] += len(tokens)
        counts.update(
            tokens[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(tokens) - n + 1)
        )
    return counts


def score_document(doc_id, text, counts):
    def score_ngram(ngram):
        if not ngram:
            return 1 / counts[()]
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    tokens = split(text)
    ngrams = [tokens[max(0, end - 3) : end] for end in range(1, len(tokens) + 1)]
    log_score = math.fsum(math.log10(score_ngram(ngram)) for ngram in ngrams)
    full_matches = sum(len(ngram) == 3 and counts[ngram] > 0 for ngram in ngrams)
    return (
        doc_id,
        len(tokens),
        full_matches,
        log_score,
        10 ** (-log_score / len(tokens)) if tokens else None,
    )


def round_floats(rows):
    return [
        [round(value, 5) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


def test_leave_one_out_scores_match_reference_with_multilevel_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(ngram_tables, "FAN_OUT", 2)
    corpus_counts = counted(text for _, text in ROWS)
    expected = [
        score_document(doc_id, text, corpus_counts - counted([text]))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        round_floats(score_documents(corpus.documents(spark, ROWS)).collect()),
        round_floats(expected),
    )


def test_materialized_pruned_model_scores_held_out_documents(spark):
    model_df = settle(count_ngrams(corpus.documents(spark, ROWS[:20]), min_count=2))
    pruned_counts = Counter(
        {ngram: count for ngram, count in counted(TEXTS[:20]).items() if count >= 2}
    )
    assert model_df.count() == len(pruned_counts)
    scores = score_documents(corpus.documents(spark, ROWS[20:]), model_df).collect()
    assert_same_rows(
        round_floats(scores),
        round_floats(score_document(*row, pruned_counts) for row in ROWS[20:]),
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(corpus.documents(spark, []), order=1).count() == 0


def test_count_and_join_reuse_shuffle_exchange_at_each_level(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(ngram_tables, "FAN_OUT", 2)
    blocks, _ = ngram_tables.build_word_blocks(
        corpus.documents(spark, ROWS[:5]), words.folded_words
    )
    exploded = ngram_tables.ExplodedNgrams(blocks, words.Words.hashes, 3)
    joined_df = exploded.join(exploded.count_table())
    joined_df.collect()
    joined_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 2
