"""Test phrase mining and collocation scores against brute-force counts. All texts are synthetic."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from driftmap.llm import jobs, jobs_sql, phrases
from driftmap.llm.collocations import score_collocations, top_collocations
from driftmap.llm.phrases import (
    MiningConfig,
    run_counting_passes,
    find_frequent_phrases,
)
from tests.builders import make_dataframe
from tests.llm.corpus import documents
from tests.oracle import assert_matches_sql, assert_same_rows

SCHEMA = "text STRING, lang STRING"
PHRASES_SCHEMA = "lang STRING, phrase STRING, n_words INT, count BIGINT"
MIN_COUNT = 12


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    parts = [
        "New York",
        "of the",
        "a",
        "b",
        "É",
        "é",
        "\U0001f642 ～",
        "one two three four five six",
    ]
    parts += [f"w{index}" for index in range(60)]

    def generate_text():
        separators = rng.choices(
            [" ", "\t ", ". ", "\n", "\xa0", ",;", "\x0b"], [30, 2, 2, 1, 1, 1, 1], k=40
        )
        return "".join(
            rng.choice(parts[: rng.choice([8, 68])]) + separator
            for separator in separators
        )

    random_rows = [
        (generate_text(), rng.choice(["en", "en", "de", "und", None]))
        for _ in range(200)
    ]
    edge_cases = [
        (None, "en"),
        ("", None),
        (" .. ", "fr"),
        ("la " * 50_000, "it"),
        *[("the same row", "es")] * 12,
    ]
    return random_rows + edge_cases


def reference_count_phrases(rows, min_count=MIN_COUNT):
    counts = Counter()
    for text, lang in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            counts[lang or "und", ()] += len(words)
            for n_words in range(1, 6):
                counts.update(
                    (lang or "und", ngram)
                    for ngram in zip(*(words[offset:] for offset in range(n_words)))
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def counts_to_rows(counts):
    return [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
    ]


def reference_rank_phrases(counts, percent, top_k):
    scored = []
    for (lang, words), count in counts.items():
        phrase, total_words = " ".join(words), counts[lang, ()]
        candidates = (
            other
            for (other_lang, other), other_count in counts.items()
            if other_lang == lang and 100 * other_count >= percent * count
        )
        is_subsumed = any(
            other != words and f" {phrase} " in f" {' '.join(other)} "
            for other in candidates
        )
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        if splits and not is_subsumed:
            score, _, left_count, right_count = min(
                (1000 * count * total_words // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (lang, phrase, count, left_count, right_count, total_words, score)
            )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, ranks[lang], *rest


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(sample_share=0),
        MiningConfig(0.5, slack=-1),
        MiningConfig(filter_bytes=8),
    ],
    ids=["usual", "no sample", "too strict a sample", "full filter"],
)
def test_finds_all_frequent_phrases_regardless_of_sampling(spark, rows, mining):
    phrases_df = find_frequent_phrases(
        documents(spark, rows, SCHEMA), MIN_COUNT, mining=mining
    )
    assert_same_rows(phrases_df, counts_to_rows(reference_count_phrases(rows)))


@pytest.mark.parametrize("held", [1, 200, 1500, 10**6])
def test_task_counts_are_exact_for_any_buffer_limit(rows, monkeypatch, held):
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    batches = [
        pa.record_batch({"lang": [lang or "und"], "text": [text or ""]})
        for text, lang in rows
    ]
    accept_all_filter = SimpleNamespace(value=np.array([-1]))
    totals = pa.Table.from_batches(
        phrases._merge_partial_counts(
            phrases._count_phrases_by_shard(accept_all_filter, 5, 3, batches)
        )
    )
    assert_same_rows(
        zip(*totals.to_pydict().values()),
        counts_to_rows(reference_count_phrases(rows, min_count=0)),
    )


@pytest.mark.parametrize("share, passes", [(1, [15]), (0, [5, 4, 3, 2, 1])])
def test_only_negative_border_failures_trigger_extra_passes(spark, share, passes):
    texts_df = make_dataframe(
        spark,
        [(f"one two three four five. rare{index}",) for index in range(4)],
        "text STRING",
    )
    assert [
        pass_df.count()
        for pass_df in run_counting_passes(texts_df, 4, 5, MiningConfig(share))
    ] == passes


@pytest.mark.parametrize("percent, top", [(100, 2000), (60, 7)])
def test_scores_and_ranks_match_reference(spark, rows, percent, top):
    counts = reference_count_phrases(rows)
    scored_df = score_collocations(
        make_dataframe(spark, counts_to_rows(counts), PHRASES_SCHEMA), percent
    )
    assert_same_rows(
        top_collocations(scored_df.drop("cut"), top),
        reference_rank_phrases(counts, percent, top),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**15 + 1
    left_count = 3 * 10**15 + 3
    right_count = 10**16 + 1
    total_words = 3 * 10**16 + 2
    counts = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left_count),
        ("en", "y", 1, right_count),
        ("en", "x y", 2, phrase_count),
    ]
    assert (
        score_collocations(make_dataframe(spark, counts, PHRASES_SCHEMA)).first().score
        == 999
    )


@pytest.mark.parametrize(
    "given", [[], [(None, None), ("", "en")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_has_no_collocations(spark, given):
    assert top_collocations(
        score_collocations(find_frequent_phrases(documents(spark, given, SCHEMA)))
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.phrase_collocations(spark, sample_dir),
        jobs_sql.PHRASE_COLLOCATIONS,
        sample_dir,
    )
