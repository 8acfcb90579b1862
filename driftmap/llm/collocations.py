"""Collocation extraction: find frequent phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from driftmap.llm.staging import settle
from driftmap.operators.relational import join_lookup
from driftmap.session import settings

SCORE_SCALE = 1000
RANKING_BUCKETS = 1024

_PHRASE_KEYS = ["lang", "phrase"]

# For rank limits up to this threshold, Spark applies the top-k filter in each task before the shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def score_collocations(phrases: DataFrame, subsumption_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from ``find_frequent_phrases`` by its lowest-scoring split.

    Returns ``lang``, ``phrase``, the phrase count ``a``, the counts ``l`` and ``r`` of the subphrases left and
    right of the split position ``cut``, the language's word count ``n``, and ``score``, which is exactly
    ``floor(1000 a n / (l r))``. Ties go to the earliest split. A phrase is dropped if a longer frequent phrase
    contains it and has at least ``subsumption_percent`` of its count, the way "new york" subsumes "york".
    """
    candidates = phrases.filter(col("n_words") > 1).select(
        *_PHRASE_KEYS, "n_words", col("count").alias("a")
    )
    n_words = col("n_words")
    split_pos = col("cut")

    # A phrase is never more frequent than its subphrases, so checking phrases one word longer is sufficient.
    longest_subphrases = explode(
        array(_slice_phrase(n_words - 1), _slice_phrase(1 - n_words))
    ).alias("phrase")
    superphrase_counts = candidates.select("lang", longest_subphrases, "a").filter(
        col("phrase").contains(" ")
    )
    superphrase_counts = superphrase_counts.groupBy(*_PHRASE_KEYS).agg(
        F.max("a").alias("longer")
    )
    is_subsumed = _as_decimal("longer") * 100 >= _as_decimal("a") * subsumption_percent
    splits = (
        candidates.join(superphrase_counts, _PHRASE_KEYS, "left")
        .filter(col("longer").isNull() | ~is_subsumed)
        .withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    )
    for count_col, subphrase in {
        "l": _slice_phrase(split_pos),
        "r": _slice_phrase(split_pos - n_words),
    }.items():
        counts = phrases.select("lang", "phrase", "count").toDF(
            "lang", "part", count_col
        )
        splits = join_lookup(
            splits.withColumn("part", subphrase), counts, ["lang", "part"]
        )
    lang_totals = settle(
        phrases.filter(n_words == 0).select("lang", col("count").alias("n"))
    )

    score = call_function(
        "div",
        _as_decimal("a") * _as_decimal("n") * SCORE_SCALE,
        _as_decimal("l") * _as_decimal("r"),
    )
    min_score_split = F.min(struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return (
        join_lookup(splits, lang_totals, ["lang"])
        .groupBy("phrase", "lang", "a", "n")
        .agg(min_score_split)
        .select(
            *_PHRASE_KEYS,
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "weakest.cut",
        )
    )


def top_collocations(scored: DataFrame, top_k: int = 2000) -> DataFrame:
    """Return the ``top_k`` phrases per language with their ``rank`` by score, then count, then phrase bytes.

    Phrases are ranked within hash buckets first, so the final ranking sees at most
    ``RANKING_BUCKETS * top_k`` rows per language.
    """
    ranked = scored
    for partition_keys in (
        ["lang", pmod(xxhash64("phrase"), RANKING_BUCKETS)],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top_k
        )
    with settings(scored.sparkSession, {_WINDOW_GROUP_LIMIT_SETTING: str(top_k)}):
        ranked = settle(ranked)
    return ranked.select("lang", col("rank").cast("long"), *scored.drop("lang").columns)


def _slice_phrase(count: Column) -> Column:
    """Return the first ``count`` words of the phrase, or the last ``-count`` words if it is negative."""
    return call_function("substring_index", col("phrase"), lit(" "), count)


def _as_decimal(col_name: str) -> Column:
    return col(col_name).cast("decimal(19,0)")
