"""Language identification with span-level labels for mixed-language texts.

Each word's candidate languages are restricted to those that use its script, then scored with naive
Bayes over character n-grams. Viterbi decoding finds the label sequence with the highest total score,
with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from driftmap.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    slice_by_size,
    segment_sums,
    to_list_array,
)
from driftmap.llm.scripts import (
    N_CLASSES,
    ScriptWords,
    character_classes,
    split_words_by_script,
)
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.words import (
    CHUNK_BYTES,
    clean_text,
    ngram_hashes,
    rebatch_by_text_size,
)
from driftmap.operators.relational import join_lookup

UNDETERMINED = "und"

# Number of hash buckets for n-gram features. Storage is sparse, at most 1 MB per language.
NUM_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 4

# Longer texts are split into blocks of this many words, which are decoded in parallel.
BLOCK_WORDS = 1024

# Models with more languages than this use smaller text chunks to bound the score matrix's memory.
_FULL_CHUNK_LANGUAGES = 16

# Minimum share of a language's training letters for a script to count as used by that language.
MIN_SCRIPT_SHARE = 0.02

# In natural log units: the cap on one word's evidence against a language, and the cost of a language
# switch. Together they prevent a single outlier word from forming its own span.
MAX_WORD_EVIDENCE = 6.0
SWITCH_PENALTY = 10.0

_SMOOTHING = 0.01
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


class LanguageModel(NamedTuple):
    """Per-language hashed n-grams and log probabilities, indexed by ``offsets``, plus script usage."""

    languages: list[str]
    offsets: np.ndarray
    features: np.ndarray
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    character_classes: np.ndarray


def train_language_model(
    documents: DataFrame, rows_per_language: int = 5000
) -> LanguageModel:
    """Train a model on labelled ``documents``. See ``count_features`` for the input requirements."""
    return load_language_model(count_features(documents, rows_per_language))


def count_features(documents: DataFrame, rows_per_language: int = 5000) -> DataFrame:
    """Count features in ``documents`` (``doc_id``, ``text``, ``lang``), skipping null texts and labels.

    Returns a persistable table of ``features`` and ``counts`` per ``lang``, for any number of languages.
    Larger languages are downsampled to about ``rows_per_language`` rows by a hash of id and text, and
    texts are deduplicated. Languages with no letters are omitted. Other columns are ignored.
    """
    labelled = documents.select("doc_id", "text", col("lang").cast("string"))
    labelled = labelled.dropna(subset=["text", "lang"])
    entries = sort_array(collect_list(struct("feature", "count")))
    return (
        join_lookup(labelled, settle(labelled.groupBy("lang").count()), ["lang"])
        .filter(pmod(xxhash64("doc_id", "text"), col("count")) < rows_per_language)
        .select(clean_text("lang"), clean_text())
        .distinct()
        .mapInArrow(
            partial(_count_partial_features, character_classes()),
            "lang string, feature long, count double",
        )
        .groupBy("lang", col("feature").cast("int").alias("feature"))
        .agg(F.sum("count").cast("float").alias("count"))
        .groupBy("lang")
        .agg(entries["feature"].alias("features"), entries["count"].alias("counts"))
    )


def load_language_model(feature_counts: DataFrame) -> LanguageModel:
    """Build a model from the output of ``count_features``."""
    table = feature_counts.toArrow().sort_by("lang")
    (features, sizes), (counts, _) = from_list_array(
        table["features"]
    ), from_list_array(table["counts"])
    language_indices = lengths_to_segment_ids(sizes)
    is_ngram = features < NUM_FEATURES
    letter_counts = np.zeros((len(table), N_CLASSES))
    letter_counts[language_indices[~is_ngram], features[~is_ngram] - NUM_FEATURES] = (
        counts[~is_ngram]
    )
    frequencies = (
        counts / np.bincount(language_indices, counts * is_ngram)[language_indices]
    )
    return LanguageModel(
        table["lang"].to_pylist(),
        lengths_to_offsets(segment_sums(is_ngram, sizes)),
        features[is_ngram],
        np.log(frequencies[is_ngram] + _SMOOTHING / NUM_FEATURES).astype(np.float32),
        letter_counts >= MIN_SCRIPT_SHARE * letter_counts.sum(axis=1, keepdims=True),
        character_classes(),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``documents`` (``doc_id``, ``text``) using only its full text.

    Returns ``doc_id``, ``lang_pred`` (the language with the most letters, first by name on a tie),
    ``score`` (that language's share of the letters, weighted by span confidence) and ``spans``, each
    with a ``lang`` and a character range from ``start`` (inclusive) to ``end`` (exclusive).

    Null texts, texts with no letters, and all texts under an empty model yield ``und`` with score 0
    and no spans. Letters in scripts unknown to the model lower the score. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    result = _language_prediction_column(documents.sparkSession, model).alias("result")
    return documents.select("doc_id", result).select("doc_id", "result.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language score exceeds ``min_score``, preserving all columns."""
    return documents.filter(
        _language_prediction_column(documents.sparkSession, model)["score"] > min_score
    )


def viterbi_decode_spans(
    scores: np.ndarray, codes: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a batch of texts and return the first word index and label of each span.

    Word ``i`` scores ``scores[label, codes[i]]``, and ``word_counts`` gives each text's length. A label
    switch always extends the best path so far, so backtracking only needs each word's best label and
    the start of that label's span.

    Each block of a long text starts from a guessed state and is recomputed whenever the previous block's
    final state differs. Score deficits are capped at the penalty, so a wrong guess converges quickly and
    two passes usually give the exact result (Maleki, Musuvathi and Mytkowicz, 2014).
    """
    offsets = lengths_to_offsets(word_counts)
    n_blocks = -(-word_counts // BLOCK_WORDS)
    block_starts = np.repeat(offsets[:-1], n_blocks) + ranges(0, n_blocks) * BLOCK_WORDS
    sizes = np.diff(block_starts, append=offsets[-1])
    is_continuation = np.append(ranges(0, n_blocks) > 0, False)
    labels = np.empty(offsets[-1], np.int32)
    span_starts = np.empty(offsets[-1], np.int64)
    initial_scores = np.zeros((len(scores), len(block_starts) + 1), scores.dtype)
    final_span_starts = np.full((len(scores), len(block_starts)), -1)
    blocks = np.arange(len(block_starts))
    while len(blocks):
        blocks = blocks[np.argsort(-sizes[blocks], kind="stable")]
        first_words = block_starts[blocks]
        path_scores = initial_scores[:, blocks]
        active = np.arange(len(blocks))
        # Spans that start in an earlier block use -1 as a placeholder start until all blocks converge.
        label_starts = np.broadcast_to(
            np.where(is_continuation[blocks], -1, first_words), path_scores.shape
        )
        active_counts = len(blocks) - np.cumsum(np.bincount(sizes[blocks]))
        for step, n_active in enumerate(active_counts[:-1].tolist()):
            positions = first_words[:n_active] + step
            path_scores = path_scores[:, :n_active]
            active = active[:n_active]
            label_starts = np.where(
                path_scores < -penalty, positions, label_starts[:, :n_active]
            )
            path_scores = np.maximum(path_scores, -penalty) + scores.take(
                codes[positions], axis=1
            )
            best_labels = path_scores.argmax(axis=0)
            path_scores -= path_scores[best_labels, active]
            labels[positions], span_starts[positions] = (
                best_labels,
                label_starts[best_labels, active],
            )
        next_blocks = blocks[active] + 1
        is_stale = is_continuation[next_blocks] & (
            initial_scores[:, next_blocks] != path_scores
        ).any(axis=0)
        final_span_starts[:, blocks[active]], blocks = (
            label_starts,
            next_blocks[is_stale],
        )
        initial_scores[:, blocks] = path_scores[:, is_stale]
    unresolved = np.flatnonzero(span_starts < 0)
    final_span_starts = np.maximum.accumulate(final_span_starts, axis=1)
    span_starts[unresolved] = final_span_starts[
        labels[unresolved], lengths_to_segment_ids(sizes)[unresolved] - 1
    ]

    is_span_end = np.zeros(offsets[-1], bool)
    span_ends = offsets[1:][word_counts > 0]
    text_starts = offsets[:-1][word_counts > 0]
    while len(span_ends):
        is_span_end[span_ends - 1] = True
        span_ends = span_starts[span_ends - 1]
        span_ends, text_starts = (
            span_ends[span_ends > text_starts],
            text_starts[span_ends > text_starts],
        )
    return span_starts[is_span_end], labels[is_span_end]


def _language_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        chunk_bytes = CHUNK_BYTES // num_partitions_for(
            len(local_model.languages), _FULL_CHUNK_LANGUAGES
        )
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes)
        return pa.concat_arrays(
            [_predict_languages(texts[chunk], local_model) for chunk in chunks]
        )

    return predict_batch(clean_text())


def _extract_features(words: ScriptWords) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the hashed n-gram ending at each letter of the distinct words."""
    letters = words.letters.astype(np.int64)
    positions = ranges(0, words.lengths + 2)
    return (
        ngram_hashes(letters, positions, width) & (NUM_FEATURES - 1)
        for width in range(1, MAX_NGRAM_LENGTH + 1)
    )


def _count_partial_features(
    classes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each language's partial n-gram counts, followed by its letter counts per script."""
    for chunk in rebatch_by_text_size(batches):
        for language in chunk["lang"].unique():
            words = split_words_by_script(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), classes
            )
            word_counts = np.bincount(words.codes, minlength=len(words.lengths))
            weights = np.repeat(word_counts, words.lengths + 2)
            ngram_counts = sum(
                np.bincount(features, weights, NUM_FEATURES)
                for features in _extract_features(words)
            )
            counts = np.append(
                ngram_counts,
                np.bincount(words.scripts, word_counts * words.lengths, N_CLASSES),
            )
            feature_ids = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(feature_ids)),
                feature_ids,
                counts[feature_ids].astype(float),
            ]
            yield pa.record_batch(columns, names=["lang", "feature", "count"])


def _score_words(words: ScriptWords, model: LanguageModel) -> np.ndarray:
    """Score each distinct word under each language, relative to the word's best-scoring language."""
    is_candidate = model.uses_script[:, words.scripts]
    scores = np.zeros(is_candidate.shape, np.float32)
    features = list(_extract_features(words))
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        language_slice = slice(*model.offsets[language : language + 2])
        log_probabilities = np.full(
            NUM_FEATURES, np.log(_SMOOTHING / NUM_FEATURES), np.float32
        )
        log_probabilities[model.features[language_slice]] = model.log_probabilities[
            language_slice
        ]
        letter_scores = sum(
            log_probabilities.take(feature_ids) for feature_ids in features
        )
        scores[language] = (
            segment_sums(letter_scores, words.lengths + 2) / MAX_NGRAM_LENGTH
        )
    # Words in a script unknown to the model score equally for all languages.
    is_known_script = is_candidate.any(axis=0)
    best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
    relative_scores = np.where(
        is_candidate, np.maximum(scores - best_scores, -MAX_WORD_EVIDENCE), -np.inf
    )
    return np.where(is_known_script, relative_scores, 0).astype(np.float32)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    words = split_words_by_script(
        texts if model.languages else pa.repeat("", len(texts)), model.character_classes
    )
    scores = _score_words(words, model)
    span_starts, labels = viterbi_decode_spans(
        scores, words.codes, words.counts, SWITCH_PENALTY
    )
    n_words = np.diff(span_starts, append=len(words.codes))
    text_indices = (
        np.searchsorted(lengths_to_offsets(words.counts), span_starts, "right") - 1
    )

    totals = np.array(
        [segment_sums(row[words.codes], n_words) for row in scores]
    ).reshape(len(scores), len(span_starts))
    odds = np.exp(totals - totals.max(axis=0, initial=-np.inf))
    confidence = odds[labels, np.arange(len(span_starts))] / odds.sum(axis=0)
    known_letters = (words.lengths * model.uses_script.any(axis=0)[words.scripts])[
        words.codes
    ]
    names = pa.array([*model.languages, UNDETERMINED])
    support = np.zeros((len(texts), len(names)))
    np.add.at(
        support,
        (text_indices, labels),
        segment_sums(known_letters, n_words) * confidence,
    )

    spans = pa.StructArray.from_arrays(
        [
            words.starts[span_starts],
            words.ends[span_starts + n_words - 1],
            names.take(labels),
        ],
        ["start", "end", "lang"],
    )
    columns = [
        names.take(
            np.where(words.counts > 0, support.argmax(axis=1), len(model.languages))
        ),
        np.minimum(
            support.max(axis=1)
            / np.maximum(segment_sums(words.lengths[words.codes], words.counts), 1),
            1,
        ),
        to_list_array(spans, np.bincount(text_indices, minlength=len(texts))),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "spans"])
