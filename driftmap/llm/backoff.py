"""Stupid backoff language model scoring (Brants et al., 2007), implemented as joins on n-gram count tables.

A word's score is ``count(n-gram) / count(context)`` for the longest known n-gram that ends with it,
multiplied by ``backoff`` for each longer n-gram missing from the model. An out-of-vocabulary word backs
off once more, to the reciprocal of the model's total word count. Contexts never cross document boundaries.
Words are case-folded alphanumeric sequences, and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from driftmap.llm import ngram_tables
from driftmap.llm.arrays import (
    argsort_hashes,
    lengths_to_segment_ids,
    runs,
    segment_sums,
)
from driftmap.llm.ngram_tables import ExplodedNgrams, unpack_lookup_counts
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.words import Words, folded_words
from driftmap.operators.relational import union_all

_SCORES_SCHEMA = "doc_id long, n_words long, n_full_matches long, log10_score double"


def count_ngrams(documents: DataFrame, order: int = 3, min_count: int = 1) -> DataFrame:
    """Build a reusable model: the ``count`` of each ``ngram`` hash for every ``width`` up to ``order``.

    N-grams that occur fewer than ``min_count`` times are dropped. The width-0 row holds the total word count.
    """
    blocks, n_words = ngram_tables.build_word_blocks(documents, folded_words)
    n_shards = num_partitions_for(n_words, ngram_tables.SHARD_NGRAMS)
    count_tables = [
        documents.sparkSession.createDataFrame(
            [(0, 0, n_words)], "width int, ngram long, count long"
        )
    ]
    for width in range(1, order + 1):
        exploded = ExplodedNgrams(
            blocks, partial(_full_width_ngrams, width=width), n_shards
        )
        count_tables.append(
            exploded.count_table(min_count).withColumn("width", lit(width))
        )
    return union_all(count_tables)


def score_documents(
    documents: DataFrame,
    model: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score every row of ``documents`` (``doc_id``, ``text``).

    ``model`` is a saved result of ``count_ngrams``. If omitted, each document is scored leave-one-out
    against the counts of all *other* rows, since a model never backs off on text it was trained on.

    Returns ``doc_id``, ``n_words``, ``n_full_matches`` (words whose full-order n-gram was found),
    ``log10_score`` (summed over all words) and ``perplexity``. Text that is null or has no words scores 0
    with a null perplexity. Duplicate rows are scored separately and contribute to each other's counts.
    Null ids are preserved, text is never truncated, other columns are ignored, and empty input returns
    an empty result.
    """
    blocks, n_words = ngram_tables.build_word_blocks(documents, folded_words)
    model_words, max_table_rows = n_words, n_words
    if model is not None:
        total_words = F.sum(when(col("width") == 0, col("count")))
        model_words, model_rows = model.agg(
            coalesce(total_words, lit(0)), count("*")
        ).first()
        max_table_rows = max(n_words, model_rows)
    n_shards = num_partitions_for(max_table_rows, ngram_tables.SHARD_NGRAMS)

    # Process widths sequentially so that only one width's n-grams are on disk at a time.
    lookup_results = []
    for width in range(1, order + 1):
        exploded = ExplodedNgrams(
            blocks, partial(_full_width_ngrams, width=width), n_shards
        )
        if model is None:
            # Singleton n-grams appear in no other document, so dropping them does not affect scores.
            count_table = exploded.count_table(min_count=2)
        else:
            count_table = model.filter(col("width") == width)
        joined = settle(exploded.join(count_table))
        lookup_results.append(joined.withColumn("width", lit(width)))

    score_fn = partial(_score_block, order, backoff, model_words, model is None)
    scores = ngram_tables.apply_per_block(
        blocks, union_all(lookup_results), score_fn, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _full_width_ngrams(words: Words, width: int) -> np.ndarray:
    return words.ngrams(width)[words.places() >= width - 1]


def _score_block(
    order: int,
    backoff: float,
    model_words: int,
    leave_own_out: bool,
    doc_ids: pa.Array,
    words: Words,
    answers: pa.Table,
) -> pa.Table:
    doc_indices = lengths_to_segment_ids(words.counts)
    positions = words.places()
    context_counts = np.maximum(model_words - words.counts * leave_own_out, 1)[
        doc_indices
    ]
    scores = 1 / context_counts
    for width in range(1, order + 1):
        end_indices = np.flatnonzero(positions >= width - 1)
        ngrams = words.ngrams(width)
        end_indices = end_indices[argsort_hashes(ngrams[end_indices])]
        ngrams = ngrams[end_indices]
        model_counts = np.repeat(
            unpack_lookup_counts(answers.filter(pc.field("width") == width)),
            runs(ngrams)[1],
        )
        if leave_own_out:
            _, in_doc_counts = runs(ngrams, doc_indices[end_indices])
            model_counts = np.maximum(
                model_counts - np.repeat(in_doc_counts, in_doc_counts), 0
            )
        counts = np.zeros(len(positions), np.int64)
        counts[end_indices] = model_counts
        np.multiply(scores, backoff, out=scores, where=positions >= width - 1)
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.counts,
            "n_full_matches": segment_sums(counts > 0, words.counts),
            "log10_score": segment_sums(np.log10(scores), words.counts),
        }
    )
