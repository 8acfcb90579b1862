"""Benchmark decontamination: detect test items that have leaked into training documents.

Items are stored in a BM25 index of word trigrams, case-folded and stripped of punctuation; a shorter item
is a single term. Each document is split into overlapping passages, and each passage is used as a query.
Block-max WAND retrieves all items that reach their threshold, a lower bound on the score of any passage
containing them. Each hit is then verified by the passage's overlap with the question and the answer.

Items are bucketed by length, and each bucket has its own passage size. A match therefore depends only on
the document and the item, never on the rest of the benchmark.

The corpus is scanned but never shuffled. A benchmark too large for one broadcast is split into
several indexes that share global statistics, and the corpus is scanned once per index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    row_number,
    size,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from driftmap.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
    to_list_array,
)
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.wand import InvertedIndex, build_inverted_index, retrieve
from driftmap.llm.words import (
    Words,
    clean_text,
    folded_words,
    select_id_and_text,
    rebatch_by_text_size,
)
from driftmap.operators.relational import join_lookup, union_all

TERM_WORDS = 3
MIN_STRIDE = 64
BM25_K1 = 1.2
BM25_B = 0.75

# Target number of test item words per broadcast index. The index uses about 60 bytes per word.
INDEX_WORDS = 1 << 20

# Weights are scaled so that every item has this threshold, then rounded up to integers.
_RETRIEVAL_THRESHOLD = 1 << 30

_TOKENIZED_ITEMS_SCHEMA = """
    item_id long, question_words long, words array<long>, terms array<long>, term_words long, stride long,
    sure_terms long"""
_MATCHES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding whether a passage contains an item.

    An item's word is *matched* if it is part of an n-gram of length ``run_words`` found in the passage, or of
    a shorter question or answer found there in full. A match requires either ``decisive_words`` matched
    words, or both ``min_overlap`` of the question or answer and ``min_words`` matched words in total. Shorter
    items must match in full.

    Passages are sliding windows that start every *stride* words and span two strides. An item's stride is its
    length rounded up to a power of two, and at least ``MIN_STRIDE``. This guarantees that a quote of
    ``decisive_words`` consecutive words is found.
    """

    run_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    decisive_words: int = 13

    def __post_init__(self) -> None:
        if min(self.run_words, self.min_words, self.decisive_words) < 1:
            raise ValueError(
                "run_words, min_words and decisive_words must be at least 1."
            )


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into ``question`` and ``answer`` (the last sentence, if there are several)."""
    question = regexp_extract("text", r"(?s)^.*[.!?](?=\s+\S)", 0)
    question = when(question == "", col("text")).otherwise(question)
    answer = substr("text", length(question) + 1)
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def find_leaks(
    documents: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row per match between a passage of ``documents`` (``doc_id``, ``text``) and a test item.

    ``items`` has ``item_id``, ``question`` and ``answer``. Returns ``doc_id``, ``item_id``, the passage's
    ``first_word`` offset, its normalized BM25 ``score``, and the matched fractions ``question_overlap``
    and ``answer_overlap``, each of which is null if that part has no words.

    Null text is treated as empty. Items with no words never match, and duplicate items are counted
    once. Null ids are preserved, text is never truncated, other columns are ignored, and the result
    is empty if either input is empty.
    """
    spark = documents.sparkSession
    item_texts = items.select(
        col("item_id").cast("long"), clean_text("question"), clean_text("answer")
    )
    tokenized = item_texts.distinct().mapInArrow(
        partial(_tokenize_items, criteria), _TOKENIZED_ITEMS_SCHEMA
    )
    tokenized = settle(
        tokenized.where(size("terms") > 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    n_items, n_words = tokenized.agg(count("*"), F.sum(size("words"))).first()
    matches = [spark.createDataFrame([], from_arrow_schema(_MATCHES_SCHEMA))]
    if not n_items:
        return matches[0]

    term_weights = settle(
        _normalized_bm25_weights(tokenized, n_items, n_words / n_items)
    )
    thresholds = settle(_compute_retrieval_thresholds(term_weights))
    scaled_weight = ceil(col("share") / col("threshold") * _RETRIEVAL_THRESHOLD)
    postings = join_lookup(term_weights, thresholds, ["item"]).select(
        "term", "item", scaled_weight.alias("weight")
    )
    indexed_items = tokenized.drop("terms").join(thresholds, "item")
    n_shards = num_partitions_for(n_words, INDEX_WORDS)
    for shard_id in range(n_shards):
        in_shard = pmod(xxhash64("item"), n_shards) == shard_id
        shard_items = indexed_items.where(in_shard).toArrow().sort_by("item")
        if len(shard_items):
            broadcast = spark.sparkContext.broadcast(
                list(_build_indexes(shard_items, postings.where(in_shard).toArrow()))
            )
            search_fn = partial(_search_batches, broadcast, criteria)
            matches.append(
                settle(
                    select_id_and_text(documents).mapInArrow(
                        search_fn, matches[0].schema
                    )
                )
            )
            broadcast.destroy()
    return union_all(matches[1:])


def flag_contaminated(
    documents: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Flag each row of ``documents`` as ``contaminated`` if ``find_leaks`` finds a match in it.

    Also returns ``n_items``, the number of distinct items matched, and the ``item_id``, ``score`` and
    overlaps of the best match, with ties going to the larger id. Rows with the same id, including
    null, get the same result.
    """
    best_match = F.max(
        struct("score", "item_id", "question_overlap", "answer_overlap")
    ).alias("best")
    leaks_by_doc = (
        find_leaks(documents, items, criteria)
        .groupBy(col("doc_id").alias("leaking"))
        .agg(count_distinct(struct("item_id")).alias("n_items"), best_match)
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            col("best").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` does not flag, with all their columns."""
    leaked_ids = settle(
        find_leaks(documents, items, criteria).select("doc_id").distinct()
    )
    return documents.join(
        leaked_ids, documents["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def _tokenize_items(
    criteria: MatchCriteria, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's words and terms, and the minimum number of its terms in any matching passage."""
    run_words = criteria.run_words
    for batch in batches:
        words = folded_words(
            pc.binary_join_element_wise(batch["question"], batch["answer"], " ")
        )
        question_words = folded_words(batch["question"]).counts
        part_lengths = np.stack([question_words, words.counts - question_words])
        required_words = np.minimum(
            words.counts, min(criteria.min_words, criteria.decisive_words)
        )
        widths = np.clip(
            np.minimum(part_lengths.max(axis=0), required_words),
            1,
            min(TERM_WORDS, run_words),
        )
        width_per_word = np.repeat(widths, words.counts)
        terms = np.choose(
            width_per_word - 1, [words.ngrams(width + 1) for width in range(TERM_WORDS)]
        )
        # Required words not covered by a short question or answer must be matched by n-grams. Each n-gram
        # contains run_words - widths + 1 terms, which gives the terms-per-word ratio used below.
        min_ngram_words = required_words - (
            part_lengths * (part_lengths < run_words)
        ).sum(axis=0)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "question_words": question_words,
                "words": to_list_array(words.hashes(), words.counts),
                "terms": to_list_array(
                    terms[words.places() >= width_per_word - 1],
                    words.counts - widths + 1,
                ),
                "term_words": widths,
                "stride": 1
                << np.ceil(np.log2(np.maximum(words.counts, MIN_STRIDE))).astype(
                    np.int64
                ),
                "sure_terms": np.maximum(
                    1, -(-min_ngram_words * (run_words - widths + 1) // run_words)
                ),
            }
        )


def _normalized_bm25_weights(
    items: DataFrame, n_items: int, mean_length: float
) -> DataFrame:
    """Return each item's terms with their positions (``places``) and ``share`` of the item's BM25 self-score."""
    term_positions = (
        items.select(
            "*",
            size("words").alias("length"),
            posexplode("terms").alias("place", "term"),
        )
        .groupBy("item", "length", "sure_terms", "term")
        .agg(collect_list("place").alias("places"))
    )
    doc_frequencies = term_positions.groupBy("term").agg(count("*").alias("df"))
    term_freq = size("places")
    doc_freq = col("df")
    saturation = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
    bm25 = (
        log1p((n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        * term_freq
        * (BM25_K1 + 1)
        / (term_freq + saturation)
    )
    weight = (bm25 / F.sum(bm25).over(Window.partitionBy("item"))).alias("share")
    return join_lookup(term_positions, doc_frequencies, ["term"]).select(
        "term", "item", "places", "sure_terms", weight
    )


def _compute_retrieval_thresholds(term_weights: DataFrame) -> DataFrame:
    """Compute each item's retrieval threshold as the sum of its ``sure_terms`` lowest normalized weights.

    A term's weight is split evenly across its occurrences, so the sum over any subset of occurrences
    never exceeds their actual score.
    """
    weight_rank = row_number().over(Window.partitionBy("item").orderBy("share"))
    weight_per_occurrence = (col("share") / size("places")).alias("share")
    return (
        term_weights.select(
            "item", "sure_terms", weight_per_occurrence, explode("places")
        )
        .withColumn("is_counted", weight_rank <= col("sure_terms"))
        .where("is_counted")
        .groupBy("item")
        .agg(F.sum("share").alias("threshold"))
    )


def _build_indexes(
    items: pa.Table, postings: pa.Table
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield an inverted index and its items for each stride and term width. ``items`` must be sorted by ``item``."""
    for bucket in items.group_by(["stride", "term_words"]).aggregate([]).to_pylist():
        in_bucket = (pc.field("stride") == bucket["stride"]) & (
            pc.field("term_words") == bucket["term_words"]
        )
        bucket_items = items.filter(in_bucket)
        entries = postings.filter(pc.is_in(postings["item"], bucket_items["item"]))
        item_indices = np.searchsorted(
            bucket_items["item"].to_numpy(), entries["item"].to_numpy()
        )
        yield tuple(
            build_inverted_index(
                entries["term"].to_numpy(),
                item_indices,
                entries["weight"].to_numpy(),
                len(bucket_items),
            )
        ), bucket_items


def _search_batches(
    shared: Broadcast, criteria: MatchCriteria, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = folded_words(batch["text"])
        for index, items in shared.value:
            matches = _find_matches(
                batch["doc_id"], words, InvertedIndex(*index), items, criteria
            )
            yield pa.RecordBatch.from_pylist(list(matches), _MATCHES_SCHEMA)


def _find_matches(
    doc_ids: pa.Array,
    words: Words,
    index: InvertedIndex,
    items: pa.Table,
    criteria: MatchCriteria,
) -> Iterator[dict]:
    stride = items["stride"][0].as_py()
    width = items["term_words"][0].as_py()
    question_words = items["question_words"].to_numpy()
    thresholds = items["threshold"].to_numpy()
    doc_offsets = lengths_to_offsets(words.counts)
    for start, item_idx, score in retrieve(
        index, *_passage_terms(words, index, stride, width), _RETRIEVAL_THRESHOLD
    ):
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        passage = words.vocabulary[
            words.codes[start : min(start + 2 * stride, doc_offsets[doc_idx + 1])]
        ]
        question, answer = np.split(
            items["words"][item_idx].values.to_numpy(), [question_words[item_idx]]
        )
        if overlaps := _verify_match(
            passage.tolist(), question.tolist(), answer.tolist(), criteria
        ):
            ids = doc_ids[doc_idx].as_py(), items["item_id"][item_idx].as_py()
            normalized_score = min(
                1.0, score / _RETRIEVAL_THRESHOLD * thresholds[item_idx]
            )
            yield dict(
                zip(
                    _MATCHES_SCHEMA.names,
                    (*ids, start - doc_offsets[doc_idx], normalized_score, *overlaps),
                )
            )


def _passage_terms(
    words: Words, index: InvertedIndex, stride: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (passage start offset, posting list id) pairs for the indexed terms in each passage.

    Passages span two strides and start at every stride, so a term occurrence falls in at most two of them.
    """
    positions = words.places()
    term_ids = (
        pc.index_in(words.ngrams(width), pa.array(index.terms)).fill_null(-1).to_numpy()
    )
    ends = np.flatnonzero((term_ids >= 0) & (positions >= width - 1))
    last_passage = np.maximum((words.counts - 1) // stride - 1, 0)[
        lengths_to_segment_ids(words.counts)[ends]
    ]
    passage_indices = np.clip(
        [positions[ends] // stride - 1, (positions[ends] - width + 1) // stride],
        0,
        last_passage,
    )
    pairs = np.sort(
        (ends - positions[ends] + passage_indices * stride) * len(index.terms)
        + term_ids[ends],
        axis=None,
    )
    return np.divmod(pairs[runs(pairs)[0]], len(index.terms))


def _verify_match(
    passage: list[int], question: list[int], answer: list[int], criteria: MatchCriteria
) -> list[float | None] | None:
    """Return the matched fractions of the question and the answer, or ``None`` if the criteria are not met."""
    is_matched = _shared_ngram_mask(passage, question + answer, criteria.run_words)
    part_masks = np.split(is_matched, [len(question)])
    for mask, part in zip(part_masks, (question, answer)):
        if 0 < len(part) < criteria.run_words:
            mask |= _shared_ngram_mask(passage, part, len(part))
    overlaps = [mask.mean() if len(mask) else None for mask in part_masks]
    meets_min_overlap = (
        max(overlap or 0 for overlap in overlaps) >= criteria.min_overlap
    )
    required_words = (
        min(criteria.min_words, len(is_matched))
        if meets_min_overlap
        else criteria.decisive_words
    )
    return (
        overlaps
        if is_matched.sum() >= min(required_words, criteria.decisive_words)
        else None
    )


def _shared_ngram_mask(passage: list[int], words: list[int], run: int) -> np.ndarray:
    """Return a mask of the ``words`` covered by an n-gram of length ``run`` that also occurs in the passage."""
    passage_ngrams = set(zip(*(passage[offset:] for offset in range(run))))
    is_matched = np.zeros(len(words), bool)
    for start, ngram in enumerate(zip(*(words[offset:] for offset in range(run)))):
        if ngram in passage_ngrams:
            is_matched[start : start + run] = True
    return is_matched
