"""Frequent phrase mining with Toivonen's algorithm ("Sampling large databases for association rules", 1996).

A sample of the clauses is mined with a lowered support threshold to produce *candidate* phrases. Their
*negative border* is the set of non-candidates whose (n-1)-word prefix and suffix are both candidates; every
unigram is in one of the two sets. A full pass over the clauses counts both. A border phrase that turns out
to be frequent is a *failure*: it becomes a candidate, and another pass counts the newly extended border.
Once a pass has no failures, every uncounted phrase contains a subphrase that is known to be infrequent.

Neither set is enumerated explicitly. Each task uses Bloom filters of the candidates to identify which of its
phrases belong to them, and counts their hashes. False positives, hash collisions and aggregating across
languages can only admit extra phrases. Admitted phrases are then counted exactly, by language and text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from driftmap.llm.arrays import argsort_hashes, runs, splitmix64, to_list_array
from driftmap.llm.language import UNDETERMINED
from driftmap.llm.ngram_tables import SHARD_NGRAMS, ExplodedNgrams, build_word_blocks
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.words import (
    Words,
    clean_text,
    split_words_with_spellings,
    rebatch_by_text_size,
)
from driftmap.operators.bloom import HASH_BIT_OFFSETS, BloomFilter
from driftmap.operators.relational import union_all
from driftmap.scratch import save_with_metrics
from driftmap.session import task_count

# Clause delimiters. Phrases never span these characters.
CLAUSE_END = r"[.,;:!?\x0A-\x0D]"

# The low bits of a phrase hash store its word count.
_WIDTH_MASK = 15

# A pass's shard count is based on its phrase start positions, plus this fraction of all words to allow for
# Bloom filter false positives.
_FALSE_POSITIVE_RATE = 0.05

# Approximate number of phrase strings a task buffers before flushing.
HELD_PHRASES = 1 << 19

_PHRASE_KEYS = ["lang", "phrase", "n_words"]
_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long"


@dataclass(frozen=True)
class MiningConfig:
    """Performance settings for phrase mining. None of them affect the result.

    A phrase becomes a candidate if its sample count is at most ``slack`` standard deviations below the
    expected sample count of a phrase at the support threshold. More slack makes the full pass larger and
    extra passes less likely. A Bloom filter uses two bytes per phrase, capped at ``filter_bytes``; an
    undersized filter causes more infrequent phrases to be counted.
    """

    sample_share: float = 0.2
    slack: float = 3.0
    filter_bytes: int = 64 << 20

    def sample_threshold(self, min_count: int) -> int:
        """Return the minimum sample count for a phrase to become a candidate."""
        expected = min_count * self.sample_share
        return max(
            1,
            math.floor(
                expected - self.slack * math.sqrt(expected * (1 - self.sample_share))
            ),
        )


def find_frequent_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Find phrases of up to ``max_words`` words that occur at least ``min_count`` times within a language.

    Reads ``text`` and ``lang``, and returns ``lang``, ``phrase``, ``n_words`` and the exact ``count``,
    including overlapping occurrences. Words are split on spaces or tabs, lowercased (ASCII only), and
    joined with a single space. The count of the empty phrase is the total word count of its language.

    Null text is treated as empty and a null language as ``und``. Texts are never truncated, duplicate rows
    are all counted, other columns are ignored, and empty input produces empty output.
    """
    if min_count < 1 or not 1 <= max_words <= _WIDTH_MASK:
        raise ValueError(
            f"min_count must be positive, and max_words between 1 and {_WIDTH_MASK}."
        )
    language = make_valid_utf8(coalesce(col("lang").cast("string"), lit(UNDETERMINED)))
    texts = documents.select(language.alias("lang"), clean_text())
    hashes = union_all(list(run_counting_passes(texts, min_count, max_words, mining)))
    n_frequent = hashes.count()
    frequent_filter = _broadcast_bloom_filter(hashes, n_frequent, mining)
    shards = max(
        task_count(documents.sparkSession), num_partitions_for(n_frequent, HELD_PHRASES)
    )
    count_phrases = partial(_count_phrases_by_shard, frequent_filter, max_words, shards)
    counts = settle(
        texts.mapInArrow(
            count_phrases, f"shard int, run array<struct<{_COUNTS_SCHEMA}>>"
        )
        .repartitionById(shards, "shard")
        .mapInArrow(_merge_partial_counts, _COUNTS_SCHEMA)
        .filter(col("count") >= min_count)
    )
    frequent_filter.destroy()
    return counts


def run_counting_passes(
    texts: DataFrame, min_count: int, max_words: int, mining: MiningConfig
) -> Iterator[DataFrame]:
    """Yield the frequent hashes (column ``ngram``) found by the full pass, then by each additional pass."""
    blocks, n_words = build_word_blocks(
        texts.withColumn("doc_id", lit(None)), lambda batch: _tokenize_clauses(batch)[0]
    )

    def count_hashes(
        extract_hashes: partial, n_positions: float, threshold: int
    ) -> DataFrame:
        shards = num_partitions_for(
            math.ceil(n_positions + n_words * _FALSE_POSITIVE_RATE), SHARD_NGRAMS
        )
        return ExplodedNgrams(blocks, extract_hashes, shards).count_table(threshold)

    share = mining.sample_share
    sample_threshold = mining.sample_threshold(min_count)
    sample_counts = count_hashes(
        partial(_sample_phrase_hashes, share, max_words),
        n_words * share,
        sample_threshold,
    )
    candidates, n_new = save_with_metrics(sample_counts, F.count("*"), save=settle)
    new_candidates, filters, n_positions = candidates, [], n_words
    while n_new or not filters:
        filters = [*filters, _broadcast_bloom_filter(new_candidates, n_new, mining)]
        frequent = settle(
            count_hashes(
                partial(_new_candidate_hashes, filters, max_words),
                n_positions,
                min_count,
            )
        )
        yield frequent
        is_extendable = col("ngram").bitwiseAND(_WIDTH_MASK) < max_words
        failures = frequent.filter(is_extendable).join(candidates, "ngram", "left_anti")
        new_candidates, n_new, n_positions = save_with_metrics(
            failures, F.count("*"), 2 * F.sum("count"), save=settle
        )
    for broadcast in filters:
        broadcast.destroy()


def _broadcast_bloom_filter(
    hashes: DataFrame, count: int, mining: MiningConfig
) -> Broadcast:
    (words,) = BloomFilter(
        hashes.select("ngram"), count, mining.filter_bytes
    ).words.toArrow()["words"]
    return hashes.sparkSession.sparkContext.broadcast(words.values.to_numpy())


def _tokenize_clauses(texts: pa.Array) -> tuple[Words, pa.Array]:
    """Split texts into clauses, and return each clause's words and the string for each distinct word."""
    return split_words_with_spellings(
        pc.split_pattern_regex(texts, CLAUSE_END).flatten()
    )


def _might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """NumPy equivalent of ``BloomFilter.might_contain``, where ``words`` is the filter's bit array."""
    probed_words = words[
        (hashes.view(np.uint64) >> 32).astype(np.uint32) % np.uint32(len(words))
    ]
    is_set = np.ones(len(hashes), np.int64)
    for offset in HASH_BIT_OFFSETS:
        is_set &= probed_words >> (hashes >> offset & 63)
    return is_set.astype(bool)


def _first_matching_filter(
    filters: Sequence[np.ndarray], hashes: np.ndarray
) -> np.ndarray:
    first_match = np.full(len(hashes), len(filters) + 1, np.int8)
    unmatched = np.arange(len(hashes))
    for filter_number, words in enumerate(filters, start=1):
        is_match = _might_contain(words, hashes[unmatched])
        first_match[unmatched[is_match]], unmatched = (
            filter_number,
            unmatched[~is_match],
        )
    return first_match


def _tag_with_width(hashes: np.ndarray, width: int) -> np.ndarray:
    return hashes.view(np.int64) & ~_WIDTH_MASK | width


def _generate_candidates(
    words: Words, max_words: int, filters: Sequence[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length n, generate the phrases whose (n-1)-word prefix and suffix both pass the filters.

    Yields their start positions, their hashes, the number of filters needed to admit both subphrases, and
    the number needed to also admit the phrase itself (``len(filters) + 1`` if no filter matches it).
    With no filters, nothing is pruned.
    """
    word_hashes = words.hashes().view(np.uint64)
    has_next = np.append(words.places()[1:] > 0, False)
    vocab_hashes = splitmix64(words.vocabulary.view(np.uint64))
    starts = np.arange(len(word_hashes))
    chained = vocab_hashes[words.codes]
    subphrase_depth = np.ones(len(word_hashes), np.int8)
    for width in range(1, max_words + 1):
        hashes = _tag_with_width(chained, width)
        if width == 1:
            phrase_depth = _first_matching_filter(
                filters, _tag_with_width(vocab_hashes, width)
            )[words.codes]
        else:
            phrase_depth = np.maximum(
                _first_matching_filter(filters, hashes), subphrase_depth
            )
        yield starts, hashes, subphrase_depth, phrase_depth
        subphrase_depth = np.maximum(phrase_depth[:-1], phrase_depth[1:])
        is_adjacent = (np.diff(starts) == 1) & has_next[starts[:-1]]
        extendable = np.flatnonzero(
            is_adjacent & (subphrase_depth <= max(len(filters), 1))
        )
        starts = starts[extendable]
        subphrase_depth = subphrase_depth[extendable]
        chained = splitmix64(chained[extendable] + word_hashes[starts + width])


def _sample_phrase_hashes(share: float, max_words: int, words: Words) -> np.ndarray:
    """Return the hashes of all phrases in a sample of the clauses. Sampling is deterministic across task retries."""
    is_sampled = (
        np.random.default_rng([len(words.codes), words.codes.sum()]).random(
            len(words.counts)
        )
        < share
    )
    sample = Words(
        words.vocabulary,
        words.codes[np.repeat(is_sampled, words.counts)],
        words.counts[is_sampled],
    )
    return np.concatenate(
        [hashes for _, hashes, _, _ in _generate_candidates(sample, max_words, [])]
    )


def _new_candidate_hashes(
    shared: Sequence[Broadcast], max_words: int, words: Words
) -> np.ndarray:
    """Return the hashes of the candidate and negative border phrases newly introduced by the last filter."""
    levels = _generate_candidates(
        words, max_words, [broadcast.value for broadcast in shared]
    )
    return np.concatenate(
        [
            hashes[subphrase_depth == len(shared)]
            for _, hashes, subphrase_depth, _ in levels
        ]
    )


def _count_phrases_by_shard(
    frequent: Broadcast, max_words: int, shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts of phrases that pass the filter, and partition them into one run per shard."""
    counts = (
        table
        for chunk in rebatch_by_text_size(batches)
        for table in _count_chunk_phrases(frequent.value, max_words, chunk)
    )
    for totals in _sum_counts_by_key(counts, ["hash", *_PHRASE_KEYS], HELD_PHRASES):
        shard = (totals["hash"].to_numpy() >> 32) % shards
        order = np.argsort(shard)
        starts, sizes = runs(shard[order])
        entries = (
            totals.select([*_PHRASE_KEYS, "count"])
            .take(order)
            .to_struct_array()
            .combine_chunks()
        )
        yield pa.record_batch(
            {
                "shard": shard[order[starts]].astype(np.int32),
                "run": to_list_array(entries, sizes),
            }
        )


def _count_chunk_phrases(
    frequent: np.ndarray, max_words: int, chunk: pa.RecordBatch
) -> Iterator[pa.Table]:
    def build_table(
        language: pa.Scalar,
        width: int,
        hashes: Sequence,
        phrases: Sequence,
        counts: Sequence,
    ) -> pa.Table:
        constants = {
            "lang": pa.repeat(language, len(counts)),
            "n_words": np.full(len(counts), width, np.int32),
        }
        return pa.table(
            {"hash": hashes, "phrase": phrases, "count": counts, **constants}
        )

    for language in chunk["lang"].unique():
        words, spellings = _tokenize_clauses(
            chunk["text"].filter(pc.equal(chunk["lang"], language))
        )
        yield build_table(language, 0, [0], [""], [len(words.codes)])
        for width, (starts, hashes, _, phrase_depth) in enumerate(
            _generate_candidates(words, max_words, [frequent]), start=1
        ):
            matched = np.flatnonzero(phrase_depth == 1)
            matched = matched[argsort_hashes(hashes[matched])]
            codes = [words.codes[starts[matched] + offset] for offset in range(width)]
            run_starts, counts = runs(*codes)
            phrases = pc.binary_join_element_wise(
                *[spellings.take(word_codes[run_starts]) for word_codes in codes], " "
            )
            yield build_table(
                language, width, hashes[matched[run_starts]], phrases, counts
            )


def _merge_partial_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entries = (pa.Table.from_struct_array(batch["run"].flatten()) for batch in batches)
    return (
        batch
        for totals in _sum_counts_by_key(entries, _PHRASE_KEYS, math.inf)
        for batch in totals.to_batches()
    )


def _sum_counts_by_key(
    tables: Iterable[pa.Table], keys: list[str], max_rows: float
) -> Iterator[pa.Table]:
    """Sum ``count`` by key, flushing the partial aggregate whenever it exceeds ``max_rows`` distinct keys."""

    def sum_counts(parts: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(parts)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"}).select(
            parts[0].column_names
        )

    buffer, n_pending = [], 0
    for table in tables:
        buffer.append(table)
        n_pending += len(table)
        if n_pending > HELD_PHRASES:
            buffer, n_pending = [sum_counts(buffer)], 0
            if len(buffer[0]) > max_rows:
                yield buffer.pop()
    if buffer:
        yield sum_counts(buffer)
