"""Build hash-partitioned n-gram count tables and join them back to documents.

One Spark row per n-gram would shuffle about ten times the corpus size. Instead, documents are stored in
*blocks* of about a million words. Each block's n-grams are counted, sorted by hash and split into one
*run* per hash partition (*shard*). A run is a single row of delta-encoded hashes. The join returns each
run's counts in the same order, so neither hashes nor document ids need to be shuffled back.

Pre-aggregation reduces even a frequent n-gram to one entry per block. Each block produces at most
``FAN_OUT`` runs, and each shard receives about as many. A corpus with more shards is partitioned in
multiple levels, as in an external sort: each shard of one level is aggregated into a block of the next.
This keeps runs long and avoids shard skew at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright, xxhash64

from driftmap.llm.arrays import (
    argsort_hashes,
    lengths_to_offsets,
    pack_integers,
    runs,
    unpack_integers,
)
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.words import Words, select_id_and_text, rebatch_by_text_size

# Target number of n-grams per shard, which bounds how many a task holds in memory.
SHARD_NGRAMS = 1 << 20

# One level handles about 25 GB of text, and two levels handle 100 TB.
FAN_OUT = 4096

_BLOCK_SCHEMA = "doc_ids array<long>, counts array<long>, n_words long, vocabulary binary, codes binary"
_RUN_SCHEMA = (
    "block long, shard long, size long, first long, gaps binary, counts binary"
)
_LOOKUP_RESULT_SCHEMA = "block long, shard long, size long, counts binary"


def build_word_blocks(
    documents: DataFrame, tokenize: Callable[[pa.Array], Words]
) -> tuple[DataFrame, int]:
    """Tokenize all texts once and materialise them as blocks. Returns the blocks and total word count."""

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            words = tokenize(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["doc_id"]
                    ),
                    "counts": [words.counts],
                    "n_words": [len(words.codes)],
                    "vocabulary": [words.vocabulary.tobytes()],
                    # Byte-shuffle the codes: grouping bytes by significance compresses much better.
                    "codes": [words.codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
                }
            )

    blocks = select_id_and_text(documents).mapInArrow(to_blocks, _BLOCK_SCHEMA)
    blocks = settle(blocks.withColumn("block", monotonically_increasing_id()))
    return blocks, blocks.agg(F.sum("n_words")).first()[0] or 0


class ExplodedNgrams:
    """Each block's hashes from ``extract_ngrams``, encoded as runs across ``n_shards`` partitions."""

    def __init__(
        self,
        blocks: DataFrame,
        extract_ngrams: Callable[[Words], np.ndarray],
        n_shards: int,
    ):
        level = _ShardingLevel.of(FAN_OUT, n_shards)
        self._shards = n_shards
        self._runs = [_build_initial_runs(blocks, extract_ngrams, level)]
        while level.ranges < n_shards:
            previous_level = level
            level = _ShardingLevel.of(level.ranges * FAN_OUT, n_shards)
            self._runs.append(_merge_runs(self._runs[-1], previous_level, level))

    def count_table(self, min_count: int = 1) -> DataFrame:
        """Return the total ``count`` of each ``ngram`` hash that occurs at least ``min_count`` times."""

        def count_frequent_ngrams(shard: pa.Table) -> pa.Table:
            ngrams, totals = _aggregate_counts(shard)
            return pa.table({"ngram": ngrams, "count": totals}).filter(
                totals >= min_count
            )

        return (
            self._runs[-1]
            .groupBy("shard")
            .applyInArrow(count_frequent_ngrams, "ngram long, count long")
        )

    def join(self, table: DataFrame) -> DataFrame:
        """Left join each block's runs to a count table, using a count of 0 for unmatched n-grams."""
        sharded = table.select(
            _get_shard_id(col("ngram"), self._shards).alias("shard"), "ngram", "count"
        )
        *earlier_levels, final_level = (level.groupBy("shard") for level in self._runs)
        results = final_level.cogroup(sharded.groupBy("shard")).applyInArrow(
            _look_up_counts, _LOOKUP_RESULT_SCHEMA
        )
        for level_runs in reversed(earlier_levels):
            results = level_runs.cogroup(results.groupBy("block")).applyInArrow(
                _propagate_counts, _LOOKUP_RESULT_SCHEMA
            )
        return results


def apply_per_block(
    blocks: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Array, Words, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's document ids, words and lookup results from ``answers``."""

    def process_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
        return func(block["doc_ids"][0].values, _decode_words(block), block_results)

    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def unpack_lookup_counts(answers: pa.Table) -> np.ndarray:
    """Return the counts of one block's distinct n-grams in ascending hash order."""
    return _decode_counts(answers.sort_by("shard"))


class _ShardingLevel(NamedTuple):
    """One partitioning level: a shard covers one of ``ranges`` hash ranges in one of ``zones`` corpus subsets."""

    ranges: int
    zones: int

    @classmethod
    def of(cls, n_ranges: int, n_shards: int) -> _ShardingLevel:
        return cls(min(n_ranges, n_shards), num_partitions_for(n_shards, n_ranges))

    def runs(
        self, block: int, zone_key: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Split a block's sorted n-grams into delta-encoded runs. ``zone_key`` determines the zone."""
        hash_range = ((ngrams >> 32) + (1 << 31)) * self.ranges >> 32
        starts, sizes = runs(hash_range)
        deltas = np.diff(ngrams, prepend=0)
        deltas[starts] = 0
        return pa.table(
            {
                "block": np.full(len(starts), block),
                "shard": zone_key % self.zones * self.ranges + hash_range[starts],
                "size": sizes,
                "first": ngrams[starts],
                "gaps": pack_integers(deltas, sizes),
                "counts": pack_integers(counts, sizes),
            }
        )


def _build_initial_runs(
    blocks: DataFrame,
    extract_ngrams: Callable[[Words], np.ndarray],
    level: _ShardingLevel,
) -> DataFrame:
    def to_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams_and_counts = np.unique(
                extract_ngrams(_decode_words(block)), return_counts=True
            )
            block_id = block["block"][0].as_py()
            zone_key = block["origin"][0].as_py()
            yield from level.runs(block_id, zone_key, *ngrams_and_counts).to_batches()

    return (
        blocks.drop("doc_ids")
        .withColumn("origin", xxhash64("block"))
        .mapInArrow(to_runs, _RUN_SCHEMA)
    )


def _merge_runs(
    previous_runs: DataFrame, previous_level: _ShardingLevel, level: _ShardingLevel
) -> DataFrame:
    def merge_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        return level.runs(
            shard_id, shard_id // previous_level.ranges, *_aggregate_counts(shard)
        )

    return previous_runs.groupBy("shard").applyInArrow(merge_shard, _RUN_SCHEMA)


def _aggregate_counts(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngrams = _decode_ngrams(shard)
    order = argsort_hashes(ngrams)
    starts, _ = runs(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(_decode_counts(shard)[order], starts)


def _look_up_counts(asked: pa.Table, known: pa.Table) -> pa.Table:
    order = argsort_hashes(known["ngram"].to_numpy())
    return _build_lookup_result(
        asked, known["ngram"].to_numpy()[order], known["count"].to_numpy()[order]
    )


def _propagate_counts(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_lookup_result(
        asked, _aggregate_counts(asked)[0], unpack_lookup_counts(answers)
    )


def _build_lookup_result(
    asked: pa.Table, known: np.ndarray, known_counts: np.ndarray
) -> pa.Table:
    ngrams = _decode_ngrams(asked)
    indices = np.searchsorted(known, ngrams)
    counts = np.where(
        np.append(known, 0)[indices] == ngrams, np.append(known_counts, 0)[indices], 0
    )
    packed_counts = pack_integers(counts, asked["size"].to_numpy())
    return asked.select(["block", "shard", "size"]).append_column(
        "counts", packed_counts
    )


def _get_shard_id(ngram: Column, n_shards: int) -> Column:
    return shiftright((shiftright(ngram, 32) + (1 << 31)) * n_shards, 32)


def _decode_words(block: pa.RecordBatch | pa.Table) -> Words:
    byte_planes = np.frombuffer(block["codes"][0].as_buffer(), np.uint8).reshape(4, -1)
    return Words(
        np.frombuffer(block["vocabulary"][0].as_py(), np.int64),
        byte_planes.T.ravel().view(np.int32),
        block["counts"][0].values.to_numpy(),
    )


def _decode_ngrams(shard: pa.Table) -> np.ndarray:
    sizes = shard["size"].to_numpy()
    prefix_sums = np.cumsum(unpack_integers(shard["gaps"], sizes))
    return prefix_sums + np.repeat(
        shard["first"].to_numpy() - prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )


def _decode_counts(rows: pa.Table) -> np.ndarray:
    return unpack_integers(rows["counts"], rows["size"].to_numpy())
