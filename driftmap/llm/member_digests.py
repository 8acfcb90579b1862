"""Streaming digests of the conversation ids that terminate at each prefix trie node."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from driftmap.llm.prefix_trie import NODE_KEY, PrefixTrie

_BATCH_ROWS = 10_000


def with_terminal_ids_digest(trie: PrefixTrie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the hex SHA-256 of its terminal ids, ascending and comma-joined.

    SHA-256 has no partial aggregation, so each node's ids stream through a single task, one shard at a time.
    """
    joined_ids = array_join(col("members").cast("array<string>"), ",").alias("listed")
    digests = (
        trie.ends.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, col("members")[0])
        .select(*NODE_KEY, joined_ids)
        .mapInArrow(_digests, "conv_id long, depth long, ends_sha256 string")
    )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(node_rows: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (*_, joined_ids) in enumerate(node_rows):
            hasher.update(f",{joined_ids}".encode() if index else joined_ids.encode())
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    node_digests = (
        (*key, compute_digest(group))
        for key, group in itertools.groupby(rows, lambda row: row[:2])
    )
    for chunk in itertools.batched(node_digests, _BATCH_ROWS):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), names=[*NODE_KEY, "ends_sha256"]
        )
