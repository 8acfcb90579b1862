"""Write and read token shards in shuffled training order.

Documents are concatenated in id order and split into fixed-length sequences. A keyed permutation assigns
each sequence a *slot*, its index in the training order, and each slot range is one shard file of raw token
ids. Slot ``s`` is at byte offset ``(s - first_slot) * stride`` in its shard, so a trainer can read
sequentially and resume with a single seek. The output is deterministic given the documents and the key.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
    when,
    xxhash64,
)

from driftmap.llm.arrays import lengths_to_offsets, to_binary_array
from driftmap.llm.feistel import FeistelPermutation
from driftmap.llm.shard_files import (
    FILE_FIELDS,
    PendingFile,
    commit_manifest,
    open_manifest_entry,
    read_manifest,
    resolve_uncommitted_folder,
)
from driftmap.llm.staging import num_partitions_for, settle
from driftmap.llm.tokens import TOKEN_SEGMENT_SCHEMA, Tokenizer
from driftmap.llm.words import select_id_and_text

_SHARD_SCHEMA = f"{FILE_FIELDS}, first_slot long, n_sequences long"
_LAYOUT_SCHEMA = "sequence_length long, sequences_per_shard long, dtype string, end_id long, n_tokens long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, {_LAYOUT_SCHEMA}"
_READ_BYTES = 8 << 20


@dataclass(frozen=True)
class _ShardLayout:
    """Layout metadata shared by all shards of a dataset. ``n_tokens`` excludes padding."""

    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    n_tokens: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize


def write_training_order(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    permutation_key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 16384,
    eos_id: int | None = None,
    passes: int = 3,
) -> DataFrame:
    """Tokenize ``documents_df`` (``doc_id``, ``text``), write shuffled shards, and return the manifest.

    Token ids are little-endian uint16 if the vocabulary fits, otherwise uint32. Every document ends with
    ``eos_id``, which defaults to the highest special token id and also pads the final sequence. The write
    is split into ``passes`` batches of shards to limit how much data is shuffled at once.

    A null or empty text produces only ``eos_id``, and a long text spans as many sequences as needed.
    Duplicate rows are preserved, null document ids sort first, and ties are broken by a hash of the
    text. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents_df.sparkSession
    folder = resolve_uncommitted_folder(spark, folder)
    eos_id = max(tokenizer.special_ids, default=0) if eos_id is None else eos_id
    dtype = "<u2" if max(tokenizer.size - 1, eos_id) < 1 << 16 else "<u4"
    segments_df, n_tokens = _tokenize_with_offsets(
        documents_df, tokenizer, sequence_length, eos_id, dtype
    )
    layout = _ShardLayout(sequence_length, sequences_per_shard, dtype, eos_id, n_tokens)
    fragments_df = _split_into_sequence_fragments(segments_df, layout, permutation_key)

    shard_id = expr(f"slot DIV {sequences_per_shard}")
    shard_ids = range(-(-layout.n_sequences // sequences_per_shard))
    entries = []
    for shard_batch in itertools.batched(
        shard_ids, num_partitions_for(len(shard_ids), passes)
    ):
        # Slots are contiguous, so the partition boundaries are known without sampling.
        written_df = (
            fragments_df.filter(shard_id.between(shard_batch[0], shard_batch[-1]))
            .repartitionById(len(shard_batch), (shard_id - shard_batch[0]).cast("int"))
            .sortWithinPartitions("slot", "position")
            .mapInArrow(partial(_write_shards, folder, layout), _SHARD_SCHEMA)
        )
        entries += [
            entry.asDict() | asdict(layout) for entry in settle(written_df).collect()
        ]
    commit_manifest(folder, entries)
    return read_manifest(spark, folder, _MANIFEST_SCHEMA)


def read_sequences(spark: SparkSession, folder: str, from_slot: int = 0) -> DataFrame:
    """Read the ``slot``, ``file``, ``byte_offset`` and raw ``ids`` of each sequence, starting at ``from_slot``."""
    shards_df = read_manifest(spark, folder, _MANIFEST_SCHEMA)
    remaining_shards_df = shards_df.filter(
        col("first_slot") + col("n_sequences") > from_slot
    )
    schema = "slot long, file string, byte_offset long, ids binary"
    return remaining_shards_df.mapInArrow(partial(_read_shards, from_slot), schema)


def sequence_in_slot(slot: Column, n_sequences: int, permutation_key: str) -> Column:
    """Return the original zero-based index of the sequence assigned to ``slot``."""
    return _apply_permutation(
        FeistelPermutation(n_sequences, permutation_key).backward, slot
    )


def _apply_permutation(permute, indices: Column) -> Column:
    @arrow_udf("long")
    def permute_udf(values: pa.Array) -> pa.Array:
        return pa.array(permute(values.to_numpy()))

    return permute_udf(indices)


def _tokenize_with_offsets(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    eos_id: int,
    dtype: str,
) -> tuple[DataFrame, int]:
    """Return token segments with their global token offset in ``position``, and the total token count."""

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for segments in tokenizer.pieces(batches, max_length, eos_id, dtype):
            offsets = offset + lengths_to_offsets(segments["length"].to_numpy())
            offset = offsets[-1]
            yield segments.append_column("position", pa.array(offsets[:-1]))

    segments_df = settle(
        select_id_and_text(documents_df)
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(tokenize_partition, f"{TOKEN_SEGMENT_SCHEMA}, position long")
        .select(spark_partition_id().alias("range"), "position", "length", "ids")
    )
    # The unpartitioned window and the broadcast are cheap: both process only one row per partition.
    partition_offset = F.sum("size").over(Window.orderBy("range")) - col("size")
    offsets_df = settle(
        segments_df.groupBy("range")
        .agg(F.sum("length").alias("size"))
        .withColumn("shift", partition_offset)
    )
    with_offsets_df = segments_df.join(broadcast(offsets_df), "range").withColumn(
        "position", expr("position + shift")
    )
    return with_offsets_df, offsets_df.agg(F.sum("size")).first()[0] or 0


def _split_into_sequence_fragments(
    segments_df: DataFrame, layout: _ShardLayout, permutation_key: str
) -> DataFrame:
    """Split segments at sequence boundaries, assign each fragment its slot, and pad the final sequence."""
    seq_len = layout.sequence_length
    position = col("position")
    segment_end = expr("position + length")
    sequence_indices = expr(
        f"sequence(position DIV {seq_len}, (position + length - 1) DIV {seq_len})"
    )
    start = greatest(position, col("sequence") * seq_len)
    end = least(segment_end, (col("sequence") + 1) * seq_len)
    ids = substring(
        "ids", (start - position) * layout.id_bytes + 1, (end - start) * layout.id_bytes
    )
    padding = np.full(-layout.n_tokens % seq_len, layout.end_id, layout.dtype).tobytes()
    return segments_df.withColumn("sequence", explode(sequence_indices)).select(
        _apply_permutation(
            FeistelPermutation(layout.n_sequences, permutation_key).forward,
            col("sequence"),
        ).alias("slot"),
        "position",
        when(end == layout.n_tokens, concat(ids, lit(padding)))
        .otherwise(ids)
        .alias("ids"),
    )


def _write_shards(
    folder: str, layout: _ShardLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fragments = (
        row for batch in batches for row in zip(batch["slot"].to_numpy(), batch["ids"])
    )
    for shard_id, shard_fragments in itertools.groupby(
        fragments, lambda row: int(row[0]) // layout.sequences_per_shard
    ):
        file = PendingFile(folder)
        for _, ids in shard_fragments:
            file.write(ids.as_buffer())
        first_slot = shard_id * layout.sequences_per_shard
        n_sequences = min(layout.sequences_per_shard, layout.n_sequences - first_slot)
        if file.size != n_sequences * layout.sequence_length * layout.id_bytes:
            raise OSError(
                f"Shard {shard_id} got {file.size} bytes, which are not {n_sequences} sequences."
            )
        entry = file.publish(f"tokens-{shard_id:08d}-{{digest}}.bin")
        yield pa.RecordBatch.from_pylist(
            [entry | {"first_slot": first_slot, "n_sequences": n_sequences}]
        )


def _read_shards(
    from_slot: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        stride = shard["sequence_length"] * np.dtype(shard["dtype"]).itemsize
        n_skipped = max(0, from_slot - shard["first_slot"])
        batch_size = max(1, _READ_BYTES // stride)
        with open_manifest_entry(shard) as file:
            file.seek(n_skipped * stride)
            for start in range(n_skipped, shard["n_sequences"], batch_size):
                row_indices = np.arange(
                    start, min(start + batch_size, shard["n_sequences"])
                )
                data = np.frombuffer(file.read(len(row_indices) * stride), np.uint8)
                yield pa.record_batch(
                    {
                        "slot": shard["first_slot"] + row_indices,
                        "file": pa.repeat(shard["file"], len(row_indices)),
                        "byte_offset": row_indices * stride,
                        "ids": to_binary_array(data, np.full(len(row_indices), stride)),
                    }
                )
