"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Items of equal length are interchangeable, so the whole corpus is planned from its length histogram,
which has at most ``capacity`` rows. Each item is then assigned a slot by its rank among items of the
same length. The packing is as tight as a single-machine packing.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from driftmap.errors import InvalidInputError
from driftmap.llm.bin_plans import BinPattern, plan_bins
from driftmap.llm.staging import settle
from driftmap.operators.relational import join_lookup

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row of ``length`` tokens a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Ties in length
    are broken by ``keys``, so the result is independent of input partitioning. Duplicate rows are
    packed separately. Rows with a null or non-positive length get nulls, and a length above ``capacity``
    raises ``InvalidInputError``. Existing ``sequence_id`` and ``offset`` columns are replaced and all
    others are preserved. Empty input produces empty output.
    """
    length = when(col("length") > 0, col("length")).otherwise(0).cast("long")
    item = struct("*").alias("item")
    items = settle(pieces.drop("sequence_id", "offset")).select(
        item, length.alias("length")
    )
    histogram = dict(
        items.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise InvalidInputError(
            f"{histogram[capacity + 1]} pieces are longer than {capacity} tokens."
        )
    patterns = plan_bins(
        {length: count for length, count in histogram.items() if length}, capacity
    )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(patterns)
    ).withColumnRenamed("length", "seat_length")

    ranked = _with_rank_in_length(
        items, [histogram.get(length, 0) for length in range(capacity + 1)], keys
    )
    join_condition = expr(
        "length = seat_length AND rank >= first_rank AND rank < end_rank"
    )
    # There are at most a few patterns per length, so the broadcast size is bounded by capacity alone.
    return ranked.join(broadcast(slots), join_condition, "left").selectExpr(
        "item.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and each piece's document id and offset."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _build_slot_table(patterns: Sequence[BinPattern]) -> pa.Table:
    """Build one row per pattern and length, with its rank range and starting sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for contents, n_bins in patterns:
        offset = 0
        for length, per_bin in contents.items():
            values = (
                length,
                next_rank[length],
                next_rank[length] + per_bin * n_bins,
                per_bin,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_FIELDS, values)))
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_FIELDS, pa.int64()))
    )


def _with_rank_in_length(
    items: DataFrame, counts: Sequence[int], keys: Sequence[str]
) -> DataFrame:
    """Assign each item a zero-based rank among items of the same length.

    The n items of each length are salted into about sqrt(n) buckets. This keeps partitions small for
    both the window over a bucket's items and the window over a length's buckets.
    """
    key_columns = [col("item")[key] for key in keys]
    n_buckets = from_json(
        lit(json.dumps([math.isqrt(count) + 1 for count in counts])), "array<long>"
    )
    salted = items.withColumn(
        "bucket", pmod(xxhash64(*key_columns), n_buckets[col("length")])
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_offsets = (
        salted.groupBy("length", "bucket")
        .count()
        .withColumn("shift", running_total - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy(*key_columns)
    )
    numbered = join_lookup(
        salted.withColumn("number", row_number), bucket_offsets, ["length", "bucket"]
    )
    return numbered.select(
        "item", "length", (col("shift") + col("number") - 1).alias("rank")
    )
