"""Build a prefix trie of conversation turns and compute the potential savings from prefix caching.

Each turn is hashed to a digest, making each conversation a path of digests. Sorted paths are split into
shards of bounded size, regardless of skew from shared prefixes or duplicate conversations. Each shard is
encoded as balanced parentheses, from which one task computes all its subtree statistics. The few nodes
that span shards are then merged.

Path length is bounded by ``TURNS_PER_SEGMENT``. Longer conversations are split into *segments*, and each
later segment starts with a hash of all preceding turns. A segment also includes the first turn of the next
one and carries the totals of its descendants, so that all segments can be processed in parallel.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from driftmap.llm.staging import settle
from driftmap.llm.trie_shards import (
    PARTIAL_NODE_SCHEMA,
    SHARD_SCHEMA,
    SYMBOL_BYTES,
    encode_shards,
    measure_shards,
)
from driftmap.operators.relational import join_lookup, with_dense_rank
from driftmap.scratch import save_with_metrics

TURNS_PER_SEGMENT = 4096
TURNS_PER_SHARD = 1 << 17

NODE_KEY = ["conv_id", "depth"]
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct prefix of turns. A node's *members* are the conversations sharing it.

    ``nodes`` is keyed by ``conv_id`` (the smallest member ID) and ``depth``. Each row has ``parent_conv_id``,
    ``n_convs`` (member count), ``n_children`` and ``n_words`` (word count of the last turn). ``n_leaves`` and
    ``saved_tokens`` are totals over the subtree, including the node itself. A node saves its words once for
    every member after the first.

    ``ends`` lists the conversations that end at each node in ``members``, sorted ascending. Very long lists
    are split across rows with non-overlapping ID ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_size: int = TURNS_PER_SHARD,
    segment_size: int = TURNS_PER_SEGMENT,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with the root at depth 0.

    ``conversations`` may supply additional ``conv_id`` values, which have no turns and end at the root.

    A null role or text is treated as empty. Texts are never truncated and are compared by 128 bits of
    SHA-256. Null turn numbers sort first, and ties are broken by digest so that identical conversations get
    identical paths. A duplicate row counts as another turn. Rows with a null ``conv_id`` are dropped and
    other columns are ignored. With no conversations, the result has no rows, not even the root.
    """
    segments, max_top = save_with_metrics(
        _split_into_segments(turns, conversations, segment_size),
        F.max("top"),
        save=settle,
    )
    zero_totals = {
        name: lit(0).cast("long") for name in ("leaves_below", "saved_below")
    }
    if not max_top:
        return _build_trie_from_segments(
            segments.withColumns(zero_totals), shard_size, segment_size
        )
    deep_trie = _build_trie_from_segments(
        segments.filter(col("top") > 0).withColumns(zero_totals),
        shard_size,
        segment_size,
    )
    return _build_trie_from_segments(
        settle(_with_subtree_totals(segments, deep_trie.nodes, segment_size)),
        shard_size,
        segment_size,
    )


def with_depth(
    turns: DataFrame, *order_by: str, most_in_task: int = TURNS_PER_SEGMENT
) -> DataFrame:
    """Add ``depth``, the 1-based row number within each ``conv_id``. Long conversations are range-partitioned."""
    depth = row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    turn_counts = turns.groupBy("conv_id").count()
    long_convs, n_long = save_with_metrics(
        turn_counts.filter(col("count") > most_in_task), count("*"), save=settle
    )
    if not n_long:
        return turns.withColumn("depth", depth)
    long_conv_turns = join_lookup(turns, long_convs, ["conv_id"], "left_semi")
    long_conv_turns = settle(
        long_conv_turns.withColumn("_row", monotonically_increasing_id())
    )
    ranked = with_dense_rank(
        long_conv_turns, "depth", ["conv_id"], *map(col, [*order_by, "_row"])
    ).drop("_row")
    return (
        join_lookup(turns, long_convs, ["conv_id"], "left_anti")
        .withColumn("depth", depth)
        .unionByName(ranked)
    )


def _split_into_segments(
    turns: DataFrame, conversations: DataFrame | None, segment_size: int
) -> DataFrame:
    """Return ``path`` and ``n_words`` per segment. ``top`` is its start depth, a multiple of ``segment_size``."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    conv_id = col("conv_id").cast("long")
    depth = col("depth").cast("long")
    top = col("top")
    symbol = _digest(concat_ws(":", octet_length(role), role, text)).alias("symbol")
    n_words = regexp_count(text, lit(_WORD_PATTERN)).alias("n_words")
    hashed_turns = settle(
        turns.filter(conv_id.isNotNull()).select(conv_id, "turn", symbol, n_words)
    )
    hashed_turns = with_depth(hashed_turns, "turn", "symbol", most_in_task=segment_size)
    if conversations is not None:
        roots = conversations.filter(conv_id.isNotNull()).select(
            conv_id, lit(0).alias("depth")
        )
        hashed_turns = hashed_turns.unionByName(roots, allowMissingColumns=True)

    first_top = _segment_start_depth(greatest(depth - 1, lit(1)), segment_size)
    segment_turn = when(
        depth > top, struct("depth", F.hex("symbol").alias("symbol"), "n_words")
    )
    path_without_overlap = substring("path", 1, SYMBOL_BYTES * segment_size)
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("top")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_hashes = (xxhash64(lit(salt), top, path_without_overlap) for salt in (0, 1))
    prefix_hashes = [
        coalesce(bit_xor(hash_col).over(preceding_window), lit(0))
        for hash_col in segment_hashes
    ]
    return (
        hashed_turns.withColumn(
            "top", explode(sequence(first_top, depth, lit(segment_size)))
        )
        .groupBy("conv_id", "top")
        .agg(sort_array(collect_list(segment_turn)).alias("steps"))
        .select(
            "conv_id",
            "top",
            unhex(array_join("steps.symbol", "")).alias("path"),
            "steps.n_words",
        )
        .withColumn(
            "path", concat(unhex(format_string("%016x%016x", *prefix_hashes)), "path")
        )
        .withColumn("n_words", array_prepend("n_words", 0))
    )


def _with_subtree_totals(
    segments: DataFrame, deep_nodes: DataFrame, segment_size: int
) -> DataFrame:
    """Add each segment's descendant totals. Attributing a node to its smallest member avoids double counting."""
    totals = deep_nodes.groupBy(
        "conv_id", _segment_start_depth(col("depth"), segment_size).alias("top")
    ).agg(
        count_if(col("n_children") == 0).alias("leaves_below"),
        F.sum((col("n_convs") - 1) * col("n_words")).alias("saved_below"),
    )
    descendant_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("top"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return segments.join(totals, ["conv_id", "top"], "left").withColumns(
        {
            name: coalesce(F.sum(name).over(descendant_window), lit(0))
            for name in ("leaves_below", "saved_below")
        }
    )


def _build_trie_from_segments(
    segments: DataFrame, shard_size: int, segment_size: int
) -> PrefixTrie:
    sorted_segments = segments.repartitionByRange(
        "path", "conv_id"
    ).sortWithinPartitions("path", "conv_id")
    shards = sorted_segments.mapInArrow(
        partial(encode_shards, shard_size), SHARD_SCHEMA
    )
    shards = settle(shards.withColumn("shard", monotonically_increasing_id()))
    with_neighbours = shards.join(_get_adjacent_paths(shards), "shard")
    partial_nodes = settle(
        with_neighbours.mapInArrow(
            partial(measure_shards, segment_size), PARTIAL_NODE_SCHEMA
        )
    )

    is_shared = col("spine").isNotNull()
    members = col("ends").alias("members")
    min_aggs = [
        F.min(name).alias(name)
        for name in (*NODE_KEY, "n_words", "parent_spine", "is_own")
    ]
    sum_aggs = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    shared_nodes = settle(
        partial_nodes.filter(is_shared).groupBy("spine").agg(*min_aggs, *sum_aggs)
    )

    def resolve_shared_ids(df: DataFrame, join_key: str, id_col: str) -> DataFrame:
        """Replace each shared node's shard-local ID with its smallest member ID across all shards."""
        id_lookup = shared_nodes.select("spine", "conv_id").toDF(join_key, id_col)
        resolved = join_lookup(
            df.filter(isnotnull(join_key)).drop(id_col), id_lookup, [join_key]
        )
        return df.filter(isnull(join_key)).unionByName(resolved)

    nodes = partial_nodes.filter(~is_shared).unionByName(
        shared_nodes, allowMissingColumns=True
    )
    nodes = resolve_shared_ids(nodes.filter("is_own"), "parent_spine", "parent_conv_id")
    return PrefixTrie(
        nodes.select(*NODE_KEY, "parent_conv_id", *_TOTAL_COLUMNS, "n_words"),
        resolve_shared_ids(
            partial_nodes.filter("is_own AND size(ends) > 0"), "spine", "conv_id"
        ).select(*NODE_KEY, members),
    )


def _get_adjacent_paths(shards: DataFrame) -> DataFrame:
    """Return the paths just before and after each ``shard``. Only shard IDs enter the unpartitioned window."""
    window = Window.orderBy("shard")
    adjacent_ids = lag("shard").over(window).alias("previous"), lead("shard").over(
        window
    ).alias("next")
    return (
        shards.select("shard", *adjacent_ids)
        .join(
            shards.select("shard", "last_path").toDF("previous", "previous_path"),
            "previous",
            "left",
        )
        .join(
            shards.select("shard", "first_path").toDF("next", "next_path"),
            "next",
            "left",
        )
    )


def _segment_start_depth(depth: Column, segment_size: int) -> Column:
    """Return the start depth of the segment containing a node at ``depth``, which must be at least 1."""
    return depth - 1 - (depth - 1) % segment_size


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, SYMBOL_BYTES)
