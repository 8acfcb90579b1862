"""Executor-side prefix trie operations: encode sorted paths into shards and compute their node statistics.

A path is a sequence of 16-byte symbols, and a *shard* is the forest built from a contiguous range of sorted
paths. A shard can share nodes with adjacent shards only along its first and last paths, called its *spines*.
Each shard computes partial aggregates for these shared nodes, which can be summed across shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftmap.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    ranges,
    splitmix64,
    slice_by_size,
    to_binary_array,
    to_list_array,
)
from driftmap.llm.parentheses import BalancedParentheses, encode_paths

SYMBOL_BYTES = 16

# ``members`` and ``tops`` hold one value per path. The other arrays hold one per node, in depth-first order.
SHARD_SCHEMA = """
    parentheses binary, n_words array<long>, n_ends array<long>, leaves_below array<long>,
    saved_below array<long>, members array<long>, tops array<long>, first_path binary, last_path binary"""
PARTIAL_NODE_SCHEMA = """
    conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, n_words long, ends array<long>, spine binary, parent_spine binary, is_own boolean"""


def encode_shards(
    shard_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode sorted paths into shards of up to roughly ``shard_turns`` symbols, one row per shard."""
    for batch in batches:
        for shard_slice in slice_by_size(
            pc.list_value_length(batch["n_words"]).to_numpy(), shard_turns
        ):
            yield _encode(batch[shard_slice])


def measure_shards(
    piece_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial node statistics per shard, given the adjacent shards' ``previous_path`` and ``next_path``.

    ``is_own`` is false for nodes that only link a chunk of a long conversation to the previous or next chunk.
    """
    for batch in batches:
        for row_idx in range(len(batch)):
            yield _compute_node_stats(
                {name: batch[name][row_idx] for name in batch.schema.names}, piece_turns
            )


def _encode(paths: pa.RecordBatch) -> pa.RecordBatch:
    n_words, lengths = from_list_array(paths["n_words"])
    symbols = _decode_symbols(b"".join(paths["path"].to_pylist()))
    starts = lengths_to_offsets(lengths)[:-1]
    prefix_lengths = np.append(0, np.minimum(lengths[1:], lengths[:-1]))
    current_idx = ranges(starts, prefix_lengths)
    previous_idx = ranges(np.roll(starts, 1), prefix_lengths)
    mismatch_idx = current_idx[
        (symbols[current_idx] != symbols[previous_idx]).any(axis=1)
    ]
    mismatch_paths = np.searchsorted(starts, mismatch_idx, "right") - 1
    np.minimum.at(prefix_lengths, mismatch_paths, mismatch_idx - starts[mismatch_paths])

    # A path sorts before any path that extends it, so it ends at the most recently opened node.
    end_nodes = np.cumsum(lengths - prefix_lengths) - 1

    def sum_by_end_node(values: np.ndarray | int) -> np.ndarray:
        totals = np.zeros(end_nodes[-1] + 1, np.int64)
        np.add.at(totals, end_nodes, values)
        return totals

    fields = {
        "parentheses": encode_paths(lengths, prefix_lengths).tobytes(),
        "n_words": n_words[
            ranges(starts + prefix_lengths, lengths - prefix_lengths)
        ].astype(np.int64),
        "n_ends": sum_by_end_node(1),
        "leaves_below": sum_by_end_node(paths["leaves_below"].to_numpy()),
        "saved_below": sum_by_end_node(paths["saved_below"].to_numpy()),
        "members": paths["conv_id"].to_numpy(),
        "tops": paths["top"].to_numpy(),
        "first_path": paths["path"][0].as_py(),
        "last_path": paths["path"][-1].as_py(),
    }
    return pa.record_batch({name: [value] for name, value in fields.items()})


def _compute_node_stats(
    shard: dict[str, pa.Scalar], piece_turns: int
) -> pa.RecordBatch:
    n_words, n_ends, leaves_below, saved_below, conv_ids, start_depths = (
        shard[name].values.to_numpy()
        for name in (
            "n_words",
            "n_ends",
            "leaves_below",
            "saved_below",
            "members",
            "tops",
        )
    )
    tree = BalancedParentheses(np.frombuffer(shard["parentheses"].as_py(), np.uint8))
    opens = tree.opens()
    closes = tree.find_close(opens)
    levels = tree.excess_before(opens)
    nodes = np.arange(len(opens))
    subtree_ends = tree.rank_open(closes)

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_ends] - prefix_sums[nodes]

    left_hashes = _hash_shared_prefixes(shard["first_path"], shard["previous_path"])
    right_hashes = _hash_shared_prefixes(shard["last_path"], shard["next_path"])
    in_prev_shard = nodes < len(left_hashes)
    in_next_shard = (subtree_ends == len(nodes)) & (levels < len(right_hashes))
    node_hashes = np.zeros((len(nodes), 2), np.uint64)
    node_hashes[in_prev_shard], node_hashes[in_next_shard] = left_hashes, right_hashes
    spines = pc.if_else(
        in_prev_shard | in_next_shard,
        to_binary_array(node_hashes, np.full(len(nodes), SYMBOL_BYTES)),
        None,
    )

    n_convs = sum_subtrees(n_ends)
    conv_offsets = lengths_to_offsets(n_ends)[:-1]
    spans = np.column_stack([conv_offsets, conv_offsets + n_convs]).ravel()
    min_conv_ids = np.minimum.reduceat(np.append(conv_ids, 0), spans)[::2]
    parents = _find_parent_indices(levels)
    depths = start_depths[conv_offsets] + levels
    is_own = (depths == 0) | (levels > 0) & (levels <= piece_turns)
    is_false_leaf = (closes == opens + 1) & (in_next_shard | ~is_own)
    local_leaf_counts = tree.rank_leaf(closes) - tree.rank_leaf(opens)
    return pa.record_batch(
        {
            "conv_id": min_conv_ids,
            "depth": depths,
            "parent_conv_id": pa.array(min_conv_ids[parents], mask=levels == 0),
            "n_convs": n_convs,
            "n_children": np.bincount(
                parents[(levels > 0) & ~in_prev_shard], minlength=len(nodes)
            ),
            "n_leaves": local_leaf_counts + sum_subtrees(leaves_below - is_false_leaf),
            "saved_tokens": sum_subtrees(
                (n_convs - ~in_prev_shard) * n_words * is_own + saved_below
            ),
            "n_words": n_words,
            "ends": to_list_array(conv_ids, n_ends),
            "spine": spines,
            "parent_spine": spines.take(pa.array(parents, mask=levels == 0)),
            "is_own": is_own,
        }
    )


def _find_parent_indices(levels: np.ndarray) -> np.ndarray:
    """Return each node's parent index. Siblings are adjacent in level order; the first has index parent + 1."""
    is_first_child = np.diff(levels, prepend=0) == 1
    level_order = np.argsort(levels, kind="stable")
    first_sibling = np.maximum.accumulate(
        np.where(is_first_child[level_order], np.arange(len(levels)), 0)
    )
    parents = np.empty(len(levels), np.int64)
    parents[level_order] = np.maximum(level_order[first_sibling] - 1, 0)
    return parents


def _hash_shared_prefixes(path: pa.Scalar, adjacent_path: pa.Scalar) -> np.ndarray:
    """Return a 128-bit prefix hash for each node shared by the two paths."""
    symbols = _decode_symbols(path.as_py())
    adjacent_symbols = _decode_symbols(adjacent_path.as_py() or b"")
    length = min(len(symbols), len(adjacent_symbols))
    length = np.append(
        (symbols[:length] != adjacent_symbols[:length]).any(axis=1), True
    ).argmax()
    position_hashes = splitmix64(np.arange(1, length + 1, dtype=np.uint64))
    return np.cumsum(splitmix64(symbols[:length] + position_hashes[:, None]), axis=0)


def _decode_symbols(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint64).reshape(-1, 2)
