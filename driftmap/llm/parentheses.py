"""Balanced-parentheses encoding of a forest (two bits per node), indexed by a range min-max tree.

Nodes open in depth-first order and close after all their descendants. The *excess* after a parenthesis is
the number of nodes open at that point. See Navarro and Sadakane, "Fully functional static and dynamic
succinct trees", 2014. All operations are vectorized over arrays of queries.
"""

from __future__ import annotations

import numpy as np

from driftmap.llm.arrays import lengths_to_offsets

# Each block is one byte. The lookup table gives the cumulative excess after each bit of every byte value.
_BLOCK_SIZE = 8
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_PREFIX_EXCESS = np.cumsum(
    2 * _BYTE_BITS.astype(np.int8) - 1, axis=1, dtype=np.int8
)


def encode_paths(lengths: np.ndarray, lcp_lengths: np.ndarray) -> np.ndarray:
    """Encode sorted paths as bit-packed parentheses.

    ``lcp_lengths`` holds the length of each path's longest common prefix with the previous path.
    """
    n_opens = lengths - lcp_lengths
    n_closes = lengths - np.append(lcp_lengths[1:], 0)
    bits = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_opens, n_closes]).ravel(),
    )
    return np.packbits(bits, bitorder="little")


class BalancedParentheses:
    """Tree navigation over bit-packed parentheses, where a set bit is an opening parenthesis."""

    def __init__(self, packed: np.ndarray):
        self._blocks = packed
        next_bits = packed >> 1 | np.append(packed[1:], np.uint8(0)) << 7
        self._leaves = packed & ~next_bits
        self._excess_before = lengths_to_offsets(_BYTE_PREFIX_EXCESS[packed, -1])[:-1]
        mins = self._excess_before + _BYTE_PREFIX_EXCESS.min(axis=1)[packed]
        maxs = self._excess_before + _BYTE_PREFIX_EXCESS.max(axis=1)[packed]
        # Build the tree bottom-up: min and max excess per block, then per pair of blocks, and so on.
        self._levels = []
        while len(mins) > 1:
            mins, maxs = (
                np.pad(bounds, (0, len(bounds) % 2), "edge") for bounds in (mins, maxs)
            )
            self._levels.append((mins, maxs))
            mins, maxs = mins.reshape(-1, 2).min(axis=1), maxs.reshape(-1, 2).max(
                axis=1
            )

    def opens(self) -> np.ndarray:
        """Return the position of each node's opening parenthesis."""
        return np.flatnonzero(np.unpackbits(self._blocks, bitorder="little"))

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position."""
        return _rank(self._blocks, positions)

    def rank_leaf(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, encoded as ``()``, that start before each position."""
        return _rank(self._leaves, positions)

    def excess_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess before each position. At an opening parenthesis, this is the node's depth."""
        return 2 * self.rank_open(positions) - positions

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Find each node's closing parenthesis, where the excess first returns to its value before the node."""
        targets = self.excess_before(open_positions)
        block_ids, bit_offsets = np.divmod(open_positions, _BLOCK_SIZE)
        matches = self._hits(block_ids, targets) & (
            np.arange(_BLOCK_SIZE) > bit_offsets[:, None]
        )
        unresolved = np.flatnonzero(~matches.any(axis=1))
        block_ids[unresolved] = self._next_with(
            block_ids[unresolved], targets[unresolved], level=0
        )
        matches[unresolved] = self._hits(block_ids[unresolved], targets[unresolved])
        return block_ids * _BLOCK_SIZE + matches.argmax(axis=1)

    def _hits(self, block_ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return (
            _BYTE_PREFIX_EXCESS[self._blocks[block_ids]]
            == (targets - self._excess_before[block_ids])[:, None]
        )

    def _next_with(
        self, spans: np.ndarray, targets: np.ndarray, level: int
    ) -> np.ndarray:
        """For each span, find the next span at ``level`` whose excess range contains the target."""
        if not len(spans):
            return spans
        mins, maxs = self._levels[level]

        def in_range(indices: np.ndarray, excess: np.ndarray) -> np.ndarray:
            return (mins[indices] <= excess) & (excess <= maxs[indices])

        next_spans = spans | 1
        unresolved = np.flatnonzero(
            (next_spans == spans) | ~in_range(next_spans, targets)
        )
        left_children = 2 * self._next_with(
            spans[unresolved] // 2, targets[unresolved], level + 1
        )
        next_spans[unresolved] = left_children + ~in_range(
            left_children, targets[unresolved]
        )
        return next_spans


def _rank(packed: np.ndarray, positions: np.ndarray) -> np.ndarray:
    blocks, bits = np.divmod(positions, _BLOCK_SIZE)
    return lengths_to_offsets(np.bitwise_count(packed))[blocks] + np.bitwise_count(
        packed[blocks] & (1 << bits) - 1
    )
