"""Keyed permutation of an integer range of any size, computed independently for each index."""

from __future__ import annotations

import hashlib

import numpy as np

from driftmap.llm.arrays import splitmix64

_ROUNDS = 8


class FeistelPermutation:
    """Pseudorandom permutation of the integers in ``[0, size)`` (Black and Rogaway, 2002).

    A balanced Feistel network permutes a domain rounded up to a power of four. Out-of-range outputs are
    re-encrypted until they are in range (*cycle-walking*), which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._step_keys = np.frombuffer(
            hashlib.shake_256(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._step_keys)

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._step_keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        if ((indices < 0) | (indices >= self._size)).any():
            raise ValueError(
                f"Only the numbers from 0 to {self._size - 1} are permuted."
            )
        values = indices.astype(np.uint64)
        pending = np.arange(len(indices))
        mask = np.uint64((1 << self._half_bits) - 1)
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
