"""Bin packing over a length histogram, so planning cost is independent of the number of items.

A plan is a list of patterns. Each pattern gives the item lengths in a bin and the number of such bins.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, each holding ``contents[length]`` items of each length."""

    contents: Mapping[int, int]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins that provably belong to an optimal packing, then pack the rest with best-fit decreasing."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction and return the fixed bins and the remaining histogram.

    A set of at most three items is fixed if it dominates every other feasible set containing its first
    item. Removing items only eliminates competing sets, so every occurrence of a dominating set is fixed.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, changed = [], True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (other_lengths := _find_dominating_items(length, counts))
                is not None
            ):
                contents = Counter([length, *other_lengths])
                n_bins = int(
                    min(
                        counts[item_length] // per_bin
                        for item_length, per_bin in contents.items()
                    )
                )
                counts[list(contents)] -= n_bins * np.array(list(contents.values()))
                fixed_patterns.append(BinPattern(contents, n_bins))
                changed = True
    return fixed_patterns, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are updated in bulk."""
    free_capacities = [capacity]
    patterns = [BinPattern({}, sum(histogram.values()))]

    def insert_pattern(free_capacity: int, pattern: BinPattern) -> None:
        if pattern.bins:
            index = bisect.bisect_right(free_capacities, free_capacity)
            free_capacities.insert(index, free_capacity)
            patterns.insert(index, pattern)

    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect.bisect_left(free_capacities, length)
            free_capacity, best_fit = free_capacities.pop(index), patterns.pop(index)
            # After receiving an item, a bin remains the best fit until the next item no longer fits.
            per_bin = min(free_capacity // length, n_remaining)
            n_bins = min(best_fit.bins, n_remaining // per_bin)
            insert_pattern(
                free_capacity - per_bin * length,
                BinPattern({**best_fit.contents, length: per_bin}, n_bins),
            )
            insert_pattern(
                free_capacity, best_fit._replace(bins=best_fit.bins - n_bins)
            )
            n_remaining -= per_bin * n_bins
    return [pattern for pattern in patterns if pattern.contents]


def _find_dominating_items(length: int, counts: np.ndarray) -> list[int] | None:
    """Return the lengths that form a dominating set with an item of ``length``, or ``None`` if none is proven."""
    free_capacity = len(counts) - 1 - length
    available = counts[: free_capacity + 1] - (np.arange(free_capacity + 1) == length)
    candidates = np.repeat(np.arange(free_capacity + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_capacity
        or len(candidates) == 1
        or candidates[:2].sum() > free_capacity
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_capacity:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that fits alongside it.
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, free_capacity - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if largest >= (candidates + candidates[pair_idx])[pair_idx >= 0].max():
        return [largest]
    if pair_idx[-1] >= 0 and candidates[pair_idx[-1]] == candidates[pair_idx.max()]:
        return [largest, int(candidates[pair_idx[-1]])]
    return None
