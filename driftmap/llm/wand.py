"""Batched block-max WAND (Ding and Suel, 2011): retrieve every item whose score meets a threshold.

All queries advance in lockstep, so each iteration is a few vectorised operations over all cursors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from driftmap.llm.arrays import lengths_to_segment_ids, ranges, runs

BLOCK_POSTINGS = 32


class InvertedIndex(NamedTuple):
    """Posting lists with integer weights, plus the maximum weight per list and per block.

    List and item ids are zero-based, and a posting's key is ``list * n_items + item``. A block's
    key is the key of the last item it covers.
    """

    terms: np.ndarray
    n_items: int
    keys: np.ndarray
    weights: np.ndarray
    list_maxima: np.ndarray
    block_keys: np.ndarray
    block_maxima: np.ndarray


def build_inverted_index(
    terms: np.ndarray, items: np.ndarray, weights: np.ndarray, n_items: int
) -> InvertedIndex:
    """Build an inverted index. Requires at least one posting and no duplicate (term, item) pairs."""
    order = np.lexsort((items, terms))
    starts, lengths = runs(terms[order])
    list_ids = lengths_to_segment_ids(lengths)
    weights = weights[order]
    keys = list_ids * n_items + items[order]
    block_starts, block_lengths = runs(list_ids, ranges(0, lengths) // BLOCK_POSTINGS)
    upper_bound_keys = keys.copy()
    upper_bound_keys[starts + lengths - 1] = (np.arange(len(starts)) + 1) * n_items - 1
    return InvertedIndex(
        terms[order[starts]],
        n_items,
        # Append a sentinel posting after the last list so that searches stay in bounds.
        np.append(keys, len(starts) * n_items),
        np.append(weights, 0),
        np.maximum.reduceat(weights, starts),
        upper_bound_keys[block_starts + block_lengths - 1],
        np.maximum.reduceat(weights, block_starts),
    )


def retrieve(
    index: InvertedIndex, query_ids: np.ndarray, list_ids: np.ndarray, threshold: int
) -> np.ndarray:
    """Return a (query, item, score) row for every score of at least ``threshold``.

    ``query_ids`` and ``list_ids`` hold distinct (query, posting list) pairs, one per query term.
    """
    n_items = index.n_items
    results = [np.empty((0, 3), np.int64)]
    items = _seek(index, list_ids, 0)[0]
    while len(query_ids):
        order = np.argsort(query_ids * n_items + items, kind="stable")
        query_ids = query_ids[order]
        list_ids = list_ids[order]
        items = items[order]
        starts, lengths = runs(query_ids)
        segment_ids = lengths_to_segment_ids(lengths)

        # The pivot is the first item at which the cumulative score upper bound reaches the threshold.
        max_weights = index.list_maxima[list_ids]
        prefix_sums = np.cumsum(max_weights)
        can_reach = (
            prefix_sums - (prefix_sums - max_weights)[starts][segment_ids] >= threshold
        )
        pivots = np.minimum.reduceat(np.where(can_reach, items, n_items), starts)[
            segment_ids
        ]
        lead_idx = np.flatnonzero((items <= pivots) & (pivots < n_items))
        if not len(lead_idx):
            break
        next_cursor = np.minimum.reduceat(
            np.where(items > pivots, items, n_items), starts
        )[segment_ids]

        # The blocks containing the pivot give a tighter upper bound. If it is below the threshold,
        # skip all items up to the nearest block end or the next cursor.
        lead_lists = list_ids[lead_idx]
        lead_pivots = pivots[lead_idx]
        starts, lengths = runs(query_ids[lead_idx])
        blocks = np.searchsorted(index.block_keys, lead_lists * n_items + lead_pivots)
        is_candidate = np.repeat(
            np.add.reduceat(index.block_maxima[blocks], starts) >= threshold, lengths
        )
        skip_to = np.minimum(
            index.block_keys[blocks] - lead_lists * n_items + 1, next_cursor[lead_idx]
        )
        targets = np.where(
            is_candidate,
            lead_pivots + 1,
            np.repeat(np.minimum.reduceat(skip_to, starts), lengths),
        )

        results.append(
            _score_pivots(
                index,
                query_ids[lead_idx][is_candidate],
                lead_lists[is_candidate],
                lead_pivots[is_candidate],
            )
        )
        items[lead_idx] = _seek(index, lead_lists, targets)[0]
        is_active = (pivots < n_items) & (items < n_items)
        query_ids = query_ids[is_active]
        list_ids = list_ids[is_active]
        items = items[is_active]
    scored = np.concatenate(results)
    return scored[scored[:, 2] >= threshold]


def _seek(
    index: InvertedIndex, list_ids: np.ndarray, targets: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first item at or after its target (``n_items`` or more if exhausted) and its weight."""
    positions = np.searchsorted(index.keys, list_ids * index.n_items + targets)
    return index.keys[positions] - list_ids * index.n_items, index.weights[positions]


def _score_pivots(
    index: InvertedIndex,
    query_ids: np.ndarray,
    list_ids: np.ndarray,
    pivots: np.ndarray,
) -> np.ndarray:
    items, weights = _seek(index, list_ids, pivots)
    starts, _ = runs(query_ids)
    scores = np.add.reduceat(np.where(items == pivots, weights, 0), starts)
    return np.column_stack([query_ids[starts], pivots[starts], scores])
