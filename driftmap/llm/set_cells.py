"""Executor-side Jaccard join operations on *cells*, which are bounded groups of mostly similar sets.

A cell stores its most representative set, the *anchor*, and delta-encodes each member as the shingles
added to or removed from it. Anchor overlaps are computed once, and each member's overlaps are derived
from them using only its deltas.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from driftmap.llm.arrays import (
    from_list_array,
    argsort_hashes,
    lengths_to_segment_ids,
    ranges,
    runs,
    segment_sums,
)

# Number of shingle columns per batch when multiplying the delta matrices of two cells.
_PRODUCT_COLUMNS = 2048


class DeltaEncodedCell(NamedTuple):
    """Sets encoded as deltas from an anchor. ``signs`` is 1 for an added shingle and -1 for a removed one."""

    set_ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    anchor: np.ndarray
    changed_shingles: np.ndarray
    changed_members: np.ndarray
    signs: np.ndarray


class IndexBlocks(NamedTuple):
    """A cell's inverted index blocks, one for each shingle in the prefix of any of its sets.

    ``smallest`` is the minimum set size in the block. ``reach`` is the maximum size of a candidate that
    any of those sets can still match if this is their first common shingle. It decreases as the
    shingle's position in the set increases.
    """

    shingle: np.ndarray
    smallest: np.ndarray
    reach: np.ndarray


def _struct_of_arrays(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{name}: array<long>' for name in names)}>"


CELL_SCHEMA = f"sets {_struct_of_arrays(DeltaEncodedCell._fields)}, blocks {_struct_of_arrays(IndexBlocks._fields)}"
LINK_SCHEMA = "set_id long, leader long, n_links long"


def build_cells(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``members`` with a ``DeltaEncodedCell`` (``sets``) and its index ``blocks``."""
    for batch in batches:
        cells, blocks = [], []
        for row in batch["members"]:
            members = row.values
            set_ids, copies, sizes = (
                members.field(name).to_numpy()
                for name in ("set_id", "copies", "n_shingles")
            )
            shingles, lengths = from_list_array(members.field("shared"))
            cells.append(
                DeltaEncodedCell(
                    set_ids, copies, sizes, *_delta_encode(shingles, lengths)
                )
            )
            blocks.append(_build_index_blocks(shingles, lengths, sizes, threshold))
        passthrough = batch.drop_columns("members")
        yield passthrough.append_column("sets", _to_struct_array(cells)).append_column(
            "blocks", _to_struct_array(blocks)
        )


def link_cells(
    threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each ``left`` cell with its ``right`` cell, or with itself if ``right`` is null.

    Matching pairs are aggregated within the task. Each linked set produces one row with the number of
    documents it links to in this comparison and its ``leader``, the smallest set ID in its local
    connected component.
    """
    for batch in batches:
        links = [
            (
                _find_links_between_cells(
                    _cell_from_arrow(left), _cell_from_arrow(right), threshold
                )
                if right.is_valid
                else _find_links_within_cell(_cell_from_arrow(left), threshold)
            )
            for left, right in zip(batch["left"], batch["right"])
        ]
        yield pa.record_batch(
            list(np.hstack(links)), names=["set_id", "leader", "n_links"]
        )


def _to_struct_array(
    rows: list[DeltaEncodedCell] | list[IndexBlocks],
) -> pa.StructArray:
    fields = [pa.array(values, pa.list_(pa.int64())) for values in zip(*rows)]
    return pa.StructArray.from_arrays(fields, rows[0]._fields)


def _cell_from_arrow(value: pa.StructScalar) -> DeltaEncodedCell:
    return DeltaEncodedCell(
        *(value[name].values.to_numpy() for name in DeltaEncodedCell._fields)
    )


def _delta_encode(shingles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Choose the medoid set as the anchor and return it with all members' deltas, sorted by shingle."""
    order = argsort_hashes(shingles)
    shingles = shingles[order]
    members = lengths_to_segment_ids(lengths)[order]
    _, frequencies = runs(shingles)
    agreement_scores = np.bincount(
        members, np.repeat(2 * frequencies - len(lengths), frequencies)
    )
    is_anchor_entry = members == agreement_scores.argmax()
    anchor = shingles[is_anchor_entry]

    in_anchor = np.repeat(segment_sums(is_anchor_entry, frequencies) > 0, frequencies)
    is_removed = np.ones((len(anchor), len(lengths)), bool)
    is_removed[np.searchsorted(anchor, shingles[in_anchor]), members[in_anchor]] = False
    removal_indices, removal_members = np.nonzero(is_removed)
    changed_shingles = np.concatenate([shingles[~in_anchor], anchor[removal_indices]])
    order = np.argsort(changed_shingles, kind="stable")
    signs = np.repeat(
        [1, -1], [len(changed_shingles) - len(removal_indices), len(removal_indices)]
    )
    return (
        anchor,
        changed_shingles[order],
        np.concatenate([members[~in_anchor], removal_members])[order],
        signs[order],
    )


def _build_index_blocks(
    shingles: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> IndexBlocks:
    # Positional filter: sets of sizes a and b match if their overlap is at least (a + b) * t / (1 + t).
    # The overlap is bounded by the length of a set's suffix starting at the first common shingle.
    numerator, denominator = threshold.as_integer_ratio()
    set_sizes = np.repeat(sizes, lengths)
    suffix_lengths = np.repeat(lengths, lengths) - ranges(0, lengths)
    max_match_sizes = (
        suffix_lengths * (numerator + denominator) // numerator - set_sizes
    )
    prefix_indices = np.flatnonzero(
        max_match_sizes * denominator >= set_sizes * numerator
    )
    prefix_indices = prefix_indices[argsort_hashes(shingles[prefix_indices])]
    starts, _ = runs(shingles[prefix_indices])
    return IndexBlocks(
        shingles[prefix_indices[starts]],
        np.minimum.reduceat(set_sizes[prefix_indices], starts),
        np.maximum.reduceat(max_match_sizes[prefix_indices], starts),
    )


def _find_links_within_cell(cell: DeltaEncodedCell, threshold: Fraction) -> np.ndarray:
    starts, frequencies = runs(cell.changed_shingles)
    adjacency = _compute_link_matrix(
        cell, cell, cell.changed_shingles[starts[frequencies > 1]], threshold
    )
    np.fill_diagonal(adjacency, False)
    return _summarize_links(adjacency, cell.set_ids, cell.copies)


def _find_links_between_cells(
    left: DeltaEncodedCell, right: DeltaEncodedCell, threshold: Fraction
) -> np.ndarray:
    left_changed = left.changed_shingles[runs(left.changed_shingles)[0]]
    links = _compute_link_matrix(
        left,
        right,
        left_changed[_isin_sorted(left_changed, right.changed_shingles)],
        threshold,
    )
    adjacency = np.pad(links, ((0, len(right.sizes)), (len(left.sizes), 0)))
    set_ids = np.append(left.set_ids, right.set_ids)
    copies = np.append(left.copies, right.copies)
    return _summarize_links(adjacency | adjacency.T, set_ids, copies)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )


def _compute_link_matrix(
    left: DeltaEncodedCell,
    right: DeltaEncodedCell,
    changed_in_both: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that meet the Jaccard threshold.

    With x = A + dx and y = B + dy, the overlap is A.B + dx.B + A.dy + dx.dy.
    """

    def compute_overlap_deltas(
        cell: DeltaEncodedCell, other_anchor: np.ndarray
    ) -> np.ndarray:
        signs = cell.signs * _isin_sorted(cell.changed_shingles, other_anchor)
        return np.bincount(cell.changed_members, signs, len(cell.sizes)).astype(
            np.int64
        )

    def build_delta_matrix(cell: DeltaEncodedCell, columns: np.ndarray) -> np.ndarray:
        starts = np.searchsorted(cell.changed_shingles, columns)
        frequencies = np.searchsorted(cell.changed_shingles, columns, "right") - starts
        indices = ranges(starts, frequencies)
        matrix = np.zeros((len(cell.sizes), len(columns)), np.float32)
        matrix[cell.changed_members[indices], lengths_to_segment_ids(frequencies)] = (
            cell.signs[indices]
        )
        return matrix

    anchor_overlaps = _isin_sorted(
        left.anchor, right.anchor
    ).sum() + compute_overlap_deltas(right, left.anchor)
    overlaps = anchor_overlaps + compute_overlap_deltas(left, right.anchor)[:, None]
    for start in range(0, len(changed_in_both), _PRODUCT_COLUMNS):
        columns = changed_in_both[start : start + _PRODUCT_COLUMNS]
        overlaps += (
            build_delta_matrix(left, columns) @ build_delta_matrix(right, columns).T
        ).astype(np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlaps * (numerator + denominator)
        >= (left.sizes[:, None] + right.sizes) * numerator
    )


def _summarize_links(
    adjacency: np.ndarray, set_ids: np.ndarray, copies: np.ndarray
) -> np.ndarray:
    """Compute the ``LINK_SCHEMA`` columns from a symmetric adjacency matrix."""
    has_links = adjacency.any(axis=1)
    leaders = set_ids.copy()
    unvisited = has_links.copy()
    for seed in np.argsort(set_ids):
        frontier = [seed] if unvisited[seed] else []
        while len(frontier):
            unvisited[frontier], leaders[frontier] = False, set_ids[seed]
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return np.stack([set_ids, leaders, adjacency @ copies])[:, has_links]
