"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus their lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to zero."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    totals = np.zeros(len(lengths), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` of signed 64-bit hashes, several times faster than ``np.argsort``.

    The low bits of each hash are replaced by its index before a plain sort. A second sort fixes the
    rare hashes that differ only in those bits, and runs in linear time on nearly sorted input.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return order[np.argsort(hashes[order], kind="stable")]


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices of similar total size, each at most ``limit`` plus one row."""
    offsets = lengths_to_offsets(sizes + 1)
    n_slices = offsets[-1] // limit + 1
    for start, length in zip(*runs(offsets[:-1] * n_slices // max(offsets[-1], 1))):
        yield slice(start, start + length)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric Arrow list array."""
    return pc.list_flatten(column).to_numpy(), pc.list_value_length(column).to_numpy()


def to_binary_array(data: np.ndarray, byte_lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting the bytes of ``data`` into values of the given lengths."""
    offsets = pa.array(lengths_to_offsets(byte_lengths), pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data).ravel())]
    return pa.Array.from_buffers(pa.binary(), len(byte_lengths), buffers)


def pack_integers(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each sequence into one binary value, using the smallest byte width that fits the largest integer."""
    unsigned = values.astype("<u8")
    byte_width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    return to_binary_array(
        unsigned.view(np.uint8).reshape(-1, 8)[:, :byte_width], lengths * byte_width
    )


def unpack_integers(column: pa.ChunkedArray, lengths: np.ndarray) -> np.ndarray:
    """Decode ``pack_integers`` output into a flat array. Sequences must be non-empty; byte widths may vary."""
    byte_widths = np.repeat(
        (pc.binary_length(column).to_numpy() // lengths).astype(np.uint8), lengths
    )
    padded = np.zeros((len(byte_widths), 8), np.uint8)
    data = b"".join(column.to_numpy(zero_copy_only=False))
    padded[np.tri(9, 8, -1, dtype=bool).take(byte_widths, axis=0)] = np.frombuffer(
        data, np.uint8
    )
    return padded.view("<i8").ravel()
