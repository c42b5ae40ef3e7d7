"""NumPy helpers for ragged arrays, stored as flat values and offsets: row i is ``values[offsets[i]:offsets[i + 1]]``."""

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def members(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - offsets_from_lengths(lengths)[row_indices],
    )


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first element and every element that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def group_offsets(column: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.append(np.flatnonzero(is_group_start(column)), len(column))


def count_true(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values. Runs never cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by a window of ``width`` at any of ``starts``."""
    cumulative_starts = np.cumsum(np.bincount(starts + width, minlength=size + width))
    return cumulative_starts[width:] > cumulative_starts[:size]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to flat values of ``dtype`` and row offsets. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    raw_bytes = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return raw_bytes.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, data]
    ).cast(pa.binary())


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode non-negative integers as a binary column of varints (7 bits per byte) to reduce shuffle size."""
    byte_lengths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >> shift > 0
    value_indices, byte_positions = members(byte_lengths)
    encoded = (values[value_indices] >> 7 * byte_positions).astype(np.uint8) | np.uint8(
        0x80
    )
    byte_offsets = offsets_from_lengths(byte_lengths)
    encoded[byte_offsets[1:] - 1] &= 0x7F
    return to_binary(encoded, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``to_varints`` into flat values and row offsets."""
    encoded, row_offsets = from_binary(column)
    byte_offsets = np.concatenate([[0], np.flatnonzero(encoded < 0x80) + 1])
    byte_lengths = np.diff(byte_offsets)
    values = (encoded[byte_offsets[:-1]] & 0x7F).astype(np.int64)
    for position in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > position)
        values[pending] |= (encoded[byte_offsets[pending] + position] & 0x7F).astype(
            np.int64
        ) << 7 * position
    return values, np.searchsorted(byte_offsets, row_offsets)
