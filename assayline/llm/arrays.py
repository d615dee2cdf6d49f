"""NumPy helpers for ragged arrays, stored as consecutive variable-length runs in a flat array."""

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# An odd constant with well-distributed bits, used to combine values before hash mixing.
STRIDE = 0x1E3779B97F4A7C15


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to non-negative int64 values."""
    bits = (values.astype(np.int64, copy=False) + STRIDE).view(np.uint64)
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    bits >>= 1
    return bits.view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of rows that differ from the previous row, including the first row."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each run of integers modulo 2**64. Empty runs sum to 0."""
    return np.diff(sizes_to_offsets(values)[sizes_to_offsets(sizes)])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative integers, using radix sort for small values."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast integers to the smallest signed dtype that can represent all of them."""
    lower_bound = min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(lower_bound))


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [np.asarray(table[name]) for name in names]


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode each run as a binary value, which Spark transfers far faster than a numeric array."""
    offsets = pa.array(sizes_to_offsets(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into a zero-copy view of its values and the run sizes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
