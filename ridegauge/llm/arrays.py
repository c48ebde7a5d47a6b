"""NumPy views of Arrow data and ragged-array helpers shared by the operators."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, the multiplier of Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixing function to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 29
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its run of equal values."""
    starts, sizes = find_equal_runs(values)
    return np.arange(len(values)) - starts.repeat(sizes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size, excluding each slice's last item, is below ``limit``."""
    starts, _ = find_equal_runs(sizes_to_offsets(sizes)[:-1] // limit)
    for start, stop in pairwise([*starts.tolist(), len(sizes)]):
        yield slice(start, stop)


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a string or binary array. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def from_byte_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and data buffers. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset from 0 through ``len(data)``, zero-padding the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
