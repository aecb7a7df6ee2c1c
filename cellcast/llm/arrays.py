"""NumPy and Arrow helpers for executor-side code.

Ragged (variable-length) rows are stored as one flat array of values plus row offsets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start, ..., start + length - 1` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, which must not contain nulls."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = values.type in (pa.large_string(), pa.large_binary())
    _, offset_buffer, data = values.buffers()
    stop = values.offset + len(values) + 1
    offsets = np.frombuffer(offset_buffer, np.int64 if is_large else np.int32, stop)
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert flat values and row offsets to an Arrow binary array of each row's raw bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array of each row's raw bytes."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Convert the output of `matrix_to_binary` back to a matrix. Requires at least one row."""
    return flatten_bytes(rows)[0].view(dtype).reshape(len(rows), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(rows: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into row slices of at most `max_bytes`. An oversized row gets its own slice."""
    offsets = flatten_bytes(texts)[1]
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash mixer with full avalanche."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
