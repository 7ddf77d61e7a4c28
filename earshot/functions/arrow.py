"""Conversions between Arrow columns and NumPy matrices, for use inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def release_unused_memory() -> None:
    """Release freed Arrow memory. The pool would otherwise hold it for the worker's lifetime, unavailable to NumPy."""
    pa.default_memory_pool().release_unused()


def to_matrix(column: ArrowColumn, width: int, dtype: type = np.float64) -> np.ndarray:
    """Copy a column of equal-length arrays into a new matrix (float64 by default)."""
    values = pc.list_flatten(column)
    chunks = map(
        np.asarray, values.chunks if isinstance(values, pa.ChunkedArray) else [values]
    )
    return np.concatenate(
        [np.empty(0, dtype), *chunks], dtype=dtype, casting="unsafe"
    ).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def row_numbers_in_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return 1-based row numbers within each group. ``group_ids`` must be sorted in ascending order."""
    counts = np.bincount(group_ids - group_ids[:1])
    return (
        np.arange(1, len(group_ids) + 1) - np.repeat(np.cumsum(counts) - counts, counts)
    ).astype(np.int32)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which Spark transfers much faster than an array."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.ravel())]
    ).cast(pa.binary())


def unpack_rows(
    column: ArrowColumn, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` into a matrix."""
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ).reshape(-1, width)


def pack_rows_downcast(matrix: np.ndarray) -> pa.Array:
    """Serialize like ``pack_rows``, downcasting each row to float32 when the cast is lossless."""
    if matrix.dtype == np.float32:
        return pack_rows(matrix)
    with np.errstate(over="ignore"):
        downcast = matrix.astype(np.float32)
    return pc.if_else(
        (downcast == matrix).all(axis=1), pack_rows(downcast), pack_rows(matrix)
    )


def unpack_to_doubles(column: ArrowColumn, width: int) -> np.ndarray:
    """Deserialize the output of ``pack_rows_downcast`` into a float64 matrix."""
    matrix = np.empty((len(column), width))
    is_float32 = np.asarray(pc.binary_length(column)) == 4 * width
    for mask, dtype in ((is_float32, np.float32), (~is_float32, np.float64)):
        matrix[mask] = unpack_rows(column.filter(mask), width, dtype)
    return matrix


def lookup_indices(values: ArrowColumn, keys: ArrowColumn) -> np.ndarray:
    """Return the index of each value in ``keys``. Raise ``KeyError`` if any value is missing."""
    indices = pc.index_in(values, value_set=keys)
    if indices.null_count:
        raise KeyError(f"{indices.null_count} values have no row")
    return np.asarray(indices)
