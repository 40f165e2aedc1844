"""Conversions between Arrow list columns and numpy arrays, for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric Arrow column to a numpy array."""
    return column.to_numpy(zero_copy_only=False)


def flatten(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's concatenated values and list lengths, treating null as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return to_numpy(pc.list_flatten(lists)), to_numpy(lengths).astype(np.int64)


def lists_to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix, one row per list."""
    return (
        to_numpy(pc.list_flatten(vectors)).astype(np.float64).reshape(len(vectors), -1)
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array from concatenated values and list lengths. Inverse of ``flatten``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row. Inverse of ``lists_to_matrix``."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize 1-D arrays of any length and dtype into one compressed binary column value."""
    batch = pa.record_batch(
        {str(i): matrix_to_lists(array[None]) for i, array in enumerate(arrays)}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by ``serialize_arrays``."""
    batch = pa.ipc.open_stream(value.as_buffer()).read_next_batch()
    return [to_numpy(column.values) for column in batch.columns]


def serialize_byte_shuffled(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle 1-D arrays and matrices by column, then serialize with ``serialize_arrays``.

    Signs, exponents and the high bytes of ids vary little, so grouping bytes of the same
    significance improves compression.
    """
    parts = []
    for array in map(np.ascontiguousarray, arrays):
        byte_view = (array if array.ndim > 1 else array[:, None]).view(np.uint8)
        parts += [np.int64(array.shape), array.ravel()[:0]]
        parts += [
            byte_view[:, byte :: array.itemsize].T.ravel()
            for byte in range(array.itemsize)
        ]
    return serialize_arrays(*parts)


def from_planes(value: pa.BinaryScalar) -> list[np.ndarray]:
    """Deserialize the arrays written by ``serialize_byte_shuffled``."""
    arrays, parts = [], iter(from_bytes(value))
    for shape in parts:
        array = np.empty(shape, next(parts).dtype)
        byte_view = (array if array.ndim > 1 else array[:, None]).view(np.uint8)
        for byte in range(array.itemsize):
            byte_plane = byte_view[:, byte :: array.itemsize].T
            byte_plane[:] = next(parts).reshape(byte_plane.shape)
        arrays.append(array)
    return arrays


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )
