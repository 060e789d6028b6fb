"""Conversions between Arrow columns and NumPy arrays, for use on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of elements in a temporary matrix.
WORK_CELLS = 1 << 20
CACHE_LINE_BYTES = 64


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of fixed-length vectors to a matrix with one row per vector."""
    if not pc.all(pc.equal(pc.list_value_length(vectors), width), min_count=0).as_py():
        raise ValueError(f"Expected vectors of {width} values")
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Serialize each array to a single binary value, which avoids Spark's per-element transfer overhead."""
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def unpack_matrix(
    values: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Deserialize a column produced by `pack_arrays` and stack its matrices or vectors into one matrix."""
    return np.frombuffer(
        bytearray().join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(-1, width)


def compress_arrays(arrays: Iterable[np.ndarray]) -> pa.Array:
    """Like `pack_arrays` for float32, but with lossless compression that reduces the size by about a sixth.

    Only the high byte (sign and exponent) compresses well, and the shuffle codec misses it when bytes are interleaved,
    so it is compressed separately. Layout: element count, three low byte planes, zstd-compressed high byte plane.
    """

    def compress(array: np.ndarray) -> bytes:
        *low_bytes, high_bytes = (
            np.ascontiguousarray(array, "<f4").reshape(-1, 1).view(np.uint8).T.copy()
        )
        return b"".join(
            [
                array.size.to_bytes(8, "little"),
                *low_bytes,
                pa.compress(high_bytes, "zstd"),
            ]
        )

    return pa.array([compress(array) for array in arrays], pa.binary())


def decompress_matrix(value: pa.BinaryScalar, width: int) -> np.ndarray:
    """Decode a single value produced by `compress_arrays` into a matrix."""
    payload = np.frombuffer(value.as_buffer(), np.uint8)
    count = int.from_bytes(payload[:8], "little")
    low_bytes, high_bytes = np.split(payload[8:], [3 * count])
    planes = [
        *low_bytes.reshape(3, count),
        np.frombuffer(pa.decompress(high_bytes, count, "zstd"), np.uint8),
    ]
    return np.stack(planes, axis=1).view("<f4").reshape(-1, width)


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, num_rows: int
) -> pa.Array:
    """Group `values` into one list per row. The input must be sorted by `row_indices`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def positions_in(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal keys."""
    indices = np.arange(len(sorted_keys))
    run_starts = indices * (sorted_keys != np.roll(sorted_keys, 1))
    return indices - np.maximum.accumulate(run_starts)


def scatter_add_rows(
    totals: np.ndarray, target_rows: np.ndarray, matrix: np.ndarray
) -> None:
    """Add each row of `matrix` to its target row of `totals` in place. `target_rows` may contain duplicates."""
    width = totals.shape[1]
    for chunk in iter_row_chunks(len(target_rows), 16 * width):
        flat_indices = target_rows[chunk, None].astype(np.intp) * width + np.arange(
            width
        )
        np.add.at(
            totals.reshape(-1),
            flat_indices.ravel(),
            matrix[chunk].astype(totals.dtype, copy=False).ravel(),
        )


def sum_rows_by_key(
    keys: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the rows of `matrix` by key. Return the sorted unique keys and their sums."""
    unique_keys, group_indices = np.unique(keys, return_inverse=True)
    totals = np.zeros((len(unique_keys), matrix.shape[1]), matrix.dtype)
    scatter_add_rows(totals, group_indices, matrix)
    return unique_keys, totals


def iter_row_chunks(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield row slices sized so that `cells_per_row` temporary values per row fit within `WORK_CELLS`."""
    chunk_size = max(1, WORK_CELLS // max(cells_per_row, 1))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def aligned_copy(matrix: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that SIMD loads do not cross cache line boundaries."""
    buffer = np.empty(matrix.nbytes + CACHE_LINE_BYTES, np.uint8)
    aligned = np.ndarray(
        matrix.shape, matrix.dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES
    )
    aligned[:] = matrix
    return aligned


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping the logits to avoid overflow."""
    return 1 / (1 + np.exp(-np.clip(logits, -80, 80)))
