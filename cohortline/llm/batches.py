"""NumPy and Arrow helpers for processing record batches inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
"""Target bytes of text per chunk. Bounds task memory and keeps arrays in the CPU cache."""

_ROW_BYTES = 64


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges, each weighing less than ``limit`` excluding its last item."""
    prefix_sums = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(prefix_sums // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows with about ``limit`` bytes of ``text``. A text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in split_by_weight(sizes + _ROW_BYTES, limit):
            yield batch.slice(start, stop - start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to an Arrow binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(matrix.tobytes())
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def binary_to_matrix(column: pa.Array, dtype: str) -> np.ndarray:
    """Deserialize the output of ``matrix_to_binary``. The column must have at least one row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split the values into consecutive lists with the lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
