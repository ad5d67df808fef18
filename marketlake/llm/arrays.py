"""Convert ragged arrays between Arrow and NumPy inside a task.

A ragged array is stored as a flat `values` array plus row `offsets`: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as `dtype`) and row offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap a ragged array as an Arrow binary array without copying the values."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(rows: list[np.ndarray], dtype) -> pa.ListArray:
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    offsets = pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts + lengths - lengths.cumsum(), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def iter_chunk_slices(column: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of a string or binary column, about `chunk_bytes` each."""
    _, offsets = unpack(column)
    boundaries = [*run_starts(offsets[:-1] // chunk_bytes).tolist(), len(column)]
    yield from (slice(start, end) for start, end in pairwise(boundaries))
    # Workers are reused, so Arrow's memory pool would otherwise retain each operator's peak usage.
    pa.default_memory_pool().release_unused()
