"""Conversions between Arrow columns and NumPy arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_matrix(lists: ArrowColumn, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a float64 matrix."""
    return (
        flatten_lists(lists).astype(np.float64, copy=False).reshape(len(lists), width)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of ``data`` into consecutive binary values of the given lengths."""
    offsets_buffer = pa.array(lengths_to_offsets(lengths), pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, data_buffer]
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value lengths of a binary column that has no nulls."""
    values = values.cast(pa.binary())
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], np.diff(offsets).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive runs of the given lengths. Empty runs sum to 0."""
    non_empty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    sums = np.zeros((len(lengths), *values.shape[1:]), non_empty_sums.dtype)
    sums[lengths > 0] = non_empty_sums
    return sums


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each row as a single-row record batch."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches into batches of about ``size`` bytes, skipping empty ones."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def split_batches_by_elements(
    batches: Iterable[pa.RecordBatch], list_col: str, target_elements: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_elements`` total elements in ``list_col``."""
    for batch in filter(len, batches):
        chunk_ids = (
            lengths_to_offsets(list_lengths(batch[list_col]))[:-1] // target_elements
        )
        boundaries = [*np.unique(chunk_ids, return_index=True)[1], len(batch)]
        yield from (batch[start:end] for start, end in pairwise(boundaries))
