"""Ragged array helpers. Variable-length rows are stored flat, so a task processes a batch in a few NumPy calls.

*Offsets* hold the start index of each row in the flat array, followed by the end index of the last row.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or zero for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column. The first row is always True."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices that exceed ``limit`` by less than their last row's size. Empty input yields one slice."""
    split_points = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit))[1:]
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or zero for a null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat byte array and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a flat array as an Arrow binary array with one value per row, without copying the data."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values: pa.Array, row_ids: np.ndarray, num_rows: int) -> pa.Array:
    """Group values into ``num_rows`` lists by ``row_ids``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        pa.array(
            lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)), pa.int32()
        ),
        values,
    )


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unpack_at_each_byte(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read a ``dtype`` value at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans batches. The input must be sorted by the numeric ``keys``."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = np.flatnonzero(
            changes(*(combined[key].to_numpy() for key in keys))
        ).max(initial=0)
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from (remainder for remainder in pending if remainder.num_rows)
