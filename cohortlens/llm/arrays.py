"""Vectorised helpers for converting between Arrow columns and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` to bound kernel memory, without splitting any text."""
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in _iter_chunk_slices(texts, chunk_bytes)
    )


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows whose `text` column totals about `chunk_bytes`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_chunk_slices(batch["text"], chunk_bytes)
    )


def _iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return starmap(slice, pairwise(find_run_offsets(starts // chunk_bytes).tolist()))


def get_data_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of `data` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to boundary offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal keys."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the `values` that occur in the ascending array `sorted_values`."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any window [start, start + width)."""
    window_ends = np.zeros(size, np.int64)
    window_ends[starts] = starts + width
    return np.maximum.accumulate(window_ends) > np.arange(size)


def pack(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Group fixed-width records by key and return the distinct keys with one binary value each.

    Packing avoids the overhead of one Spark row per record during a shuffle.
    """
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    keys = keys[order]
    offsets = find_run_offsets(keys)
    return keys[offsets[:-1]].astype(np.int64), build_binary_array(
        records.take(order), offsets
    )


def unpack(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of records and the boundary offsets of each row."""
    data, offsets = get_data_and_offsets(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
