"""Helpers for task-local ragged arrays, stored as flat NumPy values plus ``offsets`` marking item boundaries."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Processing this many bytes at a time keeps a task's temporary arrays small, regardless of Spark's batch size.
SLICE_BYTES = 1 << 21


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def count_per_item(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags set in each item."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(items: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a list array, treating nulls as empty."""
    return items.flatten(), lengths_to_offsets(
        items.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`to_binary_array`, but return strings. Invalid UTF-8 passes through unchanged."""
    return to_binary_array(data, offsets).cast(pa.binary()).view(pa.string())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Split items into balanced slices of at most ``size`` values, not counting each slice's last item."""
    num_items = len(offsets) - 1
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // size + 1, endpoint=False
    )
    boundaries = np.unique(
        np.append(np.searchsorted(offsets, target_offsets), num_items)
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group texts into slices of up to roughly ``size`` bytes. Individual texts are never split."""
    return iter_slices(flatten_bytes(texts)[1], size)


def rebatch_texts(
    batches: Iterable[pa.Array], size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Regroup texts into batches of about ``size`` bytes, preserving order."""
    pending: list[pa.Array] = []
    for texts in batches:
        for text_slice in iter_text_slices(texts, size):
            pending.append(texts[text_slice])
            if sum(chunk.nbytes for chunk in pending) >= size // 2:
                yield pa.concat_arrays(pending) if len(pending) > 1 else pending[0]
                pending = []
    if pending:
        yield pa.concat_arrays(pending)
