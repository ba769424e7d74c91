"""Split texts into independently encodable chunks, so that each distinct chunk is encoded only once."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from assaymart.llm import arrays

# Pre-tokenization pattern for GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PART_BATCH_SIZE = 1 << 17

EncodeFn = Callable[[pa.Array], pa.ListArray]


def encode_distinct(
    parts: pa.Array, offsets: np.ndarray, encode: EncodeFn
) -> Iterator[pa.ListArray]:
    """Yield batches of token IDs for items made up of ``parts``, deduplicating the parts before calling ``encode``."""
    dict_array = parts.dictionary_encode()
    pa.default_memory_pool().release_unused()
    distinct_ids = encode(dict_array.dictionary)
    for batch in arrays.iter_slices(offsets, _PART_BATCH_SIZE):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        ids, id_offsets = arrays.flatten_lists(
            distinct_ids.take(dict_array.indices[batch_offsets[0] : batch_offsets[-1]])
        )
        yield arrays.to_list_array(ids, id_offsets[batch_offsets - batch_offsets[0]])


def encode_in_chunks(texts: pa.Array, encode: EncodeFn) -> Iterator[pa.ListArray]:
    """Yield the same rows as ``encode(texts)``, encoding each distinct chunk only once.

    The encoder must pre-tokenize with :data:`SPLIT_PATTERN`.
    """
    data, offsets = arrays.flatten_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    for batch in arrays.iter_slices(offsets, arrays.SLICE_BYTES):
        batch_offsets = offsets[batch.start : batch.stop + 1]
        is_split[batch_offsets[0] : batch_offsets[-1] + 1] = find_safe_split_points(
            data[batch_offsets[0] : batch_offsets[-1]], batch_offsets - batch_offsets[0]
        )
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    return encode_distinct(
        arrays.to_binary_array(data, split_points).cast(pa.binary()),
        np.searchsorted(split_points, offsets),
        encode,
    )


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where :data:`SPLIT_PATTERN` always starts a match, regardless of wider context.

    These are before a space not followed by whitespace, and between an ASCII letter and a following ASCII non-letter.
    """
    is_non_space = np.append(data > ord(" "), False)
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_non_space[:-1] &= data != lead_byte
    is_non_space[offsets] = False
    lowercased = data | np.uint8(ord("a") - ord("A"))
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))

    is_split = np.append((data == ord(" ")) & is_non_space[1:], False)
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_split
