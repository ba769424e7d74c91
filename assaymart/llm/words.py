"""Vectorized word splitting, hashing and filtering for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from assaymart.llm import arrays

_SPACE = ord(" ")
# The odd base of the polynomial rolling hash over words, and its inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which separate words."""
    return (data == _SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def is_uppercase(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII uppercase letters."""
    return (data >= ord("A")) & (data <= ord("Z"))


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each word in a batch of texts."""
    is_space = is_whitespace(data)
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_space)


@dataclass(frozen=True)
class Words:
    """Space-terminated words. ``starts`` holds their byte offsets in ``data``, ``offsets`` each text's word offset."""

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower_case: bool = False) -> Words:
        """Split texts into words, optionally lowercasing ASCII letters."""
        data, byte_offsets = arrays.flatten_bytes(texts)
        data = np.insert(data, byte_offsets[1:], _SPACE)
        is_space = is_whitespace(data)
        np.maximum(data, is_space * np.uint8(_SPACE), out=data)
        extra_spaces = np.flatnonzero(is_space & np.append(True, is_space[:-1]))
        data = np.delete(data, extra_spaces)
        if lower_case:
            data |= is_uppercase(data) * np.uint8(ord("a") - ord("A"))
        byte_offsets = byte_offsets + np.arange(len(byte_offsets))
        starts = np.append(0, np.flatnonzero(data == _SPACE) + 1)
        return cls(
            data,
            starts,
            np.searchsorted(
                starts, byte_offsets - np.searchsorted(extra_spaces, byte_offsets)
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every sliding window of ``length`` words within a text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        return arrays.concat_ranges(self.offsets[:-1], n_windows), np.repeat(
            np.arange(len(n_windows)), n_windows
        )

    def joined(
        self, start_indices: np.ndarray, length: np.ndarray | int
    ) -> list[bytes]:
        """Join the ``length`` words at each start index with single spaces. ``length`` must be at least 1."""
        data = self.data.tobytes()
        starts = self.starts[start_indices].tolist()
        ends = (self.starts[start_indices + length] - 1).tolist()
        return [data[start:end] for start, end in zip(starts, ends)]


class RollingHashes:
    """Computes a 64-bit hash of any word n-gram in constant time. Hashes depend only on the words, not the batch."""

    def __init__(self, words: Words):
        encoded = arrays.to_binary_array(words.data, words.starts).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        terms = word_hashes[encoded.indices.to_numpy()] * np.cumprod(
            np.full(len(encoded), _HASH_BASE, np.uint64)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(terms))
        self._inverse_powers = np.cumprod(
            np.full(len(encoded), _INVERSE_HASH_BASE, np.uint64)
        )

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the hash of the ``length`` words beginning at each word index in ``starts``."""
        return (
            (self._sums[starts + length] - self._sums[starts])
            * self._inverse_powers[starts]
        ).view(np.int64)


def filter_word_spans(text: Column, spans: Column, keep: bool) -> Column:
    """Keep or remove the words in ``spans``, an array of half-open (``start``, ``end``) word ranges that may overlap.

    Trailing whitespace is kept or removed with its word, preserving the layout of the remaining text. Returns a struct
    of the filtered ``text``, the original word count ``n_words`` and the number of words in the spans, ``n_covered``.
    """

    @arrow_udf("text string, n_words long, n_covered long")
    def filter_words(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for row_slice in arrays.iter_text_slices(texts):
                yield _filter_word_spans_batch(
                    texts[row_slice], span_lists[row_slice], keep
                )

    return filter_words(text, spans)


def _filter_word_spans_batch(
    texts: pa.Array, spans: pa.ListArray, keep: bool
) -> pa.StructArray:
    data, byte_offsets = arrays.flatten_bytes(texts)
    word_starts = find_word_starts(data, byte_offsets)
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    flat_spans, span_offsets = arrays.flatten_lists(spans)
    base_offsets = word_offsets[arrays.offsets_to_parent_indices(span_offsets)]
    span_starts, span_ends = (
        base_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_covered = arrays.spans_to_mask(span_starts, span_ends, len(word_starts))

    # Leading whitespace forms its own segment, which is kept or removed along with the first word.
    is_prefix_covered = np.append(is_covered, False)[word_offsets[:-1]] & (
        np.diff(word_offsets) > 0
    )
    keep_mask = np.insert(is_covered, word_offsets[:-1], is_prefix_covered) == keep
    segment_lengths = np.diff(
        np.insert(word_starts, word_offsets[:-1], byte_offsets[:-1]), append=len(data)
    )
    output_offsets = arrays.lengths_to_offsets(segment_lengths * keep_mask)[
        word_offsets + np.arange(len(word_offsets))
    ]
    filtered_texts = arrays.to_string_array(
        data[np.repeat(keep_mask, segment_lengths)], output_offsets
    )
    counts = [np.diff(word_offsets), arrays.count_per_item(is_covered, word_offsets)]
    return pa.StructArray.from_arrays(
        [filtered_texts, *counts], ["text", "n_words", "n_covered"]
    )
