"""Vectorized byte-level byte-pair encoding (BPE) and decoding over a corpus.

Instead of searching each word for its best pair, a task stores all distinct words in its block of the corpus as
linked lists and builds an inverted index from each merge to the positions where its pair occurs. It then makes a
single pass over the merges in rank order. Each merge is applied at all its positions at once, and only the adjacent
pairs are looked up again. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from assaymart.llm import arrays
from assaymart.llm.chunks import SPLIT_PATTERN, encode_distinct, encode_in_chunks

# Larger blocks have a lower proportion of distinct words. A task needs roughly ten times this much memory.
BLOCK_BYTES = 12 << 20
# Sentinel for a word boundary, a position consumed by a merge, or the rank of a pair that cannot merge.
_NO_RANK = np.iinfo(np.int32).max
# Batch size for steps that allocate several temporary values per byte or token ID.
_BATCH_SIZE = 1 << 18


class Vocabulary:
    """Byte strings and their ranks, which double as token IDs. Two tokens merge if their concatenation has a rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self.pattern = pattern
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merged_ids = zip(*merges, (_NO_RANK << 32 | _NO_RANK, _NO_RANK))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged_ids, np.int32)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line. Executors do not need the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the merged token for each pair, or ``_NO_RANK`` if the pair cannot merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)


def encode(
    text: Column, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Encode text as token IDs, matching ``tiktoken`` without special tokens. Null or empty text yields no IDs.

    Merges are applied once per block of about ``block_bytes``. A row's token IDs depend only on its own text.
    """

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode(batches, vocabulary, block_bytes)

    return encode_batches(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token IDs to bytes. A null array yields empty bytes; a null or unknown ID raises an error."""

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.iter_slices(
                arrays.flatten_lists(batch)[1], _BATCH_SIZE
            ):
                yield _decode(batch[row_slice], vocabulary)

    return decode_batches(ids)


def round_trip(
    text: Column, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` bytes, using a single Python worker."""

    @arrow_udf("ids array<int>, decoded binary")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode(batches, vocabulary, block_bytes):
            yield pa.StructArray.from_arrays(
                [ids, _decode(ids, vocabulary)], ["ids", "decoded"]
            )

    return encode_and_decode(text)


def _encode(
    batches: Iterable[pa.Array], vocabulary: Vocabulary, block_bytes: int
) -> Iterator[pa.ListArray]:
    def encode_texts(texts: pa.Array) -> pa.ListArray:
        ids = encode_distinct(
            *_pretokenize(texts, vocabulary.pattern),
            lambda words: _MergeState(words, vocabulary).run(),
        )
        return pa.chunked_array(ids, pa.list_(pa.int32())).combine_chunks()

    # Safe split points are only known for the default pattern, so custom patterns skip chunking.
    use_chunking = vocabulary.pattern == SPLIT_PATTERN
    for block in arrays.rebatch_texts(batches, block_bytes):
        yield from (
            encode_in_chunks(block, encode_texts)
            if use_chunking
            else [encode_texts(block)]
        )


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    values, offsets = arrays.flatten_lists(ids)
    tokens = vocabulary.tokens.take(values)
    if tokens.null_count:
        raise ValueError("an id is null or not in the vocabulary")
    data, token_offsets = arrays.flatten_bytes(tokens)
    return arrays.to_binary_array(data, token_offsets[offsets]).cast(pa.binary())


def _pretokenize(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all pattern matches and the offsets that group them by text. Invalid UTF-8 bytes are preserved."""
    find_all = regex.compile(pattern).findall
    texts = arrays.to_binary_array(*arrays.flatten_bytes(texts))
    words, counts = [texts[:0]], []
    for text_slice in arrays.iter_text_slices(texts, _BATCH_SIZE):
        matches = [
            find_all(text.decode("utf-8", "surrogateescape"))
            for text in texts[text_slice].to_numpy(False)
        ]
        encoded = [
            word.encode("utf-8", "surrogateescape")
            for word in chain.from_iterable(matches)
        ]
        words.append(pa.array(encoded, pa.large_binary()))
        counts += map(len, matches)
    return pa.concat_arrays(words), arrays.lengths_to_offsets(
        np.array(counts, np.int64)
    )


class _MergeState:
    """Words stored as doubly linked lists of tokens in one array, with a sentinel before and after each word."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        data, offsets = arrays.flatten_bytes(words)
        self._borders = offsets + np.arange(len(offsets))
        self._tokens = np.insert(vocabulary.byte_ids[data], offsets, _NO_RANK)
        self._take_whole_words(words)
        self._before = np.arange(-1, len(self._tokens) - 1, dtype=np.int32)
        self._after = self._before + 2
        # Rank of the pending merge between each position and the next. Index entries with another rank are stale.
        self._due = np.full(len(self._tokens), _NO_RANK, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        for positions in np.array_split(
            self._before[1:], len(self._tokens) // _BATCH_SIZE + 1
        ):
            self._due[positions] = vocabulary.merge_ranks(
                self._tokens[positions], self._tokens[positions + 1]
            )
            self._post(positions)

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token IDs of each word."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._due[positions] == rank])
            if len(positions):
                self._merge(positions, rank)
        remaining = np.flatnonzero(self._tokens != _NO_RANK)
        return arrays.to_list_array(
            self._tokens[remaining], np.searchsorted(remaining, self._borders)
        )

    def _take_whole_words(self, words: pa.Array) -> None:
        """Encode each in-vocabulary word as a single token, even if no sequence of merges produces it."""
        ids = pc.index_in(words, self._vocabulary.tokens).fill_null(_NO_RANK).to_numpy()
        known_words = np.flatnonzero(ids != _NO_RANK)
        self._tokens[
            arrays.concat_ranges(
                self._borders[known_words], np.diff(self._borders)[known_words]
            )
        ] = _NO_RANK
        self._tokens[self._borders[known_words] + 1] = ids[known_words]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        """Apply a merge at the sorted positions, with the same result as merging sequentially from left to right."""
        left = self._without_overlaps(positions)
        right = self._after[left]
        prev_pos = self._before[left]
        next_pos = self._after[right]
        follows_merge = np.append(False, prev_pos[1:] == right[:-1])
        prev_pos[follows_merge] = left[:-1][follows_merge[1:]]
        merged = np.full(len(left), rank, np.int32)
        prev_ranks = self._vocabulary.merge_ranks(
            np.where(follows_merge, merged, self._tokens[prev_pos]), merged
        )
        next_ranks = self._vocabulary.merge_ranks(merged, self._tokens[next_pos])

        # If the ranks did not come from BPE training, a merge can enable a lower-ranked merge,
        # which must be applied before the remaining merges in that word.
        if min(prev_ranks.min(), next_ranks.min()) < rank:
            first_per_word = arrays.find_run_offsets(
                np.searchsorted(self._borders, positions)
            )[:-1]
            if len(first_per_word) < len(positions):
                self._post(np.delete(positions, first_per_word))
                self._merge(positions[first_per_word], rank)
                return

        self._tokens[left], self._tokens[right] = rank, _NO_RANK
        self._after[left], self._before[next_pos] = next_pos, left
        self._due[right] = _NO_RANK
        self._due[left] = next_ranks
        self._due[prev_pos] = prev_ranks
        self._post(np.concatenate([left, prev_pos[~follows_merge]]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each chain of overlapping pairs, such as in "aaaa"."""
        overlaps = self._after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        chain_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - chain_starts) % 2 == 0]

    def _post(self, positions: np.ndarray) -> None:
        """Add positions to the inverted index, keyed by the rank of their pending merge."""
        positions = positions[self._due[positions] != _NO_RANK]
        positions = positions[np.argsort(self._due[positions])]
        ranks = self._due[positions]
        run_offsets = arrays.find_run_offsets(ranks)
        for rank, start, stop in zip(
            ranks[run_offsets[:-1]].tolist(),
            run_offsets.tolist(),
            run_offsets[1:].tolist(),
        ):
            if rank not in self._index:
                self._index[rank] = []
                heapq.heappush(self._ranks, rank)
            self._index[rank].append(positions[start:stop])
