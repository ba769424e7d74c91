"""A compressed FM-index over the word sequences of one shard.

The Burrows-Wheeler transform is stored in a wavelet tree shaped by word frequency, so its size in bits is close to the
entropy of the words. Matching statistics are computed by backward search, which falls back to a shorter match using
the longest common prefix (LCP) array (Ohlebusch, Gog and Kügel, 2010). Each step is vectorized across all query
sequences.
"""

import numpy as np

from assaymart.llm import arrays


class FmIndex:
    """An index over sequences of ``symbols`` (small non-negative integers), each tagged with a document id."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        # Terminate each sequence with a unique sentinel so that matches cannot cross sequence boundaries.
        text = np.insert(
            symbols.astype(np.int64), offsets[1:], np.arange(-len(doc_ids), 0)
        )
        suffix_array, lcp = _build_suffix_array(text + len(doc_ids))
        self._size = len(text)
        self._transform = WaveletTree(np.maximum(text[suffix_array - 1] + 1, 0))
        self._common = lcp.astype(np.min_scalar_type(-lcp.max() - 2))
        self._common_ahead, self._common_behind = MinTree(self._common), MinTree(
            self._common[::-1]
        )
        self._owner_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        doc_ranks = doc_ranks.astype(np.min_scalar_type(-len(doc_ids) - 1))
        self._owners = MinTree(np.repeat(doc_ranks, np.diff(offsets) + 1)[suffix_array])

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, query_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, among documents with a smaller id."""
        lengths = np.zeros(len(symbols), np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        rank_bounds = np.searchsorted(self._owner_ids, query_ids)
        match_lengths = np.zeros(len(query_ids), np.int32)
        intervals = np.tile([[0], [self._size]], len(query_ids))
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            rank_bounds = rank_bounds[active]
            match_lengths = match_lengths[active]
            intervals = intervals.take(active, axis=1)

            extended = self._transform.last_to_first(symbols[positions] + 1, intervals)
            is_match = self._owners.next_below(extended[0], rank_bounds) < extended[1]
            needs_fallback = ~is_match & (match_lengths > 0)
            intervals = np.where(is_match, extended, intervals)
            match_lengths += is_match
            intervals[:, needs_fallback], match_lengths[needs_fallback] = self._shorten(
                intervals[:, needs_fallback]
            )
            lengths[positions] = match_lengths
            positions -= ~needs_fallback
        return lengths

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest prefix that has more occurrences."""
        lengths = np.maximum(self._common[intervals].max(axis=0), 0)
        parents = np.tile([[0], [self._size]], len(lengths))
        nonzero = np.flatnonzero(lengths)
        parents[0, nonzero] = self._size - self._common_behind.next_below(
            self._size - intervals[0, nonzero], lengths[nonzero]
        )
        parents[1, nonzero] = self._common_ahead.next_below(
            intervals[1, nonzero], lengths[nonzero]
        )
        return parents, lengths


class WaveletTree:
    """A sequence stored as one bit vector per level of a canonical Shannon code.

    Symbols are ranked by descending frequency, so codes grow in value and length with rank. Each level therefore
    holds all symbols from some rank onwards and its nodes have consecutive prefixes, so the tree needs no pointers.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self._numbers = np.full(len(counts) + 1, -1, np.int32)
        self._numbers[by_frequency] = np.arange(len(by_frequency))
        starts = arrays.lengths_to_offsets(counts[by_frequency])
        self._leaf_to_row = (
            arrays.lengths_to_offsets(counts)[by_frequency] - starts[:-1]
        )

        code_lengths = np.ceil(np.log2(len(sequence) / counts[by_frequency])).astype(
            np.int64
        )
        self._depth = int(code_lengths[-1])
        self._codes = arrays.lengths_to_offsets(1 << self._depth - code_lengths)[:-1]
        self._levels: list[_WaveletLevel] = []
        codes = self._codes[self._numbers[sequence]]
        for level in range(self._depth):
            first_rank = int(np.searchsorted(code_lengths, level, side="right"))
            active_codes = codes[starts[first_rank] :]
            edges = active_codes >> self._depth - level - 1
            self._levels.append(
                _WaveletLevel(edges, first_rank, int(starts[first_rank]))
            )
            codes[
                self._levels[-1].descend(
                    edges, np.arange(starts[first_rank], len(codes))
                )
            ] = active_codes.copy()

    @property
    def bits(self) -> int:
        """The total length of all bit vectors."""
        return sum(level.size for level in self._levels)

    def last_to_first(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping to each column of ``rows``, using the corresponding symbol.

        Each result is the count of smaller symbols plus the occurrences of the symbol before that row. Symbols that
        are not in the sequence map to 0.
        """
        ranks = self._numbers.take(symbols, mode="clip")
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        ranks = ranks[order]
        positions = rows.take(order, axis=1)
        codes = self._codes[ranks]
        for depth, level in enumerate(self._levels, 1):
            start = np.searchsorted(ranks, np.int32(level.first_number))
            positions[:, start:] = level.descend(
                codes[start:] >> self._depth - depth, positions[:, start:]
            )
        mapped = np.zeros_like(rows)
        mapped[:, order] = positions + self._leaf_to_row[ranks]
        return mapped


class _WaveletLevel:
    """The bit vector for all nodes of one level, from position ``start``. An edge is a node's prefix plus one bit."""

    def __init__(self, edges: np.ndarray, first_rank: int, start: int):
        self.first_number = first_rank
        self.size = len(edges)
        self._start = start
        bits = np.zeros((len(edges) // 64 + 1) * 64, bool)
        bits[: len(edges)] = edges & 1
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._ones_before = arrays.lengths_to_offsets(np.bitwise_count(self._words))

        self._first_edge = int(edges.min()) & ~1
        sizes = np.bincount(
            edges - self._first_edge,
            minlength=(int(edges.max()) | 1) - self._first_edge + 1,
        )
        bit_counts = sizes.reshape(-1, 2)
        preceding_bit_counts = (np.cumsum(bit_counts, axis=0) - bit_counts).ravel()
        self._shifts = (
            start + arrays.lengths_to_offsets(sizes)[:-1] - preceding_bit_counts
        )

    def descend(self, edges: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions in this level's nodes to the next level, following the given edges."""
        positions = positions - self._start
        word_index = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        ones = self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_bits_mask
        )
        return self._shifts[edges - self._first_edge] + np.where(
            edges & 1, ones, positions - ones
        )


class MinTree:
    """A range-minimum segment tree that finds the next value below a bound in O(log distance) steps."""

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._tree = tree = np.full(2 * width, -1, values.dtype)
        tree[width : width + len(values)] = values
        while width > 1:
            tree[width // 2 : width] = np.minimum(
                tree[width : 2 * width : 2], tree[width + 1 : 2 * width : 2]
            )
            width //= 2

    def next_below(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose value is below the corresponding bound.

        Bounds must be non-negative. If there is no such value, the result is the length of the array.
        """
        nodes = starts + self._leaves
        active = np.flatnonzero(self._tree[nodes] >= bounds)
        while len(active):
            right_nodes = nodes[active] + 1
            nodes[active] = next_nodes = right_nodes >> (~right_nodes & 1)
            active = active[self._tree[next_nodes] >= bounds[active]]
        active = np.flatnonzero(nodes < self._leaves)
        while len(active):
            left_children = 2 * nodes[active]
            nodes[active] = next_nodes = left_children + (
                self._tree[left_children] >= bounds[active]
            )
            active = active[next_nodes < self._leaves]
        return nodes - self._leaves


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and LCP array by prefix doubling. The text must end in a unique symbol.

    The LCP array holds the length of the prefix each suffix shares with its predecessor, with -1 at both ends.
    """
    ranks = [text.astype(np.int32)]
    while True:
        half_length = 1 << len(ranks) - 1
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-half_length] |= ranks[-1][half_length:]
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_new_key.all():
            break
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_new_key, dtype=np.int32)

    lcp = np.zeros(len(text) - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, np.concatenate([[-1], lcp, [-1]])
