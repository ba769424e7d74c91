"""Rerank candidates for a batch of queries by exact cosine similarity within a single task.

All queries that probe a bucket are scored against its vectors in one matrix multiplication. This is fast, but its
floating-point rounding depends on a row's position in the matrix, so it is only used to prune pairs that cannot reach
the top k. The few remaining pairs are rescored with position-independent rounding, so identical vectors tie exactly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from assaymart.llm import arrays

SCORE_SCHEMA = "query_id long, vec_id long, score double"
_VALUES_AT_ONCE = 1 << 19


def to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which prevents overflow when squaring and preserves cosine similarity.
    """
    values = (
        pc.list_flatten(vectors).cast(pa.float64()).to_numpy().reshape(-1, dimensions)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


class EmbeddingBatch:
    """The ``vec_id`` and ``embedding`` columns of an Arrow batch as NumPy arrays."""

    def __init__(self, batch: pa.Table | pa.RecordBatch, dimensions: int):
        self.ids = batch["vec_id"].to_numpy()
        self.vectors = to_scaled_matrix(batch["embedding"], dimensions)
        self.lengths = np.linalg.norm(self.vectors, axis=1)

    def __len__(self) -> int:
        return len(self.ids)

    def units(self, indices: np.ndarray) -> np.ndarray:
        """Return the L2-normalized vectors at the given row indices."""
        return self.vectors[indices] / self.lengths[indices, None]


class TopKAccumulator:
    """Tracks the ``k`` nearest IDs per query, excluding self-matches. The same pair may be added more than once."""

    def __init__(self, queries: EmbeddingBatch, entries: EmbeddingBatch, k: int):
        self._queries = queries
        self._entries = entries
        self._k = k
        self._rounding = 8 * (entries.vectors.shape[1] + 2) * np.finfo(np.float64).eps
        # Number of top rows needed to guarantee k distinct IDs other than the query's own.
        self._enough = k + 1 + len(entries) - len(np.unique(entries.ids))
        # Per-query lower bound on the k-th best similarity, and the candidate pairs that have not been pruned.
        self._floors = np.full(len(queries), -np.inf)
        self._pairs = [np.empty(0, np.int64)]
        self._unsettled = 0

    def offer(self, query_idx: np.ndarray, entry_idx: np.ndarray) -> None:
        """Add the entries at ``entry_idx`` (distinct indices) as candidates for every query in ``query_idx``."""
        candidates = self._entries.units(entry_idx).T
        chunk_size = max(_VALUES_AT_ONCE // max(len(entry_idx), 1), 1)
        for start in range(0, len(query_idx), chunk_size):
            query_chunk = query_idx[start : start + chunk_size]
            approx_scores = self._queries.units(query_chunk) @ candidates
            over_limit = np.flatnonzero(
                np.count_nonzero(
                    approx_scores > self._floors[query_chunk, None], axis=1
                )
                > self._enough
            )
            if len(over_limit):
                self._floors[query_chunk[over_limit]] = np.partition(
                    approx_scores[over_limit], -self._enough, axis=1
                )[:, -self._enough]
            query_pos, entry_pos = np.divmod(
                np.flatnonzero(
                    approx_scores >= self._floors[query_chunk, None] - self._rounding
                ),
                len(entry_idx),
            )
            self._pairs.append(
                query_chunk[query_pos] * len(self._entries) + entry_idx[entry_pos]
            )
            self._unsettled += len(entry_pos)
            if self._unsettled > _VALUES_AT_ONCE:
                self._settle()

    def result(self) -> pa.RecordBatch:
        """Return the top ``k`` neighbours per query as a batch matching :data:`SCORE_SCHEMA`.

        Ties go to the smaller ID. An ID with multiple vectors gets its highest score.
        """
        query_idx, ids, scores = self._settle()
        return pa.record_batch(
            {"query_id": self._queries.ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore the pairs exactly, keep the top ``k`` per query, and return their query indices, IDs and scores."""
        pairs = np.unique(np.concatenate(self._pairs))
        query_idx, entry_idx = np.divmod(pairs, len(self._entries))
        ids = self._entries.ids[entry_idx]
        scores = self._cosines(query_idx, entry_idx)
        id_order = np.lexsort((-scores, ids, query_idx))
        deduplicated = id_order[
            arrays.find_run_offsets(query_idx[id_order], ids[id_order])[:-1]
        ]
        non_self = deduplicated[
            ids[deduplicated] != self._queries.ids[query_idx[deduplicated]]
        ]
        ranked = non_self[np.lexsort((-scores[non_self], query_idx[non_self]))]
        ranks = arrays.concat_ranges(
            0, np.diff(arrays.find_run_offsets(query_idx[ranked]))
        )
        top_k = ranked[ranks < self._k]
        kth_best = ranked[ranks == self._k - 1]
        self._floors[query_idx[kth_best]] = scores[kth_best]
        self._pairs, self._unsettled = [pairs[top_k]], 0
        return query_idx[top_k], ids[top_k], scores[top_k]

    def _cosines(self, query_idx: np.ndarray, entry_idx: np.ndarray) -> np.ndarray:
        queries, entries = self._queries, self._entries
        num_chunks = len(entry_idx) * entries.vectors.shape[1] // _VALUES_AT_ONCE + 1
        dot_products = [
            np.einsum(
                "ij,ij->i", queries.vectors[query_chunk], entries.vectors[entry_chunk]
            )
            for query_chunk, entry_chunk in zip(
                np.array_split(query_idx, num_chunks),
                np.array_split(entry_idx, num_chunks),
            )
        ]
        return np.concatenate(dot_products) / (
            queries.lengths[query_idx] * entries.lengths[entry_idx]
        )
