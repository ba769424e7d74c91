"""Locality-sensitive hashing (LSH) of unit vectors using 2-stable projections and query-directed probing.

Each hash function quantizes a Gaussian projection into equal-width slots (Datar et al., 2004), and a table combines
the slots of several hash functions into a bucket key. A neighbour outside the query's bucket has most likely crossed
the slot boundaries closest to the query, so buckets are probed in order of the squared distances to the boundaries
crossed (Lv et al., "Multi-Probe LSH", 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

SLOT_WIDTH = 3.0
MAX_HASHES = 32
MAX_PROBES = 2048
# Generating and shuffling one probe costs about as much as reranking this many candidates.
_PROBE_COST = 8


@dataclass(frozen=True)
class HashFamily:
    """LSH tables with the same number of hash functions each. A query visits ``probes`` buckets across all tables.

    A bucket key is the table's salt plus the sum of each slot times a random stride, so crossing a slot boundary adds
    or subtracts one stride. The arrays are indexed by hash function and table.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    salts: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, hashes: int, probes: int, seed: int = 0
    ) -> HashFamily:
        """Generate a random hash family."""
        rng = np.random.default_rng(seed)
        return cls(
            directions=rng.standard_normal((hashes, tables, dimensions)) / SLOT_WIDTH,
            shifts=rng.random((hashes, tables)),
            strides=rng.integers(1 << 63, size=(hashes, tables)),
            salts=rng.integers(1 << 63, size=tables),
            probes=probes,
        )

    @classmethod
    def exhaustive(cls, dimensions: int) -> HashFamily:
        """Create a single-bucket family for brute-force search, where every vector is a candidate."""
        return cls.draw(dimensions, tables=1, hashes=0, probes=1)

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return len(self.salts)

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return self.directions.shape[2]

    def shortened(self, hashes: int, probes: int) -> HashFamily:
        """Return a copy with only the first ``hashes`` hash functions per table and the given probe count."""
        truncated = {
            name: getattr(self, name)[:hashes]
            for name in ("directions", "shifts", "strides")
        }
        return replace(self, **truncated, probes=probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        slots = np.floor(self._positions(vectors)).astype(np.int64)
        return self.salts + (slots * self.strides).sum(axis=1)

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, best score first."""
        for keys, scores in self._best_buckets(queries):
            top_buckets = keys, scores
        return _sort_by_score(*top_buckets)

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.tensordot(unit_vectors, self.directions, (1, 2)) + self.shifts

    def _best_buckets(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and scores of the lowest-scoring buckets using the first 0, 1, 2, ... hash functions.

        Adding a hash function never lowers a score, so the best buckets always extend those of the previous step.
        """
        projections = self._positions(queries)
        table_ids = np.tile(np.arange(self.tables), (len(queries), 1))
        keys, scores = self.salts[table_ids], np.zeros(table_ids.shape)
        yield keys, scores
        for strides, projection in zip(self.strides, projections.transpose(1, 0, 2)):
            slot = np.floor(projection)
            base_keys = keys + np.take_along_axis(
                slot.astype(np.int64) * strides, table_ids, axis=1
            )
            lower_distance = np.take_along_axis(projection - slot, table_ids, axis=1)
            stride = strides[table_ids]
            keys = np.hstack([base_keys, base_keys - stride, base_keys + stride])
            scores = np.hstack(
                [scores, scores + lower_distance**2, scores + (1 - lower_distance) ** 2]
            )
            table_ids = np.tile(table_ids, 3)
            if scores.shape[1] > self.probes:
                top_k = np.argpartition(scores, self.probes - 1, axis=1)[
                    :, : self.probes
                ]
                keys, scores, table_ids = (
                    np.take_along_axis(x, top_k, axis=1)
                    for x in (keys, scores, table_ids)
                )
            yield keys, scores

    def tuned(
        self,
        queries: np.ndarray,
        query_indices: np.ndarray,
        neighbours: np.ndarray,
        sample: np.ndarray,
        n_rows: int,
        target_recall: float,
    ) -> HashFamily:
        """Return the cheapest truncation of this family that reaches ``target_recall`` on ground-truth neighbours.

        ``query_indices`` maps each row of ``neighbours`` to its row in ``queries``. The candidate count is
        extrapolated from ``sample`` to the full dataset of ``n_rows`` vectors.
        """
        best_family = self.exhaustive(queries.shape[1])
        best_cost = math.inf
        previous_cost = math.inf
        for hashes, (keys, scores) in enumerate(self._best_buckets(queries)):
            family, sequences = self.shortened(hashes, self.probes), _sort_by_score(
                keys, scores
            )
            neighbour_keys = family.buckets(neighbours)
            is_hit = np.any(
                [sequences[query_indices] == key[:, None] for key in neighbour_keys.T],
                axis=0,
            )
            probes_needed = np.sort(
                np.where(is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, self.probes + 1)
            )
            probes = max(
                int(probes_needed[math.ceil(target_recall * len(probes_needed)) - 1]),
                self.tables,
            )
            if probes > self.probes:
                break
            sample_keys = np.sort(family.buckets(sample), axis=None)
            starts, ends = (
                np.searchsorted(sample_keys, sequences[:, :probes], side)
                for side in ("left", "right")
            )
            cost = probes * _PROBE_COST + (ends - starts).sum() / len(
                queries
            ) * n_rows / len(sample)
            if cost < best_cost:
                best_family = replace(family, probes=probes)
                best_cost = cost
            elif cost > previous_cost > best_cost:
                break
            previous_cost = cost
        return best_family


def _sort_by_score(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.take_along_axis(keys, np.argsort(scores, axis=1), axis=1)
