"""Link 64-bit fingerprints within a small Hamming distance using the anchor-points algorithm.

Anchors are the codewords of a covering code: every fingerprint has a *home* anchor within the covering radius. Any
fingerprint within the threshold of it lies within radius plus threshold of that anchor, so each fingerprint *probes*
all anchors in that range and is compared with the fingerprints assigned to them (Afrati et al., "Anchor-Points
Algorithms for Hamming and Edit Distances Using MapReduce", 2014).

With one code over all 64 bits and a threshold of 4, each fingerprint would probe 130,000 anchors. The bits are instead
split into a few bands with one code each, and the threshold is distributed so that two close fingerprints are within
it in at least one band. This takes 30 probes with three bands and 188 with two, with no false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from assaymart.llm import arrays
from assaymart.llm.tiles import compare_by_cell

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
TILE_ROWS = 1 << 14
# Approximate cost of shuffling a fingerprint to an anchor, measured in comparisons.
_VISIT_COST = 100
_PAIR_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Band:
    """A range of ``width`` bits starting at ``shift``, in which close fingerprints may differ by ``threshold`` bits.

    Uses the longest Hamming code that fits in the low bits and leaves the remaining bits unconstrained.
    """

    shift: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        """The syndrome length in bits. One in every ``2 ** check_bits`` values is an anchor."""
        return (self.width + 1).bit_length() - 1

    @property
    def visits(self) -> float:
        """The average number of anchors probed per fingerprint."""
        probe_radius = COVERING_RADIUS + self.threshold
        return (
            sum(math.comb(self.width, distance) for distance in range(probe_radius + 1))
            / 2**self.check_bits
        )

    def cost(self, num_fingerprints: int) -> float:
        """Estimate the cost per fingerprint in comparisons, assuming a uniform distribution."""
        return self.visits * (
            _VISIT_COST + num_fingerprints / 2 ** (self.width - self.check_bits)
        )

    def homes(self, fingerprints: DataFrame) -> DataFrame:
        """Assign each ``fingerprint`` its nearest ``anchor``. The syndrome is the 1-based index of the bit to flip."""
        flip_masks = [[0], *([1 << bit] for bit in range(2**self.check_bits - 1))]
        return self._at_anchors(fingerprints, flip_masks)

    def visitors(self, fingerprints: DataFrame) -> DataFrame:
        """Pair each ``fingerprint`` with every ``anchor`` within the covering radius plus the threshold."""
        flip_masks: list[list[int]] = [[] for _ in range(2**self.check_bits)]
        for distance in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), distance):
                flip_masks[reduce(xor, map(self._syndrome_of, bits), 0)].append(
                    sum(1 << bit for bit in bits)
                )
        return self._at_anchors(fingerprints, flip_masks)

    def _syndrome_of(self, bit: int) -> int:
        return bit + 1 if bit + 1 < 2**self.check_bits else 0

    def _at_anchors(
        self, fingerprints: DataFrame, masks_by_syndrome: list[list[int]]
    ) -> DataFrame:
        """Map fingerprints to anchors. XORing a fingerprint with a mask of the same syndrome yields a codeword."""

        def to_shifted_literal(mask: int) -> str:
            return f"{np.uint64(mask << self.shift).astype(np.int64)}L"

        parity_masks = [
            sum(
                1 << bit
                for bit in range(self.width)
                if self._syndrome_of(bit) >> check_bit & 1
            )
            for check_bit in range(self.check_bits)
        ]
        syndrome = " + ".join(
            f"bit_count(fingerprint & {to_shifted_literal(mask)}) % 2 * {1 << i}"
            for i, mask in enumerate(parity_masks)
        )
        mask_table = ", ".join(
            f"array({', '.join(map(to_shifted_literal, masks))})"
            for masks in masks_by_syndrome
        )
        exploded = fingerprints.selectExpr(
            "fingerprint", f"explode(array({mask_table})[{syndrome}]) AS flips"
        )
        codeword = f"(fingerprint ^ flips) & {to_shifted_literal(2**self.width - 1)}"
        return exploded.selectExpr(
            "fingerprint", f"xxhash64({self.shift}, {codeword}) AS anchor"
        )


def split_into_bands(num_bands: int, max_distance: int) -> list[Band]:
    """Split the fingerprint bits into bands such that the sum of ``threshold + 1`` exceeds ``max_distance``."""
    total_threshold = max(max_distance + 1 - num_bands, 0)
    boundaries = [FINGERPRINT_BITS * i // num_bands for i in range(num_bands + 1)]
    return [
        Band(
            boundaries[i],
            boundaries[i + 1] - boundaries[i],
            (total_threshold + i) // num_bands,
        )
        for i in range(num_bands)
    ]


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    num_bands: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges spanning the connected components at ``max_distance`` bits.

    The input must be a materialized table of distinct fingerprints. Each task returns a spanning forest of its matches
    rather than all pairs. A lower ``num_bands`` means more replication and fewer comparisons; the default is the
    cheapest value for the table size. Neither ``num_bands`` nor ``tile_rows`` affects the connected components.
    """
    num_fingerprints = fingerprints.count()
    band_counts = [num_bands] if num_bands else range(1, max_distance // 2 + 2)
    plans = (split_into_bands(band_count, max_distance) for band_count in band_counts)
    plan = min(
        plans, key=lambda plan: sum(band.cost(num_fingerprints) for band in plan)
    )
    # Most anchors get few probes, so many anchors share a cell. A cell is half a tile unless an anchor is a hot key.
    num_cells = math.ceil(
        max(num_fingerprints, 1) * sum(band.visits for band in plan) * 2 / tile_rows
    )

    def assign_cells(band_dfs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, band_dfs).withColumn(
            "cell", pmod("anchor", num_cells)
        )

    def compare_at_anchors(assignments: pa.Table, probes: pa.Table) -> pa.Table:
        return _build_spanning_forest(assignments, probes, max_distance)

    assignments = assign_cells([band.homes(fingerprints) for band in plan])
    probes = assign_cells([band.visitors(fingerprints) for band in plan])
    schema = "fingerprint long, other long"
    return compare_by_cell(
        assignments, probes, "fingerprint", compare_at_anchors, schema, tile_rows
    )


def _build_spanning_forest(
    assignments: pa.Table, probes: pa.Table, max_distance: int
) -> pa.Table:
    anchor_order = np.argsort(probes["anchor"].to_numpy())
    probe_anchors, probe_hashes = (
        probes[name].to_numpy()[anchor_order] for name in ("anchor", "fingerprint")
    )
    home_hashes = assignments["fingerprint"].to_numpy()
    starts, ends = (
        np.searchsorted(probe_anchors, assignments["anchor"].to_numpy(), side)
        for side in ("left", "right")
    )

    nodes, node_ids = np.unique(
        np.append(home_hashes, probe_hashes), return_inverse=True
    )
    roots = np.arange(len(nodes))
    for batch in arrays.iter_slices(
        arrays.lengths_to_offsets(ends - starts), _PAIR_BATCH_SIZE
    ):
        counts = ends[batch] - starts[batch]
        home_idx = np.repeat(np.arange(batch.start, batch.stop), counts)
        probe_idx = arrays.concat_ranges(starts[batch], counts)
        is_match = (
            np.bitwise_count(
                (home_hashes[home_idx] ^ probe_hashes[probe_idx]).view(np.uint64)
            )
            <= max_distance
        )
        roots = _union_components(
            roots,
            node_ids[home_idx[is_match]],
            node_ids[len(home_hashes) + probe_idx[is_match]],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"fingerprint": nodes[non_roots], "other": nodes[roots[non_roots]]})


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Run union-find over the edges and return the smallest node in each node's component."""
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
