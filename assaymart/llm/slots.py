"""Assign blocks from multiple sources to slots in the output shards."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaymart.llm import arrays

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SlotPlan:
    """A plan for sampling ``quotas`` words from sources of the given ``sizes``.

    Shards are grouped into sections. Each task samples per-source block counts for every section up to its own, then
    for the shards in that section, so its work grows only with the square root of the number of shards.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``source_number``, ``epoch``, ``block`` and sampled ``length`` for each ``shard`` and ``slot``."""
        num_shards = -(-int(self._draws().sum()) // self.shard_blocks)
        shards_per_section = math.isqrt(num_shards) + 1
        num_sections = -(-num_shards // shards_per_section)

        def fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for section in batch["id"].to_pylist():
                    yield from self._section(section, shards_per_section)

        schema = "shard long, slot long, source_number long, epoch long, block long, length long"
        return spark.range(num_sections, numPartitions=max(num_sections, 1)).mapInArrow(
            fill_slots, schema
        )

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def _draws(self) -> np.ndarray:
        """Return the number of slots that each source fills."""
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def _section(
        self, section: int, shards_per_section: int
    ) -> Iterator[pa.RecordBatch]:
        section_allocations = sample_allocations(
            self._draws(),
            shards_per_section * self.shard_blocks,
            np.random.default_rng([self.seed, 0]),
        )
        section_offsets, section_counts = next(
            islice(section_allocations, section, None)
        )
        rng = np.random.default_rng([self.seed, section + 1])
        for shard, (offsets, counts) in enumerate(
            sample_allocations(section_counts, self.shard_blocks, rng),
            section * shards_per_section,
        ):
            source_idx = np.repeat(np.arange(len(counts)), counts)
            slot_columns = {
                "shard": np.full(len(source_idx), shard),
                "slot": rng.permutation(len(source_idx)),
            }
            yield pa.record_batch(
                slot_columns
                | self._look_up(
                    source_idx, arrays.concat_ranges(section_offsets + offsets, counts)
                )
            )

    def _look_up(
        self, source_idx: np.ndarray, draw_idx: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each source's draw index to an epoch, block and length. Full blocks are reshuffled every epoch."""
        size = self.sizes[source_idx]
        epoch, index = np.divmod(draw_idx, self._blocks(size))
        keys = _splitmix64(
            _splitmix64(source_idx.astype(np.uint64) + np.uint64(self.seed << 32))
            + epoch.astype(np.uint64)
        )
        remaining_words = (
            np.minimum(size, self.quotas[source_idx] - epoch * size)
            - index * self.block_words
        )
        return {
            "source_number": source_idx,
            "epoch": epoch,
            "block": permute(index, size // self.block_words, keys),
            "length": np.minimum(remaining_words, self.block_words),
        }


def sample_allocations(
    totals: np.ndarray, batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Randomly split per-source ``totals`` into batches of ``batch_size``, yielding each batch's offsets and counts.

    The offsets are the per-source counts allocated to earlier batches. Each batch is a multinomial sample weighted by
    the remaining counts, and any excess over a source's remaining count is resampled. Batches therefore follow the
    weights up to sampling noise, and sum exactly to ``totals``.
    """
    remaining = totals.copy()
    while remaining.any():
        offsets = totals - remaining
        num_needed = min(batch_size, remaining.sum())
        while num_needed:
            sampled = np.minimum(
                rng.multinomial(num_needed, remaining / remaining.sum()), remaining
            )
            remaining -= sampled
            num_needed -= sampled.sum()
        yield offsets, totals - remaining - offsets


def permute(index: np.ndarray, size: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``. Indices at or above ``size`` are unchanged.

    Uses cycle walking: a Feistel network permutes an enclosing range with an even bit width, and is reapplied until the
    result falls within ``range(size)``.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    values = index.copy()
    pending = np.flatnonzero(index < size)
    while len(pending):
        bits = half_bits[pending]
        current = values[pending].astype(np.uint64)
        mask = (np.uint64(1) << bits) - np.uint64(1)
        high, low = current >> bits, current & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            high, low = (
                low,
                (high + _splitmix64(keys[pending] + np.uint64(round_idx << 40) + low))
                & mask,
            )
        values[pending] = high << bits | low
        pending = pending[values[pending] >= size[pending]]
    return values


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output mixing function of the SplitMix64 generator."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
