"""Approximate nearest neighbour search by cosine similarity, using multiprobe LSH and exact reranking.

Every vector is inserted into each hash table, and the buckets are partitioned into cells. A query is shuffled only to
the cells containing the buckets it probes. Within each cell, its candidates from all tables are merged and ranked by
exact cosine similarity. The per-cell results are then merged into a global top k.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, lit, xxhash64

from assaymart.llm import arrays
from assaymart.llm.documents import deduplicate_by_key
from assaymart.llm.reranking import (
    SCORE_SCHEMA,
    EmbeddingBatch,
    TopKAccumulator,
    to_scaled_matrix,
)
from assaymart.llm.stable_hashing import MAX_HASHES, MAX_PROBES, HashFamily
from assaymart.llm.tiles import compare_by_cell
from assaymart.operators.grouping import top_per_key
from assaymart.operators.joins import broadcast_if_small, null_safe_join
from assaymart.session import shuffle_partitions
from assaymart.sources.scratch import materialize

# Each hash table shuffles the vectors once, so use few tables and compensate with more probes.
NUM_HASH_TABLES = 3
TUNING_QUERIES = 200
TUNING_ROWS = 4_000
# Approximate number of vector components on each side of a tile, regardless of dimensionality.
TILE_COMPONENTS = 1 << 21
_KEY_BATCH_SIZE = 1 << 17
_DIGEST_COLUMNS = ["high", "low"]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    num_tables: int = NUM_HASH_TABLES,
    family: HashFamily | None = None,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` nearest ``vec_id`` values found per ``query_id``, with a 1-based ``rank`` and cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. A query never matches its own id,
    and ties go to the smaller id. A query whose probes yield fewer than ``k`` results falls back to brute force.

    Unless ``family`` is given, the hash and probe counts are tuned to reach ``target_recall`` against brute force on
    up to ``TUNING_QUERIES`` queries, minimizing the cost estimated on up to ``TUNING_ROWS`` vectors.

    Cosine similarity requires vectors of equal length, so each dimensionality is indexed, tuned and searched
    separately. A supplied ``family`` is used only for vectors that match its dimensionality.

    Rows are skipped if their id or vector is null, or if the vector is zero or has a null or non-finite component.
    Rows that share an id count as one, with their best score.
    """
    spark = vectors.sparkSession
    candidates = materialize(_cap_duplicate_vectors(_filter_valid_vectors(vectors), k))
    queries = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .repartition(shuffle_partitions(spark), "vec_id")
    )
    embedding_size = F.size("embedding")
    vector_counts, query_counts = (
        dict(df.groupBy(embedding_size).count().collect())
        for df in (candidates, queries)
    )

    results = []
    for dimensions in sorted(vector_counts.keys() & query_counts.keys()):
        vector_subset, query_subset = (
            df.filter(embedding_size == dimensions) for df in (candidates, queries)
        )
        search = _LshSearch(
            vector_subset,
            vector_counts[dimensions],
            dimensions,
            k,
            max(tile_components // dimensions, 1),
        )
        family_matches = family is not None and family.dimensions == dimensions
        results.append(
            search.answer(
                query_subset,
                (
                    family
                    if family_matches
                    else search.tune(query_subset, num_tables, target_recall)
                ),
            )
        )
    if not results:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score double"
        )
    return (
        results[0] if len(results) == 1 else _best(reduce(DataFrame.union, results), k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def _cap_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding, matched by 128-bit hash. No other ids can appear in a result."""
    hashed = vectors.withColumns(
        {
            name: xxhash64(lit(seed), "embedding")
            for seed, name in enumerate(_DIGEST_COLUMNS)
        }
    )
    keys_df = materialize(hashed.drop("embedding"))
    ranked = top_per_key(
        keys_df.distinct(), _DIGEST_COLUMNS, ["vec_id"], k + 2, "place"
    )
    cutoffs = materialize(
        ranked.filter(col("place") == k + 2).selectExpr(
            *_DIGEST_COLUMNS, "vec_id AS first_surplus"
        )
    )
    joined = null_safe_join(
        hashed, broadcast_if_small(cutoffs, cutoffs.count()), _DIGEST_COLUMNS, "left"
    )
    capped = joined.filter("first_surplus IS NULL OR vec_id < first_surplus")
    return deduplicate_by_key(capped, keys_df.columns, keys_df).select(
        "vec_id", "embedding"
    )


def _best(scored: DataFrame, k: int) -> DataFrame:
    max_scores = (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_per_key(max_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _LshSearch:
    vectors: DataFrame
    rows: int
    dimensions: int
    k: int
    tile_rows: int

    def answer(self, queries: DataFrame, family: HashFamily) -> DataFrame:
        """Return the top ``k`` neighbours per query, falling back to brute force if its probes yield too few."""
        results = materialize(self.run(queries, family))
        complete_ids = results.filter(col("rank") == self.k).select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = materialize(
            queries.join(complete_ids, "vec_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return results
        complete_results = results.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        return complete_results.union(
            self.run(fallback_queries, HashFamily.exhaustive(self.dimensions))
        )

    def run(self, queries: DataFrame, family: HashFamily) -> DataFrame:
        """Return the top ``k`` neighbours in the buckets that each query probes."""

        def rerank(candidate_tile: pa.Table, query_tile: pa.Table) -> pa.Table:
            return _rerank(candidate_tile, query_tile, dimensions, k)

        dimensions, k = self.dimensions, self.k
        num_cells = math.ceil(2 * self.rows * family.tables / self.tile_rows)
        candidates = self._with_visits(
            self.vectors, family.buckets, family.tables, num_cells
        )
        # Both sides are read twice. Buckets are cheaper to recompute than to materialize, unlike probe sequences.
        probes = materialize(
            self._with_visits(queries, family.probe_sequences, family.probes, num_cells)
        )
        exploded = (
            df.selectExpr("vec_id", "embedding", "inline(visits)")
            for df in (candidates, probes)
        )
        return _best(
            compare_by_cell(
                *exploded, "vec_id, embedding", rerank, SCORE_SCHEMA, self.tile_rows
            ),
            k,
        )

    def tune(
        self, queries: DataFrame, num_tables: int, target_recall: float
    ) -> HashFamily:
        """Tune a hash family against the exact neighbours of a sample of the queries."""
        query_sample = (
            _sample(queries, TUNING_QUERIES)
            .dropDuplicates(["vec_id"])
            .toArrow()
            .sort_by("vec_id")
        )
        query_batch = EmbeddingBatch(query_sample, self.dimensions)
        ground_truth = broadcast(materialize(self._true_neighbours(query_batch)))
        pairs = (
            self.vectors.join(ground_truth, "vec_id")
            .dropDuplicates(["query_id", "vec_id"])
            .toArrow()
        )
        if pairs.num_rows == 0:
            return HashFamily.exhaustive(self.dimensions)
        sample = _sample(self.vectors, TUNING_ROWS).toArrow()
        query_indices = np.searchsorted(query_batch.ids, pairs["query_id"].to_numpy())
        neighbours, sample_vectors = (
            to_scaled_matrix(table["embedding"], self.dimensions)
            for table in (pairs, sample)
        )
        max_family = HashFamily.draw(
            self.dimensions, num_tables, MAX_HASHES, MAX_PROBES
        )
        return max_family.tuned(
            query_batch.vectors,
            query_indices,
            neighbours,
            sample_vectors,
            self.rows,
            target_recall,
        )

    def _true_neighbours(self, queries: EmbeddingBatch) -> DataFrame:
        """Find the exact neighbours of a small query batch by brute force.

        The queries are shipped in the task closure, so no vectors are shuffled.
        """

        def scan_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, tile_rows):
                    candidates = EmbeddingBatch(
                        batch[start : start + tile_rows], dimensions
                    )
                    top_k = TopKAccumulator(queries, candidates, k)
                    top_k.offer(np.arange(len(queries)), np.arange(len(candidates)))
                    yield top_k.result()

        dimensions = self.dimensions
        k = self.k
        tile_rows = self.tile_rows
        return _best(self.vectors.mapInArrow(scan_vectors, SCORE_SCHEMA), k)

    def _with_visits(
        self,
        df: DataFrame,
        key_fn: Callable[[np.ndarray], np.ndarray],
        keys_per_row: int,
        num_cells: int,
    ) -> DataFrame:
        """Add a ``visits`` column listing each row's ``buckets``, grouped by ``cell``."""
        dimensions = self.dimensions
        chunk_size = max(_KEY_BATCH_SIZE // keys_per_row, 1)

        @arrow_udf("array<struct<cell: long, buckets: array<long>>>")
        def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    yield _group_by_cell(
                        key_fn(
                            to_scaled_matrix(
                                batch[start : start + chunk_size], dimensions
                            )
                        ),
                        num_cells,
                    )

        return df.withColumn("visits", hash_vectors("embedding"))


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(xxhash64("vec_id"), "vec_id", "embedding").limit(size)


def _group_by_cell(keys: np.ndarray, num_cells: int) -> pa.ListArray:
    """Group each row of keys into a list of (cell, buckets) structs, preserving key order within each cell."""
    keys = np.take_along_axis(
        keys, np.argsort(keys % num_cells, axis=1, kind="stable"), axis=1
    )
    row_indices = np.repeat(np.arange(len(keys)), keys.shape[1])
    cell_ids = keys.ravel() % num_cells
    run_offsets = arrays.find_run_offsets(row_indices, cell_ids)
    groups = pa.StructArray.from_arrays(
        [cell_ids[run_offsets[:-1]], arrays.to_list_array(keys.ravel(), run_offsets)],
        ["cell", "buckets"],
    )
    return arrays.to_list_array(
        groups, arrays.find_run_offsets(row_indices[run_offsets[:-1]])
    )


def _rerank(
    candidates: pa.Table, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates across all the buckets it probes in one tile."""
    top_k = TopKAccumulator(
        EmbeddingBatch(queries, dimensions), EmbeddingBatch(candidates, dimensions), k
    )
    (candidate_keys, candidate_rows, candidate_offsets), (
        query_keys,
        query_rows,
        query_offsets,
    ) = _group_by_bucket(candidates), _group_by_bucket(queries)
    _, candidate_matches, query_matches = np.intersect1d(
        candidate_keys, query_keys, assume_unique=True, return_indices=True
    )
    for i, j in zip(candidate_matches.tolist(), query_matches.tolist()):
        top_k.offer(
            query_rows[query_offsets[j] : query_offsets[j + 1]],
            candidate_rows[candidate_offsets[i] : candidate_offsets[i + 1]],
        )
    return pa.table(top_k.result())


def _group_by_bucket(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bucket keys, the row indices grouped by bucket, and the offsets delimiting each group."""
    keys, offsets = arrays.flatten_lists(table["buckets"].combine_chunks())
    order = np.argsort(keys.to_numpy())
    keys = keys.to_numpy()[order]
    run_offsets = arrays.find_run_offsets(keys)
    return (
        keys[run_offsets[:-1]],
        arrays.offsets_to_parent_indices(offsets)[order],
        run_offsets,
    )
