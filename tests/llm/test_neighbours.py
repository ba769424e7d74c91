import math
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from assaymart.llm import queries, reranking
from assaymart.llm.neighbours import find_nearest_neighbours
from assaymart.llm.stable_hashing import HashFamily
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns
from tests.support.tables import assert_same_rows, measured, rows_of, table


def embeddings(spark, rows, element_type="float"):
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def group_by_query(result_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in rows_of(result_df):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def compute_recall(actual, expected) -> float:
    """Return recall@k, after checking the neighbour count per query and the scores of matched neighbours."""
    assert {query: len(top_k) for query, top_k in actual.items()} == {
        query: len(top_k) for query, top_k in expected.items()
    }
    score_pairs = [
        (dict(actual[query]).get(vec_id), score)
        for query, top_k in expected.items()
        for vec_id, score in top_k
    ]
    assert all(
        actual_score is None or actual_score == pytest.approx(score, abs=1e-14)
        for actual_score, score in score_pairs
    )
    return np.mean([actual_score is not None for actual_score, _ in score_pairs])


def test_probes_are_ordered_by_squared_distance_to_bucket_boundaries():
    family = HashFamily.draw(dimensions=6, tables=3, hashes=4, probes=40)
    query = np.random.default_rng(5).standard_normal((1, 6))
    projections = family.directions @ query[0] / np.linalg.norm(query) + family.shifts
    scores = {}
    for table_index, steps in product(range(3), product((-1, 0, 1), repeat=4)):
        key = (
            family.buckets(query)[:, table_index]
            + np.dot(steps, family.strides[:, table_index])
        )[0]
        scores[key] = sum(
            (0, 1 - x % 1, x % 1)[step] ** 2
            for step, x in zip(steps, projections[:, table_index])
        )
    assert [scores[key] for key in family.probe_sequences(query)[0]] == pytest.approx(
        sorted(scores.values())[:40]
    )


@pytest.mark.parametrize("values_at_once", [16, 1 << 19])
@pytest.mark.parametrize(
    "ids", [np.arange(120), np.arange(120) % 25], ids=["unique ids", "shared ids"]
)
def test_accumulator_returns_top_k_across_overlapping_buckets(
    monkeypatch, values_at_once, ids
):
    monkeypatch.setattr(reranking, "_VALUES_AT_ONCE", values_at_once)
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((30, 7))
    indices = rng.integers(30, size=120)
    cosines = vectors @ vectors.T / np.outer(*[np.linalg.norm(vectors, axis=1)] * 2)
    batch = reranking.EmbeddingBatch(
        pa.table({"vec_id": ids, "embedding": list(vectors[indices])}), 7
    )
    accumulator = reranking.TopKAccumulator(batch, batch, 3)
    candidate_scores = defaultdict(dict)
    for size in rng.integers(1, 120, size=20):
        query_ids = rng.permutation(25)[:5]
        rows = rng.permutation(120)[:size]
        accumulator.offer(query_ids, rows)
        for query_id, row in product(query_ids, rows):
            candidate_scores[query_id][ids[row]] = max(
                cosines[indices[query_id], indices[row]],
                candidate_scores[query_id].get(ids[row], -1),
            )
    expected = [
        (query_id, vec_id, scores[vec_id])
        for query_id, scores in candidate_scores.items()
        for vec_id in sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:3]
    ]
    assert_same_rows(rows_of(pa.table(accumulator.result())), sorted(expected))


def test_duplicate_rows_are_deduplicated_before_shuffle(spark):
    df = spark.range(30_000).selectExpr(
        "least(id, 20) AS vec_id", "array(1F, float(least(id, 20))) AS embedding"
    )
    with measured(spark) as metrics:
        actual = group_by_query(
            find_nearest_neighbours(df, df.filter("vec_id = 20"), 3)
        )
    assert [vec_id for vec_id, _ in actual[20]] == [
        19,
        18,
        17,
    ] and metrics.shuffled < 1_000


def test_recall_holds_on_skewed_data_larger_than_tuning_sample(spark):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((150, 24))
    cluster_ids = np.where(rng.random(6_000) < 1 / 3, 0, rng.integers(150, size=6_000))
    vectors = (centres[cluster_ids] + 0.2 * rng.standard_normal((6_000, 24))).astype(
        np.float32
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = group_by_query(
        find_nearest_neighbours(
            df, df.filter("vec_id % 7 = 0"), 5, tile_components=24 * 800
        )
    )
    assert (
        compute_recall(
            actual,
            brute_force.nearest(np.arange(6_000), vectors, range(0, 6_000, 7), 5),
        )
        >= 0.9
    )


def test_ties_are_broken_by_smallest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)])
    actual = group_by_query(
        find_nearest_neighbours(df, df.filter("vec_id IN (1, 400)"), 3)
    )
    assert {
        query: [vec_id for vec_id, _ in top_k] for query, top_k in actual.items()
    } == {1: [0, 2, 3], 400: [0, 1, 2]}


def test_falls_back_to_exhaustive_search_with_too_few_candidates(spark):
    vectors = np.random.default_rng(1).standard_normal((40, 30)).astype(np.float32)
    df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = find_nearest_neighbours(
        df, df, 5, family=HashFamily.draw(30, 1, 30, 1), tile_components=30 * 16
    )
    assert (
        compute_recall(
            group_by_query(result_df),
            brute_force.nearest(np.arange(40), vectors, range(40), 5),
        )
        == 1
    )


@pytest.mark.parametrize(
    "family", [None, HashFamily.exhaustive(8)], ids=["tuned", "given for one length"]
)
def test_queries_match_vectors_of_same_dimension(spark, family):
    rng = np.random.default_rng(3)
    rows = []
    expected = {}
    for dimensions, count in ((8, 60), (5, 30), (13, 3)):
        ids = np.arange(count) + len(rows)
        vectors = rng.standard_normal((count, dimensions)).astype(np.float32)
        rows += zip(ids.tolist(), vectors.tolist())
        expected |= brute_force.nearest(ids, vectors, ids.tolist(), 5)
    rows = embeddings(spark, rows)
    assert (
        compute_recall(
            group_by_query(find_nearest_neighbours(rows, rows, 5, family=family)),
            expected,
        )
        >= 0.96
    )


def test_id_with_mixed_dimension_vectors_has_single_ranking(spark):
    rows_2d = [(0, [1.0, 0.0]), (1, [3.0, 4.0]), (2, [0.0, 1.0])]
    df = embeddings(
        spark,
        [*rows_2d, (0, [1.0, 0.0, 0.0]), (2, [4.0, 3.0, 0.0]), (3, [0.0, 0.0, 1.0])],
    )
    assert_same_rows(
        rows_of(find_nearest_neighbours(df, df.filter("vec_id = 0"), 2)),
        [(0, 1, 2, 0.8), (0, 2, 1, 0.6)],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unmatchable_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (2, [0.0, 1.0]),
        (2, [4e-200, 3e-200]),
    ]
    df = embeddings(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(unmatchable_vectors, 10)],
        "double",
    )
    result_df = find_nearest_neighbours(
        with_conflicting_columns(df),
        with_conflicting_columns(df.filter("NOT vec_id <=> 2")),
        5,
    )
    assert_same_rows(
        rows_of(result_df),
        [(0, 1, 2, 0.8), (0, 2, 1, 0.6), (1, 1, 2, 0.96), (1, 2, 0, 0.6)],
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        result_df = find_nearest_neighbours(vectors_df, queries_df, 5)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_query_meets_recall_target(spark, data_dir):
    embeddings_table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = embeddings_table["vec_id"].to_numpy()
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    actual = group_by_query(queries.nearest_embeddings(spark, str(data_dir / "sf0.1")))
    assert (
        compute_recall(actual, brute_force.nearest(ids, vectors, ids[ids % 50 == 0], 5))
        >= 0.9
    )
