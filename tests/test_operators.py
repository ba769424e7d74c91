"""Tests for the merge, join, graph and similarity search operators."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from assaymart.operators.components import connected_components
from assaymart.operators.grouping import first_per_key
from assaymart.operators.joins import BatchKeyFilter, null_safe_join, salted_join
from assaymart.operators.merge import diff_tables, insert_if_absent, upsert_changed
from assaymart.operators.neighbours import nearest_neighbours
from assaymart.operators.similarity import find_candidate_pairs, find_similar_pairs
from assaymart.sources.scratch import materialize
from tests.support.brute_force import components, edit_distance
from tests.support.tables import (
    collect_as_dict,
    get_executed_plan,
    measured,
    rows_of,
    make_session,
    table,
)

ROW_SCHEMA = "id int, frozen string, value int"


def test_upsert_returns_only_new_and_changed_rows(spark):
    target_df = table(
        spark,
        ROW_SCHEMA,
        [(1, "a", 1), (2, "b", None), (3, None, 3), (4, "d", 4), (5, "e", 5)],
    )
    source_df = table(
        spark,
        ROW_SCHEMA,
        [(1, "x", 1), (2, "b", None), (3, "x", 30), (4, "d", None), (6, "f", None)],
    )
    assert rows_of(upsert_changed(target_df, source_df, ["id"], ["value"])) == [
        (3, None, 30, "updated"),
        (4, "d", None, "updated"),
        (6, "f", None, "inserted"),
    ]
    assert rows_of(insert_if_absent(target_df, source_df, ["id"])) == [
        (6, "f", None, "inserted")
    ]


def test_upsert_ignores_older_versions_and_uses_null_safe_keys(spark):
    target_df = table(spark, ROW_SCHEMA, [(1, None, 5), (2, None, 5)])
    source_df = table(spark, ROW_SCHEMA, [(1, None, 4), (2, None, 6)])
    changes_df = upsert_changed(
        target_df, source_df, ["id", "frozen"], ["value"], version=["value"]
    )
    assert rows_of(changes_df) == [(2, None, 6, "updated")]


def test_diff_tables_ignores_map_key_order(spark):
    schema = "id int, history array<struct<panel: map<string, array<int>>>>"
    first, second = ("a", [None, 4]), ("b", None)
    old_rows = [
        (1, [{"panel": [first, second]}]),
        (2, [{"panel": [first]}]),
        (3, None),
        (4, None),
        (5, None),
    ]
    new_rows = [
        (1, [{"panel": [second, first]}]),
        (2, [{"panel": [("a", [4, None])]}]),
        (3, None),
        (4, []),
        (6, None),
    ]
    drift_df = diff_tables(
        table(spark, schema, old_rows),
        table(spark, schema, new_rows),
        ["id"],
        ["history"],
    )
    assert collect_as_dict(drift_df, "id", "drift") == {
        2: "different",
        4: "different",
        5: "extra",
        6: "missing",
    }


@pytest.mark.parametrize(("limit", "listed"), [(100, 100), (100, 2), (100, 0), (2, 2)])
@pytest.mark.parametrize(
    "touched", [[], [None], [3, 3, 70, 71, None, 500], [-(2**63), 0, 9, 2**63 - 1]]
)
def test_batch_key_filter_is_exact_below_and_above_broadcast_limit(
    spark, touched, limit, listed
):
    ids = [None, -(2**63), *range(100), 3, 2**63 - 1]
    key_filter = BatchKeyFilter(
        table(spark, "key bigint", zip(touched)), "key", limit, listed
    )
    filtered_df = key_filter.rows_of(table(spark, "id bigint", zip(ids)), "id")
    assert rows_of(filtered_df) == sorted(
        (i,) for i in ids if i is not None and i in touched
    )


def test_batch_key_filter_pushes_down_id_range(spark):
    filtered_df = BatchKeyFilter(spark.range(40, 43), "id", listed=2).rows_of(
        materialize(spark.range(100)), "id"
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,42)" in get_executed_plan(
        filtered_df
    )


def test_batch_key_filter_pushes_down_in_predicate_for_few_string_keys(spark):
    keys = ["it's", "a\\b", "${x}", "ё", ""]
    stored_df = materialize(table(spark, "name string", zip([*keys, "other", None])))
    filtered_df = BatchKeyFilter(
        table(spark, "name string", zip(keys)), "name"
    ).rows_of(stored_df, "name")
    assert rows_of(filtered_df) == sorted(zip(keys))
    assert "PushedFilters: [In(name" in get_executed_plan(filtered_df)


def test_batch_key_filter_pushes_down_separate_range_for_outlying_id(spark):
    stored_df = materialize(spark.range(0, 80_000_000, 1000, numPartitions=8))
    keys_df = spark.range(79_000_000, 80_000_000, 1000).union(spark.range(1))
    filtered_df = BatchKeyFilter(keys_df, "id").rows_of(stored_df, "id")
    assert filtered_df.count() == 1001
    assert (
        "Or(And(GreaterThanOrEqual(id,0),LessThanOrEqual(id,0)),And("
        in get_executed_plan(filtered_df)
    )


def test_null_safe_join_to_own_aggregate_splits_skewed_partition(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = (
        make_session(spark, skew_conf)
        .range(60_000)
        .selectExpr("IF(id > 20000, 0, id) AS key", "id")
    )
    joined_df = null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
    )


def test_first_per_key_reduces_before_the_shuffle(spark):
    plan = get_executed_plan(
        first_per_key(
            spark.range(100).withColumn("key", col("id") > 5), ["key"], ["id"]
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((399, i) for i in range(300, 399)),
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    result = collect_as_dict(
        connected_components(table(spark, "a int, b int", edges), "a", "b"),
        "node",
        "component",
    )
    assert result == {node: min(members) for node, members in components(edges).items()}


def test_connected_components_handles_empty_graph(spark):
    assert connected_components(table(spark, "a int, b int", []), "a", "b").isEmpty()


@pytest.mark.parametrize("crowd", [1000, 2])
def test_find_similar_pairs_matches_brute_force(spark, crowd):
    rng, alphabet = random.Random(7), "abё𝒳|"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 3, 4, 5, 9, 13, 30, 70)
    ]
    rows = list(
        enumerate(
            sorted({(i % 2, add_typos(text)) for text in originals for i in range(24)})
        )
    )
    texts_df = table(
        spark, "id int, block int, text string", [(i, *row) for i, row in rows]
    )
    assert rows_of(find_similar_pairs(texts_df, "id", "block", "text", crowd)) == [
        (i, j, distance)
        for (i, (block_a, a)), (j, (block_b, b)) in combinations(rows, 2)
        if block_a == block_b
        and abs(len(a) - len(b)) <= 2
        and (distance := edit_distance(a, b)) <= 2
    ]


def test_candidate_pairs_are_selective_and_complete_for_long_near_identical_names(
    spark,
):
    rng = random.Random(3)
    alphabet = "абвгдеклмнопрсту"
    shared_text = "".join(rng.choices(alphabet, k=2_990))
    names = [
        shared_text[:1_700] + "".join(rng.choices(alphabet, k=10)) + shared_text[1_700:]
        for _ in range(2_000)
    ]
    typo_positions = [(1_702, 1_707), (0, 2_999), (1_705, 40), (1_699, 1_710)]
    for name, (replace_pos, delete_pos) in zip(names[:4], typo_positions):
        mistyped = name[:replace_pos] + "ъ" + name[replace_pos + 1 :]
        names.append(mistyped[:delete_pos] + mistyped[delete_pos + 1 :])
    texts_df = materialize(
        table(
            spark,
            "id int, block int, text string",
            [(i, 0, name) for i, name in enumerate(names)],
        )
    )
    candidates = rows_of(find_candidate_pairs(texts_df, "id", "block", "text"))
    assert {(i, 2_000 + i) for i in range(4)} <= set(candidates) and len(
        candidates
    ) < 5 * len(names)


def find_nearest_neighbours(spark, owners: list[str], vectors: np.ndarray):
    points_df = table(
        spark,
        "id bigint, owner string, vector array<double>",
        zip(range(len(owners)), owners, vectors),
    )
    return (
        nearest_neighbours(points_df, vectors.shape[1], 5)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )


def test_nearest_neighbours_handles_duplicates_and_dense_single_owner_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [
            rng.normal(size=(2500, 5)),
            rng.normal(size=(1200, 5)) / 100,
            np.ones((600, 5)),
        ]
    )
    owners = np.array(
        [f"p{i // 3}" for i in range(2500)]
        + ["hot"] * 1500
        + [f"q{i}" for i in range(300)]
    )
    result = find_nearest_neighbours(spark, owners.tolist(), vectors)

    assert result["neighbour_rank"].tolist() == [1, 2, 3, 4, 5] * len(owners)
    assert not result.duplicated(["id", "neighbour_id"]).any()
    assert (owners[result["id"]] != owners[result["neighbour_id"]]).all()
    assert np.allclose(
        result["distance"],
        np.linalg.norm(vectors[result["id"]] - vectors[result["neighbour_id"]], axis=1),
    )
    kth_distances = [
        np.sort(np.linalg.norm(vectors[owners != owner] - v, axis=1))[4]
        for owner, v in zip(owners, vectors)
    ]
    assert (result["distance"] <= np.repeat(kth_distances, 5) + 1e-12).mean() > 0.95


def test_nearest_neighbours_returns_fewer_than_k_only_if_other_owners_have_too_few_points(
    spark,
):
    result = find_nearest_neighbours(
        spark, ["a"] * 40 + ["b"] * 2, np.random.default_rng(0).normal(size=(42, 5))
    )
    assert result.groupby("id").size().tolist() == [2] * 40 + [5] * 2


def test_salted_join_keeps_all_matches_and_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(24_000).selectExpr(
        "id", "CASE WHEN id < 8000 THEN 7 WHEN id > 8100 THEN id END AS key"
    )
    joined_df = salted_join(
        skewed_df,
        spark.range(20_000).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
    )
    assert rows_of(joined_df) == [(i, 7, -7) for i in range(8000)] + [
        (i, i, -i) for i in range(8101, 20_000)
    ]

    no_aqe_spark = make_session(spark, {"spark.sql.adaptive.enabled": "false"})
    skewed_df = no_aqe_spark.range(24_000).selectExpr(
        "id", "IF(id < 8000, 7, id) AS key"
    )
    joined_df = salted_join(
        skewed_df, no_aqe_spark.range(24_000).toDF("key"), "key", "id"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1.5 * 24_000 / 8
    )


def test_salted_join_drops_null_keys_before_inner_join_and_spreads_them_in_left_join(
    spark,
):
    no_aqe_spark = make_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    skewed_df = no_aqe_spark.range(30_000).selectExpr(
        "id", "IF(id % 3 > 0, id, NULL) AS key"
    )
    lookup_df = no_aqe_spark.range(10).toDF("key")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left").withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = collect_as_dict(
        joined_df.groupBy("task").count(), "task", "count"
    ).values()
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 1.3 * 30_000 / 8
    with measured(no_aqe_spark) as metrics:
        assert len(salted_join(skewed_df, lookup_df, "key", "id").collect()) == 6
    assert metrics.shuffled < 20_100
