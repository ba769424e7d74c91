"""Cost tests for building, incrementally updating and merging cases in a bucketed mart. Patient data is synthetic."""

import random
from itertools import combinations

import pytest

from assaymart.functions.documents import PANEL_TYPE, shuffle_with_packed_panels
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, MART_TABLES
from assaymart.operators.codes import DictionaryEncoder
from assaymart.operators.grouping import TASK_ROWS_SETTING
from assaymart.operators.joins import BatchKeyFilter
from assaymart.operators.similarity import find_similar_pairs_in_small_blocks
from assaymart.plans.refresh import refresh
from assaymart.sources.lab import LabSource
from tests.support.brute_force import edit_distance
from tests.support.labs import PLT, WBC, day
from tests.support.tables import collect_as_dict, measured, rows_of, make_session, table


def test_cases_are_built_without_shuffling_measurements(spark, lab, tmp_path):
    session = make_session(spark, {TASK_ROWS_SETTING: "500"})
    num_lines = 100
    expected = {}
    for line_id in range(num_lines):
        lab.order(line_id, day(1))
        lab.line(line_id, line_id, day(1))
    for i in range(6_000):
        line_id = min(i // 40, num_lines - 1)
        parameter = (PLT, WBC)[i % 2]
        lab.measurement(i, line_id, parameter, i)
        expected[line_id] = [i - 1, i]
    source = LabSource.from_folder(session, lab.write(tmp_path / "lab"))
    mart = Mart(session, f"{tmp_path}/o'mart 1")
    refresh(source, mart, day(2), MART_TABLES[:3])
    with measured(session) as metrics:
        refresh(source, mart, day(2), [CASES])
    assert (
        collect_as_dict(
            mart.read(CASES), "case_id", "sort_array(map_values(indices_json).value)"
        )
        == expected
    )
    assert metrics.shuffled < 5 * num_lines and not session.catalog.listTables()


def test_packed_panels_round_trip(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    edge_case_entry = "struct(-999999999999.999999, string(X'FF00'), '\"\\n', '', array(NULL, 0.000001), NULL)"
    panels = [
        "NULL",
        "map()",
        f"map('ё', {edge_case_entry}, '', {edge_case_entry})",
        "map('a', struct(NULL, NULL, NULL, NULL, NULL, 'L'))",
    ]
    df = spark.range(3).selectExpr(
        *(f"CAST({panel} AS {PANEL_TYPE}) AS p{i}" for i, panel in enumerate(panels))
    )
    hex_exprs = [*(f"hex(string({name}))" for name in df.columns), "hex(p2['ё'].unit)"]
    shuffled_df = shuffle_with_packed_panels(df, lambda packed_df: packed_df.distinct())
    assert shuffled_df.dtypes == df.dtypes and shuffled_df.selectExpr(
        *hex_exprs
    ).collect() == df.selectExpr(*hex_exprs).take(1)


def test_dictionary_encoding_round_trips_known_and_unknown_values(spark):
    values = [("a", 1), ("a", None), (None, None), (None, 1), ("", None), ("A", 1)]
    df = table(
        spark,
        "id int, text string, number int",
        [(i, *pair) for i, pair in enumerate(values * 2)],
    )
    for sample_filter in ("id % 6 < 3", "id % 6 >= 3", "false"):
        encoder = DictionaryEncoder(df.filter(sample_filter).drop("id"), "pair")
        assert rows_of(encoder.decode(encoder.encode(df)), *df.columns) == rows_of(df)


def test_filtering_by_many_string_keys_avoids_full_table_shuffle(spark):
    names_df = spark.range(20_000).selectExpr("id", "md5(string(id)) AS name")
    key_filter = BatchKeyFilter(names_df.filter("id < 600"), "name", limit=500)
    with measured(spark) as metrics:
        assert rows_of(key_filter.rows_of(names_df, "name"), "id") == list(
            zip(range(600))
        )
    assert metrics.shuffled < 4_000


@pytest.mark.parametrize("crowd, most_shuffled", [(1000, 3), (20, 200)])
def test_small_block_search_finds_all_pairs_without_signatures(
    spark, crowd, most_shuffled
):
    rng = random.Random(4)
    blocks = [None] * 10 + [0] * 60 + list(range(1, 21)) * 10
    rows = [
        (i, block, "".join(rng.choices("abё𝒳", k=rng.randrange(7))))
        for i, block in enumerate(blocks)
    ]
    texts_df = table(spark, "id int, block int, text string", rows)
    with measured(spark) as metrics:
        actual_pairs = rows_of(
            find_similar_pairs_in_small_blocks(texts_df, "id", "block", "text", crowd)
        )
    assert metrics.shuffled < most_shuffled * len(rows) and actual_pairs == [
        (i, j, distance)
        for (i, block_a, a), (j, block_b, b) in combinations(rows, 2)
        if block_a is not None
        and block_a == block_b
        and (distance := edit_distance(a, b)) <= 2
    ]
