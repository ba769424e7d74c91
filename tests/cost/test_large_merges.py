"""Cost of loading and reading tables that span many tasks and have too many corrections to broadcast."""

from collections import Counter

import pytest

from assaymart.mart.measurements import attach_header
from assaymart.mart.tables import Table
from assaymart.operators import joins
from assaymart.operators.grouping import TASK_ROWS_SETTING
from assaymart.operators.merge import UPDATED, with_action
from tests.support.labs import day
from tests.support.tables import measured, rows_of, make_session, table

NUMBERS = Table("number", ("id",), {"id": "bigint", "value": "int"})


def test_skewed_header_join_bounds_measurements_per_task(spark):
    session = make_session(spark, {TASK_ROWS_SETTING: "1000"})
    line_id_sql = "CASE WHEN id < 10000 THEN 2005 WHEN id % 100 > 0 THEN id div 5 END AS orderline_id"
    measurements = session.range(40_000).selectExpr(
        "id AS measurecontext_id", line_id_sql
    )
    headers = session.range(7_000).selectExpr("id AS orderline_id", "-id AS order_id")
    joined = attach_header(measurements, headers)
    rows = rows_of(
        joined.selectExpr(
            "measurecontext_id", "orderline_id", "order_id", "spark_partition_id()"
        )
    )
    expected_line_ids = dict.fromkeys(range(10_000), 2_005) | {
        i: i // 5 for i in range(10_000, 35_000) if i % 100
    }
    assert [row[:3] for row in rows] == [
        (i, line_id, -line_id) for i, line_id in expected_line_ids.items()
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 2_000


def test_read_with_over_a_million_corrections_avoids_full_shuffle(spark, mart):
    row_count = 1_200_000
    corrected_count = joins.MAX_BROADCAST_KEYS + 1
    mart.log.commit(
        [
            mart.merge(
                NUMBERS, spark.range(row_count).selectExpr("id", "1 AS value"), day(1)
            )
        ]
    )
    corrections = with_action(
        spark.range(corrected_count).selectExpr("id", "2 AS value"), UPDATED
    )
    mart.log.commit([mart.write(NUMBERS, corrections, day(2))])
    with measured(spark) as cost:
        counts = rows_of(mart.read(NUMBERS).groupBy("value").count())
    assert (
        counts == [(1, row_count - corrected_count), (2, corrected_count)]
        and cost.shuffled < row_count / 20
    )


@pytest.mark.parametrize(
    "limit", [1, 20, 1000], ids=["shuffled", "bitmap", "broadcast"]
)
def test_drop_superseded_keeps_latest_version_per_id(spark, limit):
    latest_versions = {
        -(2**63): 2,
        -65: 1,
        -1: 3,
        **{i: 1 + i % 3 for i in range(70)},
        2**63 - 1: 2,
        None: 2,
    }
    versions = [
        (key, version)
        for key, latest in latest_versions.items()
        for version in range(1, latest + 1)
    ]
    df = table(spark, "id bigint, version int", versions)
    latest_df = joins.drop_superseded(
        df, df.filter("version > 1"), ["id"], "version", len(versions), limit
    )
    assert rows_of(latest_df) == list(latest_versions.items())
