"""Tests for window operations on sliced and unsliced series, checked against brute-force results."""

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from assaymart.operators.asof import (
    latest_before,
    aggregate_strictly_before,
    top_n_before,
)
from assaymart.operators.distributions import value_distribution, median, percentile
from assaymart.operators.series import (
    LONG_SERIES_SETTING,
    WindowFrame,
    Series,
    highest,
    lowest,
    nearest,
    next_row,
    previous_row,
    total,
)
from assaymart.operators.trailing import trailing_statistics
from tests.support.labs import day
from tests.support.tables import (
    collect_as_dict,
    get_executed_plan,
    rows_of,
    make_session,
    table,
)

SCHEMA = "key string, at timestamp_ntz, id int, value bigint"


def make_events() -> list[tuple]:
    """Generate a hot key with a third of its rows at one timestamp, a long null-key series, and some short series."""
    rng = random.Random(3)
    keys = ["hot"] * 240 + [None] * 60 + [f"k{i}" for i in range(12)] * 3
    timestamps = [day(10)] * 15 + [day(n) for n in range(30)]
    return [
        (key, rng.choice(timestamps), i, rng.choice([None, *range(-3, 4)]))
        for i, key in enumerate(keys)
    ]


EVENTS = make_events()


def get_series(event: tuple) -> list[tuple]:
    return sorted(
        (other for other in EVENTS if other[0] == event[0]),
        key=lambda other: other[1:3],
    )


def get_non_null_values(events: list[tuple]) -> list[int]:
    return [event[3] for event in events if event[3] is not None]


def get_earlier_events(event: tuple) -> list[tuple]:
    return [other for other in get_series(event) if other[1] < event[1]]


@pytest.fixture(scope="module", params=["uncut", "cut"])
def events(request, spark, large_spark):
    return table(large_spark if request.param == "cut" else spark, SCHEMA, EVENTS)


@pytest.fixture(scope="module")
def series(events):
    return Series.of(events, ["key"], ["at", "id"])


@pytest.mark.parametrize("reach", list(WindowFrame))
def test_running_aggregates(series, reach):
    aggregates = {"a": total, "b": lowest, "c": highest, "d": nearest}
    actual = series.running(
        **{name: agg_fn(col("value"), reach) for name, agg_fn in aggregates.items()}
    )
    expected = []
    for event in EVENTS:
        rows = get_series(event)
        idx = rows.index(event)
        frames = {
            WindowFrame.BEFORE: rows[:idx],
            WindowFrame.THROUGH: rows[: idx + 1],
            WindowFrame.AFTER: rows[:idx:-1],
            WindowFrame.ALL: rows,
        }
        values = get_non_null_values(frames[reach])
        expected.append(
            (
                event[2],
                *(
                    (sum(values), min(values), max(values), values[-1])
                    if values
                    else [None] * 4
                ),
            )
        )
    assert rows_of(actual.rows, "id", "a", "b", "c", "d") == expected


def test_adjacent_rows(series):
    actual = series.running(before=previous_row(col("id")), after=next_row(col("id")))
    expected = []
    for event in EVENTS:
        ids = [None, *(other[2] for other in get_series(event)), None]
        idx = ids.index(event[2])
        expected.append((event[2], ids[idx - 1], ids[idx + 1]))
    assert rows_of(actual.rows, "id", "before", "after") == expected


@pytest.mark.parametrize("n", [5, 40])
def test_top_n_before_excludes_rows_with_same_timestamp(series, n):
    actual = collect_as_dict(
        top_n_before(series, "earlier", ["at", "id"], n), "id", "earlier.id"
    )
    assert actual == {
        event[2]: [other[2] for other in get_earlier_events(event)][::-1][:n]
        for event in EVENTS
    }


def test_latest_before(series):
    actual = collect_as_dict(
        latest_before(series, "earlier", ["id"]), "id", "earlier.id"
    )
    assert actual == {
        event[2]: [None, *(other[2] for other in get_earlier_events(event))][-1]
        for event in EVENTS
    }


def test_count_of_strictly_earlier_rows(series):
    actual = collect_as_dict(
        aggregate_strictly_before(series, n=total(lit(1), WindowFrame.BEFORE)),
        "id",
        "n",
    )
    assert actual == {
        event[2]: len(get_earlier_events(event)) or None for event in EVENTS
    }


def test_trailing_statistics_include_window_start(events):
    period = timedelta(days=7)
    actual_df = trailing_statistics(
        events.dropna(subset="value"), ["key"], "at", "id", "value", period
    )
    expected = []
    for event in EVENTS:
        values = get_non_null_values(
            [
                other
                for other in get_earlier_events(event)
                if other[1] >= event[1] - period
            ]
        )
        if event[3] is not None:
            expected.append(
                (
                    event[2],
                    *(
                        (len(values), sum(values), min(values), max(values))
                        if values
                        else [None] * 4
                    ),
                )
            )
    assert (
        rows_of(
            actual_df,
            "id",
            "trailing_count",
            "trailing_sum",
            "trailing_min",
            "trailing_max",
        )
        == expected
    )


def test_exact_quantiles(events):
    groups = value_distribution(events, ["key"], "value").groupBy("key")
    for key, p50, p90 in groups.agg(median("value"), percentile("value", 90)).collect():
        values = sorted(get_non_null_values(get_series((key,))))
        assert p50 == statistics.median(values)
        assert p90 == values[-(-9 * len(values) // 10) - 1]


def test_hot_key_is_sliced_evenly_despite_tied_timestamps(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id) AS key", "0 AS at", "id"
    )
    slice_sizes_df = (
        Series.of(skewed_df, ["key"], ["at", "id"])
        .sliced.filter("key = -1")
        .groupBy("_slice")
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 8


def test_short_series_use_single_shuffle_and_no_join(spark):
    series = Series.of(
        spark.range(90_000).selectExpr("id div 9 AS key", "id"), ["key"], ["id"]
    )
    plan = get_executed_plan(
        series.running(n=total(lit(1), WindowFrame.THROUGH)).rows.filter("n > 9")
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_plan_size_is_bounded_with_thousands_of_slices(spark):
    session = make_session(
        spark, {"spark.sql.shuffle.partitions": "4000", LONG_SERIES_SETTING: "8"}
    )
    series = Series.of(
        session.range(20_000).selectExpr("0 AS key", "id div 3 AS at", "id"),
        ["key"],
        ["at", "id"],
    )
    for df in (
        aggregate_strictly_before(series, n=total(lit(1), WindowFrame.BEFORE)),
        latest_before(series, "x", ["id"]),
    ):
        assert len(df._jdf.queryExecution().executedPlan().toString()) < 200_000
