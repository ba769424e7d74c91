"""Boundary and tie-breaking tests for the clinical reports, with hand-computed expectations. All data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from assaymart.clinical import queries
from tests.support.labs import (
    BIO,
    HGB,
    HGB_IN_DL,
    HOUR,
    INSTANT,
    MCV,
    PADDED_PLT,
    PLT,
    RBC,
    UNCODED,
    WBC,
    day,
)


def test_prior_cases_are_five_latest_strictly_earlier_cases(lab, ask):
    for case_id, day_number in enumerate([1, 2, 3, 4, 5, 5, 6, 6]):
        lab.case(case_id, day(day_number), 100)
    priors = ask(queries.prior_cases, "case_id", "prior_rank", "prior_case_id")
    for case_id, expected in {
        0: [],
        5: [3, 2, 1, 0],
        6: [5, 4, 3, 2, 1],
        7: [5, 4, 3, 2, 1],
    }.items():
        assert [row[1:] for row in priors if row[0] == case_id] == list(
            enumerate(expected, 1)
        )


def test_change_affects_own_case_and_strictly_later_cases(lab, ask):
    for case_id, day_number in enumerate([1, 2, 2, 3]):
        lab.case(case_id, day(day_number), 100)
    lab.case(4, day(3), 100, lastname="Other")
    lab.measurement(10, 0, WBC, 1, committed_at=day(23.5))
    lab.measurement(11, 1, WBC, 1, committed_at=day(23.5) + INSTANT, deleted=True)
    assert ask(queries.affected_cases, "case_id", "changed", "earlier_changes") == [
        (1, True, 0),
        (3, False, 1),
    ]


def test_nearest_chemistry_is_within_168_hours_and_prefers_earlier_on_tie(lab, ask):
    week = 168 * HOUR
    for patient_idx, offsets in enumerate(
        [[week], [-week], [week + INSTANT, -week - INSTANT], [HOUR, -HOUR, -HOUR]]
    ):
        lab.result(10 * patient_idx, day(10), 100, lastname=f"Name{patient_idx}")
        for result_idx, offset in enumerate(offsets, 1):
            lab.result(
                10 * patient_idx + result_idx,
                day(10) + offset,
                1,
                assay_id=BIO,
                lastname=f"Name{patient_idx}",
            )
    actual = ask(
        queries.nearest_chemistry, "case_id", "partner_case_id", "offset_seconds"
    )
    assert actual == [
        (0, 1, 604_800),
        (10, 11, -604_800),
        (20, None, None),
        (30, 32, -3_600),
    ]


def test_repeat_testing_matches_same_assay_within_72_hours(lab, ask):
    for case_id, (timestamp, flag) in enumerate(
        [(day(1), "L"), (day(1), ""), (day(4), ""), (day(7) + INSTANT, "")]
    ):
        lab.result(case_id, timestamp, 100, flag)
    for case_id, assay_id in enumerate([BIO, UNCODED, UNCODED], 10):
        lab.result(case_id, day(7), 100, assay_id=assay_id)
    actual = ask(
        queries.repeat_testing,
        "case_id",
        "previous_case_id",
        "gap_minutes",
        "previous_normal",
    )
    assert actual == [(1, 0, 0, False), (2, 1, 4_320, True)]


def test_latest_value_takes_all_fields_from_latest_non_null_result(lab, ask):
    for case_id, (day_number, hgb, flag) in enumerate(
        [(2, 90, "L"), (2, 120, ""), (1, 170, "H"), (3, None, "L")]
    ):
        lab.result(case_id, day(day_number), hgb, flag)
    assert ask(
        queries.latest_value, "case_id", "value", "flag", "results", "first_at"
    ) == [(1, 120, None, 3, day(1))]


def test_trend_requires_three_distinct_dates(lab, ask):
    for case_id, day_number in enumerate([1, 2, 3.5]):
        lab.case(case_id, day(day_number), 100 + 4 * day_number)
    for case_id, day_number in enumerate([1, 1.5, 2], 10):
        lab.case(case_id, day(day_number), 100, lastname="Other")
    assert ask(queries.patient_trends, "results", "slope_per_day") == [
        (3, pytest.approx(4))
    ]


def test_episode_requires_at_least_two_consecutive_equal_flags(lab, ask):
    for case_id, flag in enumerate(["L", "L", "H", "", "L", "", "H", "H", "H"]):
        lab.result(case_id, day(case_id), 100, flag)
    lab.result(20, day(0.5), None)
    actual = ask(
        queries.abnormal_episodes,
        "first_case_id",
        "flag",
        "results",
        "last_at",
        "ended_at",
    )
    assert actual == [(0, "L", 2, day(1), day(2)), (6, "H", 3, day(8), None)]


def test_retest_is_strictly_later_and_within_720_hours(lab, ask):
    timestamps = [day(-40) - INSTANT, day(-10), day(20), day(20), day(21), day(22)]
    for case_id, (timestamp, flag) in enumerate(
        zip(timestamps, ["L", "L", "L", "H", "H", ""])
    ):
        lab.result(case_id, timestamp, 100, flag)
    assert ask(
        queries.abnormal_followup, "case_id", "retest_case_id", "gap_hours", "outcome"
    ) == [
        (0, None, None, "not_retested"),
        (1, 2, 720, "persisting"),
        (2, 4, 24, "reversed"),
        (3, 4, 24, "persisting"),
        (4, 5, 24, "normalised"),
    ]


def test_baseline_requires_three_strictly_earlier_results_within_2160_hours(lab, ask):
    results = [
        (day(-70), 100),
        (day(1), 110),
        (day(2), 120),
        (day(20), 120),
        (day(20), 121),
        (day(20) + INSTANT, 109),
    ]
    for case_id, (timestamp, hgb) in enumerate(results):
        lab.case(case_id, timestamp, hgb)
    actual = ask(
        queries.personal_baseline,
        "case_id",
        "baseline_results",
        "baseline_min",
        "is_outside",
    )
    assert actual == [(3, 3, 100, False), (4, 3, 100, True), (5, 4, 110, True)]


def test_comparable_deltas_skip_other_units_and_round_half_away_from_zero(lab, ask):
    for case_id, (day_number, hgb) in enumerate(
        [(1, 9), (1, 4), (3, "4.01"), (3, "3.99"), (4, 0), (5, 1), (2, 7)]
    ):
        lab.case(case_id, day(day_number), hgb)
    lab.measurement(10, 6, HGB_IN_DL, 7)
    actual = ask(queries.comparable_deltas, "case_id", "previous_case_id", "delta_pct")
    assert actual == [
        (2, 1, Decimal("0.3")),
        (3, 1, Decimal("-0.3")),
        (4, 3, -100),
        (5, 4, None),
    ]


@pytest.mark.parametrize(("deltas", "alerts"), [(19, []), (20, [(-20, 19)])])
def test_delta_alert_triggers_above_95th_percentile(lab, ask, deltas, alerts):
    for change in range(1, deltas + 1):
        lab.case(change, day(1), 100, lastname=f"Name{change}")
        lab.case(100 + change, day(2), 100 - change, lastname=f"Name{change}")
    assert ask(queries.delta_alerts, "delta_pct", "limit_pct") == alerts


def test_json_delta_check_compares_only_plain_numeric_strings(lab, ask):
    lab.case(0, day(1), 4)
    texts = ["5", "-0.5", "0.0000001", "1e3", "+1", ".5", "5.", "5\n", None]
    for case_id, text in enumerate(texts, 1):
        lab.case(case_id, day(2), 1)
        lab.measurement(100 + case_id, case_id, HGB, None, resultrefcharstatus=text)
    expected = [
        (1, True, 25),
        (2, True, Decimal("-112.5")),
        (3, True, None),
        *((i, False, None) for i in range(4, 10)),
    ]
    assert (
        ask(queries.json_delta_check, "case_id", "comparable", "delta_pct") == expected
    )


def test_blood_count_matrix_matches_exact_names_and_counts_all_panel_flags(lab, ask):
    lab.result(1, day(1), 100, "L")
    lab.measurement(10, 1, PADDED_PLT, 500, moreflag=True)
    lab.result(2, day(1), 100, assay_id=BIO)
    assert ask(
        queries.blood_count_matrix, "case_id", "hgb", "plt", "low_flags", "high_flags"
    ) == [(1, 100, None, 1, 1)]


def test_age_bands_change_on_birthday(lab, ask):
    for case_id, age in enumerate([18, 45, 65]):
        lab.result(case_id, day(1), 100, "L", birthdate=date(2026 - age, 3, 1))
        lab.result(10 + case_id, day(1), 100, birthdate=date(2026 - age, 3, 2))
    lab.result(20, day(1), 100, "H", birthdate=None)
    rates = ask(
        queries.abnormal_rates, "sex", "age_band", "results", "low_results", "patients"
    )
    assert [row[1:] for row in rates if row[0] == "all"] == [
        ("0-17", 1, 0, 1),
        ("18-44", 2, 1, 2),
        ("45-64", 2, 1, 2),
        ("65+", 1, 1, 1),
        ("all", 7, 3, 6),
        ("unknown", 1, 0, 0),
    ]


def test_correlation_requires_thirty_orders_and_is_null_for_constant_values(lab, ask):
    for case_id in range(30):
        lab.case(case_id, day(1), case_id)
        for parameter, value in (
            (WBC, -(case_id**3)),
            (PLT, 5),
            (RBC, case_id or None),
        ):
            lab.measurement(100 * parameter + case_id, case_id, parameter, value)
    expected = [
        ("HGB", "PLT", 30, None),
        ("HGB", "WBC", 30, pytest.approx(-1)),
        ("PLT", "WBC", 30, None),
    ]
    assert ask(queries.parameter_correlations, "*") == expected


@pytest.mark.parametrize(("orders", "frequent"), [(6, True), (500, True), (501, False)])
def test_frequent_itemset_requires_five_orders_and_one_percent_support(
    lab, ask, orders, frequent
):
    for case_id in range(orders):
        lab.result(case_id, day(1), 100, "L" if case_id < 6 else "")
    for case_id in range(5):
        lab.measurement(1_000 + case_id, case_id, MCV, 1, lessflag=True)
        lab.measurement(2_000 + case_id, case_id, WBC, 1, moreflag=case_id < 4)
    expected = [("HGB:L", 6), ("HGB:L|MCV:L", 5), ("MCV:L", 5)]
    assert (
        ask(queries.frequent_flag_sets, "findings", "order_count")
        == expected[: 3 if frequent else 1]
    )
