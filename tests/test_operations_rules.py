"""Boundary and tie-breaking tests for lab operations reports, using synthetic data and hand-computed results."""

from datetime import date, timedelta

import pytest

from assaymart.operations import queries
from tests.support.labs import BIO, CBC, CONTROL, HGB, INSTANT, PLT, RBC, WBC, day


def test_turnaround_percentiles_use_nearest_rank(lab, ask):
    lab.order(1, day(0), registrationtimestamp=day(2))
    for assay_id, n_lines in ((CBC, 10), (BIO, 11)):
        for minutes in range(1, n_lines + 1):
            lab.line(
                100 * assay_id + minutes,
                1,
                day(2) + timedelta(minutes=minutes, seconds=59),
                assay_id=assay_id,
            )
    lab.line(1, 1, day(2) - INSTANT, assay_id=None)
    result = ask(queries.turnaround_times, "* EXCEPT (ready_month, assay_name)")
    assert result == [
        (CBC, 10, 0, 5, 9, 10),
        (BIO, 11, 0, 6, 10, 11),
        (None, 1, 1, None, None, None),
    ]


def test_line_is_open_until_ready_and_overdue_after_24_hours(lab, ask):
    for line_id, (created_at, ready_at) in enumerate(
        [(day(1), day(3)), (day(1) - INSTANT, day(3) + INSTANT)]
    ):
        lab.order(line_id, created_at)
        lab.line(line_id, line_id, ready_at)
    result = ask(
        queries.open_line_backlog, "day(backlog_date)", "open_lines", "overdue_lines"
    )
    assert result == [(1, 2, 0), (2, 2, 1), (3, 1, 1)]


def test_control_rules_use_strict_inequalities(lab, ask):
    lab.line(1, None, day(1), assay_id=CONTROL, deleted=True)
    # Every series has mean 0. The standard deviation is exactly 1 for WBC and slightly lower for RBC.
    series = {
        WBC: [3, -3, *[0] * 17],
        RBC: [3, -3, *[0] * 18],
        HGB: [5, 5, -5, 0, -5, *[0] * 15],
        PLT: [*[1] * 10, *[-1] * 9, 0, -1],
    }
    for parameter, values in series.items():
        for i, value in enumerate(values):
            lab.measurement(100 * parameter + i, 1, parameter, value)
    assert ask(
        queries.control_violations,
        "measurecontext_id",
        "beyond_3s",
        "two_beyond_2s",
        "ten_one_side",
    ) == [
        (100 * RBC, True, False, False),
        (100 * RBC + 1, True, False, False),
        (100 * HGB + 1, False, True, False),
        (100 * PLT + 9, False, False, True),
    ]


def test_workload_separates_analysers_with_same_name_and_excludes_controls(lab, ask):
    lab.result(1, day(1), None)
    lab.result(2, day(1), 100, assay_id=CONTROL)
    lab.measurement(10, 1, WBC, 5, lessflag=True)
    lab.measurement(11, 1, WBC, 5, method_id=2)
    lab.measurement(12, 1, WBC, 5, method_id=4, wasenteredmanually=True)
    assert ask(queries.analyser_workload, "* EXCEPT (collection_month)") == [
        (1, "Counter", 2, 1, 0, 1, 1, 0.5),
        (2, "Counter", 1, 1, 0, 0, 0, 0.25),
        (None, None, 1, 1, 1, 0, 0, 0.25),
    ]


def test_agreement_pairs_latest_non_null_value_per_analyser(lab, ask):
    for case_id, difference in enumerate([-9, 1, 2, 4]):
        lab.case(case_id, day(1), 100)
        lab.measurement(10 + case_id, case_id, HGB, 999, method_id=2)
        lab.measurement(20 + case_id, case_id, HGB, 100 + difference, method_id=2)
        lab.measurement(30 + case_id, case_id, HGB, None, method_id=2)
    assert ask(queries.analyser_agreement, "*") == [
        ("HGB", "g/L", 1, 2, 4, -0.5, 1.5, 9)
    ]


def test_drift_smooths_daily_medians_across_date_gaps(lab, ask):
    for case_id, (day_number, hgb) in enumerate(
        [(1, 90), (1.5, 110), (2, 150), (30, 60)]
    ):
        lab.case(case_id, day(day_number), hgb)
    assert ask(
        queries.analyser_drift, "collection_date", "daily_median", "smoothed"
    ) == [
        (date(2026, 3, 1), 100, 100),
        (date(2026, 3, 2), 150, pytest.approx(110)),
        (date(2026, 3, 30), 60, pytest.approx(100)),
    ]
