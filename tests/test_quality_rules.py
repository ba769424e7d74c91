"""Tests for data quality checks and the loads they monitor, using synthetic data and hand-computed results."""

from datetime import datetime
from decimal import Decimal

from assaymart.plans import queries as plans
from assaymart.quality import queries
from assaymart.sources import queries as sources
from assaymart.sources.schemas import AUDIT_SUFFIX, LINES, MEASUREMENTS, ORDERS
from tests.support.labs import (
    BIO,
    CBC,
    HGB,
    HGB_IN_DL,
    HOUR,
    INSTANT,
    PADDED_PLT,
    PLT,
    UNNAMED,
    WBC,
    day,
)

PREVIOUS_RUN = day(24.5)
LAST_RUN = day(32)
FIRST_BOUND = datetime(1999, 12, 31)


def test_replay_applies_missed_corrections_and_is_idempotent(lab, ask):
    lab.case(1, day(1), 100)
    lab.case(2, day(2), 110)
    lab.case(3, day(3), 90, lastname="Other")
    lab.case(4, day(26), 120)
    lab.edit(MEASUREMENTS, 1, numericvalue=Decimal(101), committed_at=day(25))
    result = {row[:2]: row[2:] for row in ask(plans.replay_refresh, "*")}
    expected = {
        "dim_patient": [(2, 0, 2), (0, 1, 2), (0, 0, 2)],
        "patient_order_map": [(3, 0, 3), (1, 0, 4), (0, 0, 4)],
        "fact_measurement_raw": [(3, 0, 3), (1, 1, 4), (0, 0, 4)],
        "fact_cbc_case": [(3, 0, 3), (1, 1, 4), (0, 0, 4)],
        "fact_patient_history": [(3, 0, 3), (1, 1, 4), (0, 0, 4)],
    }
    assert result == {
        (run, table): counts
        for table, runs in expected.items()
        for run, counts in enumerate(runs, 1)
    }


def test_snapshot_returns_latest_version_as_of_its_timestamp(lab, ask):
    lab.order(1, PREVIOUS_RUN)
    lab.order(2, PREVIOUS_RUN + INSTANT)
    lab.order(3, day(1))
    lab.edit(ORDERS, 3, deleted=True, committed_at=PREVIOUS_RUN)
    lab.edit(ORDERS, 3, deleted=None, committed_at=PREVIOUS_RUN + INSTANT)
    lab.tables[ORDERS + AUDIT_SUFFIX] *= 2
    assert ask(sources.source_snapshot, "id", "from_audit", "deleted") == [
        (1, False, False),
        (3, True, True),
    ]


def test_extract_includes_half_open_window_and_parent_orders(lab, ask):
    start = PREVIOUS_RUN - 24 * HOUR
    for order_id, created_at in enumerate(
        [start, start + INSTANT, LAST_RUN, LAST_RUN + INSTANT, start]
    ):
        lab.order(order_id, created_at)
    lab.line(10, 4, LAST_RUN, deleted=True)
    lab.line(11, 0, start, completiontimestamp=LAST_RUN)
    lab.line(12, 1, start, techvalidated_at=None, completiontimestamp=LAST_RUN)
    lab.measurement(20, 10, HGB, 1)
    lab.measurement(21, 11, HGB, 1)
    result = dict(ask(sources.extract_window, "id", "in_window"))
    assert result == {1: True, 2: True, 4: False, 10: True, 12: True, 20: True}


def test_moving_case_later_makes_histories_of_former_successors_stale(lab, ask):
    for case_id in (1, 2, 3):
        lab.case(case_id, day(case_id), 100 * case_id)
    lab.edit(ORDERS, 1, registrationtimestamp=day(5), committed_at=day(26))
    lab.edit(LINES, 1, techvalidated_at=day(26), committed_at=day(26))
    assert ask(queries.stale_histories, "case_id", "deltas_differ") == [
        (2, True),
        (3, False),
    ]


def test_only_loaded_measurements_are_reported_as_withdrawn(lab, ask):
    for case_id, timestamp in enumerate([day(1), day(1), day(1), day(26)]):
        lab.case(case_id, timestamp, 100)
    for table, row_id in ((MEASUREMENTS, 1), (ORDERS, 2), (MEASUREMENTS, 3)):
        lab.edit(table, row_id, deleted=True, committed_at=day(27))
    assert ask(queries.withdrawn_measurements, "measurecontext_id", "reason") == [
        (1, "deleted"),
        (2, "order_not_live"),
    ]


def rename_patient_within_overlap(lab) -> None:
    """Add order 1 and change its patient name between runs, so the order is reloaded but its line is not."""
    lab.order(1, day(19.5))
    lab.line(1, 1, day(10), committed_at=day(19.5))
    lab.measurement(1, 1, HGB, 100)
    lab.edit(ORDERS, 1, lastname="Renamed", committed_at=day(21))


def test_name_change_leaves_orphan_patient_and_stale_measurement(lab, ask):
    rename_patient_within_overlap(lab)
    lab.case(2, day(1), 100, firstname=None)
    lab.measurement(3, 2, WBC, 5)
    result = ask(queries.validate_mart, "check_name", "offenders")
    assert result == [
        ("orphan_patient", 1),
        ("stale_patient", 1),
        ("unmapped_order", 2),
    ]


def test_contested_order_is_misassigned_after_late_name_change(lab, ask):
    rename_patient_within_overlap(lab)
    lab.order(2, day(19.5))
    lab.edit(ORDERS, 2, lastname="Second", committed_at=day(21))
    lab.edit(ORDERS, 2, lastname="Third", committed_at=day(30))
    assert ask(queries.contested_orders, "order_id", "claimants", "misassigned") == [
        (1, 2, False),
        (2, 2, True),
    ]


def test_order_rejections_report_first_matching_reason(lab, ask):
    overrides_by_reason = {
        "deleted": dict(deleted=True),
        "deleted_unknown": dict(deleted=None),
        "no_firstname": dict(firstname=None),
        "no_lastname": dict(lastname=None),
        "no_birthdate": dict(birthdate=None),
        "no_creation_time": dict(creationtimestamp=None),
        "before_start": dict(creationtimestamp=FIRST_BOUND),
        "after_run": dict(creationtimestamp=LAST_RUN + INSTANT),
    }
    columns = {}
    for order_id, overrides in reversed(list(enumerate(overrides_by_reason.values()))):
        lab.order(order_id, day(1), **(columns := columns | overrides))
    lab.order(20, FIRST_BOUND + INSTANT, firstname="", lastname=" ")
    lab.order(21, LAST_RUN)
    for line_id, deleted in enumerate([False, False, True, None]):
        lab.line(line_id, 0, day(1), deleted=deleted)
    expected = [
        (order_id, reason, 0 if order_id else 2)
        for order_id, reason in enumerate(overrides_by_reason)
    ]
    assert ask(queries.order_rejections, "*") == expected


def test_measurement_rejections_report_first_matching_reason(lab, ask):
    lab.order(1, day(1))
    lab.order(2, day(1), deleted=None)
    overrides_by_reason = {
        None: dict(techvalidated_at=LAST_RUN, order_id=1),
        "outside_window": dict(techvalidated_at=FIRST_BOUND),
        "not_ready": dict(techvalidated_at=None),
        "no_assay": dict(assay_id=None),
        "order_not_live": dict(order_id=2),
        "no_order": dict(order_id=None),
        "line_not_live": dict(deleted=None),
    }
    columns = {}
    for line_id, overrides in enumerate(overrides_by_reason.values()):
        lab.line(line_id, at=day(1), **(columns := columns | overrides))
        lab.measurement(line_id, line_id, HGB, 1, deleted=None)
    lab.measurement(7, None, HGB, 1)
    lab.measurement(8, 99, HGB, 1, deleted=True)
    expected = list(enumerate([*overrides_by_reason, "no_line", "deleted"]))[1:]
    assert (
        ask(queries.measurement_rejections, "measurecontext_id", "reason") == expected
    )


def test_null_dangling_and_unused_references_are_counted_separately(lab, ask):
    lab.order(1, day(1), deleted=True)
    lab.order(2, day(1))
    for line_id, order_id in enumerate([1, None, 8, 8, 9]):
        lab.line(line_id, order_id, day(1))
    result = {row[:2]: row[2:] for row in ask(queries.dangling_references, "*")}
    assert result[LINES, "order_id"] == (5, 1, 3, 2, 1)
    assert (
        result[MEASUREMENTS, "measureorderline_id"] == (0, 0, 0, 0, 5)
        and len(result) == 8
    )


def test_late_arrivals_round_delay_up_to_hours_and_are_missed_after_24_hours(lab, ask):
    for order_id, delay in enumerate(
        [0 * HOUR, INSTANT, 24 * HOUR, 24 * HOUR + INSTANT]
    ):
        lab.order(order_id, day(1), committed_at=day(1) + delay)
    lab.line(10, 0, day(1), committed_at=day(1) + 2 * HOUR)
    lab.measurement(20, 10, HGB, 1)
    result = ask(queries.late_arrivals, "id", "overlap_hours", "missed")
    assert result == [
        (1, 1, False),
        (2, 24, False),
        (3, 25, True),
        (10, 2, False),
        (20, 2, False),
    ]


def test_measurement_versions_report_first_matching_change_kind(lab, ask):
    lab.measurement(1, 1, HGB, 1)
    for deleted, value in [(True, 2), (None, 3), (False, None), (False, None)]:
        lab.edit(
            MEASUREMENTS, 1, deleted=deleted, numericvalue=value and Decimal(value)
        )
    lab.tables[MEASUREMENTS + AUDIT_SUFFIX] *= 2
    assert ask(
        queries.measurement_versions,
        "version_no",
        "change_kind",
        "previous_value",
        "valid_to IS NULL",
    ) == [
        (1, "insert", None, False),
        (2, "delete", 1, False),
        (3, "restore", 2, False),
        (4, "value", 3, False),
        (5, "other", None, True),
    ]


def test_panel_keys_distinguish_spellings_and_units(lab, ask):
    lab.case(1, day(1), 130)
    lab.case(2, day(1), None)
    lab.case(3, day(1), 999)
    for measurement_id, parameter in enumerate([HGB_IN_DL, PLT, PADDED_PLT], 10):
        lab.measurement(measurement_id, 3, parameter, 13)
    assert ask(queries.panel_keys, "* EXCEPT (assay_standardcode, min_value)") == [
        ("HGB", "g/L", 2, 1, 130, 2),
        ("HGB", "g/dL", 1, 0, 13, 2),
        ("PLT", "g/L", 1, 0, 13, 1),
        ("PLT ", "g/L", 1, 0, 13, 1),
    ]


def test_parameter_is_expected_when_present_in_at_least_90_percent_of_panels(lab, ask):
    for case_id in range(20):
        lab.case(case_id, day(1), 100)
    for case_id in range(2, 20):
        lab.measurement(100 + case_id, case_id, WBC, None if case_id == 2 else 5)
    for case_id in range(3, 20):
        lab.measurement(200 + case_id, case_id, PLT, 5)
    lab.result(50, day(1), 100, assay_id=BIO)
    expected = [
        (0, "WBC", CBC, "absent"),
        (1, "WBC", CBC, "absent"),
        (2, "WBC", CBC, "null_value"),
    ]
    assert ask(queries.incomplete_panels, "*") == expected


def test_latest_rerun_is_kept_even_if_value_is_null(lab, ask):
    lab.case(1, day(1), 7)
    for measurement_id, (parameter, value) in enumerate(
        [(HGB, 5), (HGB_IN_DL, 7), (HGB, None), (WBC, 1)], 2
    ):
        lab.measurement(measurement_id, 1, parameter, value)
        lab.measurement(10 + measurement_id, 1, UNNAMED, 1)
    assert ask(queries.repeated_parameters, "*") == [(1, "HGB", 4, 4, None, 7, 2, 5, 7)]


def test_range_bounds_are_inclusive_and_inverted_range_takes_precedence(lab, ask):
    lab.case(0, day(1), 1)
    rows = [
        (4, 4, 6, ""),
        (6, 4, 6, "H"),
        (3, 4, None, ""),
        (7, None, 6, "L"),
        (5, 6, 4, ""),
        (9, None, None, "L"),
    ]
    for measurement_id, (value, low, high, flag) in enumerate(rows, 1):
        limits = dict(
            normalminvalue=low and Decimal(low), normalmaxvalue=high and Decimal(high)
        )
        lab.measurement(
            measurement_id,
            0,
            WBC,
            value,
            lessflag=flag == "L",
            moreflag=flag == "H",
            **limits,
        )
    assert ask(
        queries.flag_range_mismatch, "measurecontext_id", "expected_flag", "problem"
    ) == [
        (2, None, "spurious_flag"),
        (3, "L", "missing_flag"),
        (4, "H", "opposite_flag"),
        (5, "L", "inverted_range"),
    ]
