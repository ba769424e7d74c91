"""Mart refresh tests on a small lab dataset with hand-computed results. All patients and measurements are synthetic."""

import json
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from assaymart.functions.identity import pseudonymize
from assaymart.mart import patients
from assaymart.mart.cases import find_changed_lines
from assaymart.mart.history import get_recomputation_scope
from assaymart.mart.log import MartBusyError
from assaymart.mart.patients import patients_with_order_ids
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    CASES,
    HISTORIES,
    MART_TABLES,
    MEASUREMENTS,
    ORDER_MAP,
    PATIENTS,
)
from assaymart.operators.incremental import LoadWindow
from assaymart.plans import publishing
from assaymart.plans.maintenance import rebuild
from assaymart.plans.refresh import StepFailedError, backfill, refresh
from assaymart.sources import schemas
from assaymart.sources.lab import MissingSaltError
from tests.support.labs import HGB, PLT, UNNAMED, WBC, LabBuilder, day
from tests.support.tables import collect_as_dict, rows_of

IVAN_PSEUDO_ID = "p_30544168bf0e"
HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Return mart snapshots after an initial load, an incremental load with corrections, and a no-op refresh."""
    lab = LabBuilder()
    location = str(tmp_path_factory.mktemp("story"))
    for row_id in range(1, 8):
        lab.case(row_id, day(row_id), 100 + row_id)
    lab.case(8, day(7), 120)
    lab.case(9, day(9.5), 132)
    lab.measurement(90, 9, WBC, 5)
    lab.measurement(91, 9, WBC, 6, normalmaxvalue=Decimal(40), measuringunit_id=66)
    lab.measurement(92, 9, UNNAMED, 1)
    lab.measurement(93, 9, PLT, 1, deleted=None)
    for row_id in range(10, 16):
        lab.order(row_id, day(1))
    lab.case(20, day(9.5), 1, firstname=None)
    lab.case(21, day(9.5), 1, deleted=None)
    lab.case(22, day(9.5), 1, firstname="Anna", lastname="Mistyped", sex=None)
    lab.case(23, datetime(2025, 12, 31, 1, 2, 3, 456789), 1, firstname="Oleg")
    lab.case(24, day(2), 2, firstname="Oleg")

    def run_refresh(run_time: datetime) -> SimpleNamespace:
        loads = refresh(lab.source(spark), Mart(spark, location), run_time)
        return SimpleNamespace(
            mart=Mart(spark, location),
            counts=[(load.inserted, load.updated) for load in loads],
        )

    first_run = run_refresh(day(10))
    lab.edit(schemas.MEASUREMENTS, 9, numericvalue=Decimal(60), measureparameter_id=WBC)
    lab.edit(schemas.MEASUREMENTS, 91, numericvalue=None)
    lab.edit(schemas.MEASUREMENTS, 93, deleted=True)
    lab.edit(schemas.MEASUREMENTS, 24, numericvalue=Decimal(3))
    lab.edit(schemas.ORDERS, 22, lastname="Corrected")
    lab.order(30, day(10) - 23 * HOUR, sex=2)
    lab.order(31, day(10) - 24 * HOUR)
    lab.order(32, day(10.5), sex=2, registrationtimestamp=day(2.5))
    lab.line(32, 32, day(11))
    lab.measurement(32, 32, HGB, 206)
    second_run = run_refresh(day(12))
    return SimpleNamespace(
        lab=lab, first=first_run, second=second_run, third=run_refresh(day(12) + HOUR)
    )


def get_case_panel(mart: Mart, case_id: int) -> dict:
    return collect_as_dict(mart.read(CASES), "case_id", "indices_json")[case_id]


def get_historical_hgb_values(mart: Mart) -> dict:
    return collect_as_dict(
        mart.read(HISTORIES),
        "case_id",
        "transform(historical_results, item -> item.indices.HGB.value)",
    )


def ivan(mart: Mart):
    return (
        patients_with_order_ids(mart)
        .filter(col("patient_pseudo_id") == IVAN_PSEUDO_ID)
        .first()
    )


def test_panel_keeps_latest_rerun_and_excludes_unnamed_parameters(story):
    panel = get_case_panel(story.first.mart, 9)
    assert sorted(panel) == ["HGB", "PLT", "WBC"]
    assert tuple(panel["WBC"]) == (6, None, "Flow", "Counter", [None, 40], None)
    assert panel["HGB"].unit == "g/L"


def test_history_holds_five_strictly_earlier_cases_newest_first(story):
    histories = get_historical_hgb_values(story.first.mart)
    assert histories[1] is None
    assert histories[7] == histories[8] == [106, 105, 104, 103, 102]
    assert histories[9] == [120, 107, 106, 105, 104]
    assert collect_as_dict(story.first.mart.read(HISTORIES), "case_id", "delta_check")[
        9
    ] == {"HGB_delta_pct": 10}


def test_cases_include_unidentified_orders_and_exclude_orders_with_null_deleted_flag(
    story,
):
    cases_df = story.first.mart.read(CASES).filter("case_id IN (9, 20, 21)")
    assert rows_of(cases_df, "case_id", "patient_pseudo_id", "age_years", "sex") == [
        (9, IVAN_PSEUDO_ID, 35, "1"),
        (20, *[None] * 3),
    ]
    assert get_historical_hgb_values(story.first.mart)[20] is None


def test_refresh_adds_orders_within_overlap_and_preserves_patient_sex(story):
    before = ivan(story.first.mart)
    after = ivan(story.second.mart)
    assert (before.order_ids, before.needs_manual_review) == (list(range(1, 16)), False)
    assert (after.order_ids, after.needs_manual_review) == (
        [*range(1, 16), 30, 32],
        True,
    )
    assert (after.orders_matched_count, after.sex_normalized, after.birthdate) == (
        17,
        "1",
        date(1990, 6, 15),
    )


def test_name_change_remaps_order_but_keeps_it_listed_under_old_patient(story):
    mart = story.second.mart
    patient_ids = collect_as_dict(
        patients_with_order_ids(mart).filter("order_ids = array(22)"),
        "updated_at",
        "patient_pseudo_id",
    )
    assert sorted(patient_ids) == [day(10), day(12)]
    assert (
        collect_as_dict(mart.read(ORDER_MAP), "order_id", "patient_pseudo_id")[22]
        == patient_ids[day(12)]
    )
    assert (
        collect_as_dict(mart.read(CASES), "case_id", "patient_pseudo_id")[22]
        == patient_ids[day(12)]
    )


def test_refresh_applies_corrections_but_retains_immutable_columns_and_deleted_rows(
    story,
):
    values = {
        name: result.value
        for name, result in get_case_panel(story.second.mart, 9).items()
    }
    assert values == {"HGB": 60, "WBC": None, "PLT": 1}
    assert get_case_panel(story.second.mart, 24)["HGB"].value == 2
    changed_df = story.second.mart.read(MEASUREMENTS).filter(
        "updated_at > '2026-03-11'"
    )
    assert rows_of(changed_df, "measurecontext_id") == [(9,), (22,), (32,), (91,)]


def test_backdated_case_updates_only_affected_histories(story):
    assert get_historical_hgb_values(story.second.mart)[3] == [206, 102, 101]
    updated_df = story.second.mart.read(HISTORIES).filter("updated_at > '2026-03-11'")
    assert [case_id for (case_id,) in rows_of(updated_df, "case_id")] == [
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        32,
    ]


def test_noop_refresh_writes_no_rows_and_advances_watermarks(story):
    assert story.third.counts == [(0, 0)] * 5
    assert story.third.mart.log.loads == story.second.mart.log.loads
    assert {
        story.third.mart.log.marks[table.target].last_watermark for table in MART_TABLES
    } == {day(12) + HOUR}


def test_documents_round_trip_through_json_export(story, tmp_path):
    cases_df = publishing.cases_with_history(story.third.mart)
    publishing.export_documents(cases_df, str(tmp_path / "out"))
    documents_df = publishing.read_documents(
        cases_df.sparkSession, str(tmp_path / "out")
    )
    assert sorted(documents_df.collect()) == sorted(
        cases_df.select(documents_df.columns).collect()
    )
    lines = [
        line
        for file in tmp_path.glob("out/*.json")
        for line in file.read_text().splitlines()
    ]
    exported_case = next(
        document for document in map(json.loads, lines) if document["case_id"] == 24
    )
    assert (
        exported_case["historical_results"][0]["collected_at"]
        == "2025-12-31T01:02:03.456789"
    )
    assert exported_case["indices_json"]["HGB"]["flag"] is None


def test_read_documents_raises_on_malformed_json(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "part.json").write_text('{"case_id": 1, "indices_json": {')
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        publishing.read_documents(spark, str(tmp_path)).collect()


def copy_mart(mart: Mart, tmp_path: Path) -> Mart:
    return Mart(mart.spark, str(shutil.copytree(mart.location, tmp_path / "copy")))


def test_republishing_one_year_does_not_rewrite_other_years(story, tmp_path):
    mart = copy_mart(story.third.mart, tmp_path)
    cases_2025, cases_2026 = (
        publishing.yearly_table(CASES, year) for year in (2025, 2026)
    )
    publishing.publish_years(mart, day(13))
    files_before = {
        table: mart.read(table).inputFiles() for table in (cases_2025, cases_2026)
    }
    publishing.publish_years(mart, day(14), [2026])
    assert mart.read(cases_2025).inputFiles() == files_before[cases_2025]
    assert not set(mart.read(cases_2026).inputFiles()) & set(files_before[cases_2026])
    assert rows_of(mart.read(cases_2025), "case_id", publishing.YEAR) == [(23, 2025)]
    assert rows_of(publishing.read_published(mart, HISTORIES), "case_id") == rows_of(
        mart.read(CASES), "case_id"
    )


def test_rebuild_repairs_drift_and_is_visible_to_readers_after_reload(story, tmp_path):
    mart = copy_mart(story.third.mart, tmp_path)
    reader = Mart(mart.spark, mart.location)
    report_df = rebuild(story.lab.source(mart.spark), mart, day(13))
    drift = collect_as_dict(
        report_df.filter(col("mart_table") == MEASUREMENTS.name), "row_key", "drift"
    )
    assert drift == {"9": "different", "24": "different", "93": "extra"}
    assert rows_of(
        report_df.filter(col("mart_table") == ORDER_MAP.name), "row_key", "drift"
    ) == [("31", "missing")]
    assert get_case_panel(reader, 24)["HGB"].value == 2
    reader.log.reload()
    assert get_case_panel(reader, 24)["HGB"].value == 3


def test_unchanged_rows_in_overlap_are_not_reprocessed(story):
    window = LoadWindow(day(0), day(13))
    assert find_changed_lines(story.third.mart, window).isEmpty()
    assert get_recomputation_scope(story.third.mart, window).isEmpty()


def test_pseudonym_collision_updates_cases_within_overlap(
    spark, lab, mart, monkeypatch
):
    monkeypatch.setattr(patients, "pseudonymize", partial(pseudonymize, digits=0))
    lab.case(1, day(1), 100, sex=1)
    refresh(lab.source(spark), mart, day(2), MART_TABLES[:4])
    lab.order(2, day(2), firstname="Olga", sex=2)
    refresh(lab.source(spark), mart, day(2) + HOUR, MART_TABLES[:4])
    assert mart.read(PATIENTS).orderBy("natural_key_hash").first().sex_normalized == "2"
    assert rows_of(mart.read(CASES), "sex", "updated_at") == [("2", day(2) + HOUR)]


def test_reassigned_case_is_removed_from_successor_history_within_overlap(
    spark, lab, mart
):
    lab.case(1, day(1.25), 100)
    lab.case(2, day(1.5), 110)
    refresh(lab.source(spark), mart, day(2))
    lab.edit(schemas.ORDERS, 1, firstname="Oleg")
    refresh(lab.source(spark), mart, day(2) + HOUR)
    assert get_historical_hgb_values(mart) == {1: None, 2: None}


def test_contested_order_reverts_to_original_patient_when_that_patient_is_updated(
    large_spark, lab, tmp_path
):
    mart = Mart(large_spark, str(tmp_path))

    def refresh_and_get_patient_id(run_day: float) -> str:
        refresh(lab.source(large_spark), mart, day(run_day), [PATIENTS, ORDER_MAP])
        return collect_as_dict(mart.read(ORDER_MAP), "order_id", "patient_pseudo_id")[1]

    lab.order(1, day(1.5))
    assert refresh_and_get_patient_id(2) == IVAN_PSEUDO_ID
    lab.edit(schemas.ORDERS, 1, firstname="Oleg")
    assert refresh_and_get_patient_id(3) != IVAN_PSEUDO_ID
    assert refresh_and_get_patient_id(9) != IVAN_PSEUDO_ID
    lab.order(2, day(20))
    assert refresh_and_get_patient_id(21) == IVAN_PSEUDO_ID


def test_failed_step_is_retried_twice_and_commits_nothing(
    spark, lab, mart, monkeypatch
):
    lab.case(1, day(1), 100)
    original_commit = mart.log.advance_watermark
    attempts = []

    def failing_commit(target, *args):
        attempts.append(target)
        if target == ORDER_MAP.target:
            raise OSError("the storage is gone")
        original_commit(target, *args)

    monkeypatch.setattr(mart.log, "advance_watermark", failing_commit)
    with pytest.raises(StepFailedError):
        refresh(lab.source(spark), mart, day(2))
    assert attempts == [PATIENTS.target] + [ORDER_MAP.target] * 3

    reopened_mart = Mart(spark, mart.location)
    assert (
        reopened_mart.read(PATIENTS).count() == 1
        and reopened_mart.read(ORDER_MAP).isEmpty()
    )
    assert reopened_mart.log.marks[ORDER_MAP.target].last_watermark == datetime(
        2000, 1, 1
    )
    refresh(lab.source(spark), reopened_mart, day(30), [PATIENTS, ORDER_MAP])
    assert rows_of(reopened_mart.read(ORDER_MAP), "order_id", "patient_pseudo_id") == [
        (1, IVAN_PSEUDO_ID)
    ]


def test_refresh_fails_fast_when_salt_is_missing(spark, lab, mart):
    lab.tables[schemas.SALTS].clear()
    with pytest.raises(MissingSaltError):
        refresh(lab.source(spark), mart, day(1))
    assert not mart.log.marks
    with pytest.raises(Py4JJavaError, match="no salt"):
        spark.range(1).select(lab.source(spark).salt()).collect()


def test_rejects_concurrent_refresh_run_before_watermark_and_backfill_of_existing_mart(
    spark, lab, mart, story
):
    with mart.log.exclusive(), pytest.raises(MartBusyError):
        refresh(lab.source(spark), Mart(spark, mart.location), day(1))
    with pytest.raises(ValueError, match="beyond"):
        refresh(lab.source(spark), Mart(spark, story.third.mart.location), day(11))
    with pytest.raises(ValueError, match="holds a mart"):
        backfill(lab.source(spark), story.third.mart, day(1), day(20))
