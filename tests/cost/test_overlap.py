"""Shuffle cost of an incremental run whose load window overlaps a large earlier load."""

from assaymart.mart.cases import find_changed_lines
from assaymart.mart.history import get_recomputation_scope
from assaymart.mart.store import SMALL_TABLE_SETTING, Mart
from assaymart.mart.tables import CASES, HISTORIES, MEASUREMENTS, PATIENTS
from assaymart.operators.incremental import LoadWindow
from tests.support.labs import day
from tests.support.marts import MINUTELY_TIMESTAMP_SQL, commit_rows
from tests.support.tables import measured, rows_of, make_session

WINDOW = LoadWindow.after(day(1), day(1.5))


def test_join_to_new_patient_does_not_shuffle_measurements(shuffling, tmp_path):
    mart = Mart(shuffling, str(tmp_path))
    commit_rows(
        mart,
        MEASUREMENTS,
        range(3_000),
        1,
        measurecontext_id="id",
        orderline_id="id",
        patient_pseudo_id="id",
    )
    mart.log.advance_watermark(CASES.target, day(1), [])
    commit_rows(
        mart, PATIENTS, range(7, 8), 1.5, natural_key_hash="id", patient_pseudo_id="id"
    )
    with measured(shuffling) as cost:
        assert rows_of(find_changed_lines(mart, WINDOW)) == [(7,)]
    assert cost.shuffled < 100


def test_recomputation_scope_does_not_shuffle_cases_of_unaffected_patients(
    spark, tmp_path
):
    mart = Mart(make_session(spark, {SMALL_TABLE_SETTING: "0"}), str(tmp_path))
    columns = {
        "case_id": "id",
        "patient_pseudo_id": "id % 3000",
        "collected_at": MINUTELY_TIMESTAMP_SQL,
    }
    commit_rows(mart, CASES, range(3_000), 1, **columns)
    mart.log.advance_watermark(HISTORIES.target, day(1), [])
    commit_rows(mart, CASES, range(3_007, 3_008), 1.5, **columns)
    with measured(spark) as cost:
        assert rows_of(get_recomputation_scope(mart, WINDOW)) == [
            (7, True),
            (3_007, True),
        ]
    assert cost.shuffled < 100
