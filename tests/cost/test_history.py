"""Shuffle cost of incrementally updating stored histories. Panels are synthetic."""

from assaymart.functions.documents import PANEL_TYPE
from assaymart.mart.history import load_history
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES
from assaymart.operators.incremental import LoadWindow
from tests.support.labs import day
from tests.support.tables import measured, rows_of

# Each panel is larger than a shuffle compression block, so its copies in a history are not compressed away.
CASE_COUNT, PANEL_BYTES = 40, 64_000


def store_cases(mart: Mart, run_day: int, corrected_id: int = -1) -> None:
    unit_sql = f"array_join(transform(sequence(1, {PANEL_BYTES // 32}), i -> md5(concat(id, '-', i))), '')"
    record_sql = (
        f"struct(IF(id = {corrected_id}, 2, 1), {unit_sql}, '', '', array(0, 3), '')"
    )
    column_exprs = {
        "case_id": "id",
        "patient_pseudo_id": "'a'",
        "collected_at": "TIMESTAMP_NTZ '2026-01-01' + INTERVAL 1 MINUTE * id",
        "indices_json": f"CAST(map('HGB', {record_sql}) AS {PANEL_TYPE})",
    }
    columns = [
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in CASES.columns.items()
    ]
    cases = mart.spark.range(CASE_COUNT).selectExpr(*columns)
    mart.log.advance_watermark(
        CASES.target, day(run_day), [mart.merge(CASES, cases, day(run_day))]
    )


def correct_one_case(mart: Mart, case_id: int) -> None:
    store_cases(mart, 1)
    mart.log.advance_watermark(
        HISTORIES.target, day(1), load_history(mart, LoadWindow(day(0), day(1)))
    )
    store_cases(mart, 5, case_id)


def test_incremental_load_shuffles_panels_but_not_histories(spark, mart):
    correct_one_case(mart, 1)
    with measured(spark) as cost:
        (load,) = load_history(mart, LoadWindow(day(4), day(5)))
    assert (
        rows_of(mart.keys_of(HISTORIES, load)) == list(zip(range(1, 7)))
        and load.updated == 6
    )
    assert cost.shuffled_bytes < 4 * CASE_COUNT * PANEL_BYTES
