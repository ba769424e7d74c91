"""Shuffle cost of mart consistency checks."""

from assaymart.mart.store import Mart
from assaymart.mart.tables import MEASUREMENTS, ORDER_MAP
from assaymart.quality.mart_checks import find_inconsistencies
from tests.support.marts import commit_rows
from tests.support.tables import measured, rows_of


def test_order_lines_are_joined_to_order_map_once(shuffling, tmp_path):
    mart = Mart(shuffling, str(tmp_path))
    line_count = 3_000
    id_columns = dict.fromkeys(["measurecontext_id", "orderline_id", "order_id"], "id")
    commit_rows(
        mart,
        MEASUREMENTS,
        range(line_count),
        1,
        **id_columns,
        patient_pseudo_id="IF(id = 0, NULL, 'a')",
    )
    commit_rows(
        mart,
        ORDER_MAP,
        range(2, line_count),
        1,
        order_id="id",
        patient_pseudo_id="IF(id = 7, 'b', 'a')",
    )
    with measured(shuffling) as cost:
        issues = rows_of(find_inconsistencies(mart), "check_name", "row_key")
    assert issues == [
        ("stale_patient", "1"),
        ("stale_patient", "7"),
        ("unmapped_order", "0"),
        ("unmapped_order", "1"),
    ]
    assert cost.shuffled < 4.5 * line_count
