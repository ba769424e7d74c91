"""Tests for merging patients in a populated mart. All data is synthetic."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, left, lit

from assaymart.cli import main
from assaymart.mart import patients
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES, MEASUREMENTS, ORDER_MAP, PATIENTS
from assaymart.plans.consolidation import consolidate
from assaymart.plans.maintenance import rebuild
from assaymart.plans.refresh import refresh
from assaymart.sources.schemas import ORDERS
from tests.support.labs import day
from tests.support.tables import collect_as_dict, rows_of, table

DIMENSION_TABLES = [PATIENTS, ORDER_MAP]


def hash_of(name: str | None) -> str | None:
    return name and sha256(f"{name}|petrov|ilyich|1990-06-15".encode()).hexdigest()


def merge(mart: Mart, run_day: float, *pairs: tuple[str, str | None]) -> list:
    rows = [tuple(map(hash_of, pair)) for pair in pairs]
    return consolidate(
        mart,
        table(mart.spark, "natural_key_hash string, master_hash string", rows),
        day(run_day),
    )


def get_order_ids_by_patient(mart: Mart) -> dict:
    return collect_as_dict(
        patients.patients_with_order_ids(mart), "natural_key_hash", "order_ids"
    )


@pytest.fixture
def initials_as_pseudonyms(monkeypatch):
    monkeypatch.setattr(patients, "pseudonymize", lambda key, _salt: left(key, lit(1)))


def test_merge_reassigns_rows_by_order_id_when_pseudonyms_collide(
    large_spark, lab, tmp_path, initials_as_pseudonyms
):
    member_name, unrelated_name = sorted(["anna", "ada"], key=hash_of)
    lab.case(1, day(1), 100, firstname="hanna", sex=2)
    lab.case(2, day(2), 200, firstname=member_name, sex=0)
    lab.case(3, day(3), 300, firstname=unrelated_name, sex=1)
    lab.case(4, day(4), 400, firstname="hanna", sex=2)
    lab.case(5, day(5), 500, firstname=None)
    mart = Mart(large_spark, str(tmp_path))
    refresh(lab.source(large_spark), mart, day(9))
    assert collect_as_dict(mart.read(CASES), "case_id", "sex")[3] == "0"

    assignment = [
        (member_name, "hanna"),
        (member_name, "hanna"),
        ("hanna", "hanna"),
        ("never stored", "hanna"),
    ]
    merge(mart, 10, *assignment)
    expected_pseudonyms = {1: "h", 2: "h", 3: "a", 4: "h"}
    assert get_order_ids_by_patient(mart) == {
        hash_of("hanna"): [1, 2, 4],
        hash_of(unrelated_name): [3],
    }
    assert (
        collect_as_dict(mart.read(ORDER_MAP), "order_id", "patient_pseudo_id")
        == expected_pseudonyms
    )
    for fact_table in (MEASUREMENTS, CASES):
        assert collect_as_dict(
            mart.read(fact_table), "order_id", "patient_pseudo_id"
        ) == expected_pseudonyms | {5: None}
    assert collect_as_dict(mart.read(CASES), "case_id", "sex") == {
        1: "2",
        2: "2",
        3: "1",
        4: "2",
        5: None,
    }
    deltas = collect_as_dict(
        mart.read(HISTORIES), "case_id", "delta_check.HGB_delta_pct"
    )
    assert deltas == {1: None, 2: 100, 3: None, 4: 100, 5: None}
    assert merge(mart, 11, *assignment) == []


def test_merge_counts_shared_order_once_for_review_flag(spark, lab, mart):
    for order_id in range(16):
        lab.order(order_id, day(1), firstname="anna" if order_id < 3 else "hanna")
    refresh(lab.source(spark), mart, day(1), DIMENSION_TABLES)
    lab.edit(ORDERS, 0, firstname="hanna")
    refresh(lab.source(spark), mart, day(1.5), DIMENSION_TABLES)
    merge(mart, 2, ("anna", "hanna"))
    assert rows_of(
        mart.read(PATIENTS), "orders_matched_count", "needs_manual_review"
    ) == [(16, True)]


def test_refresh_resolves_merged_identity_to_latest_master(
    spark, lab, mart, initials_as_pseudonyms
):
    for order_id, name in enumerate(["anna", "hanna", "johanna"]):
        lab.order(order_id, day(1), firstname=name)
    refresh(lab.source(spark), mart, day(1), DIMENSION_TABLES)
    merge(mart, 1.1, ("anna", "hanna"))
    merge(mart, 1.2, ("hanna", "johanna"))
    assert merge(mart, 1.3, ("johanna", "anna")) == []
    lab.order(3, day(1.4), firstname="anna")
    refresh(lab.source(spark), mart, day(1.5), DIMENSION_TABLES)
    assert get_order_ids_by_patient(mart) == {hash_of("johanna"): [0, 1, 2, 3]}
    assert rows_of(mart.read(ORDER_MAP), "patient_pseudo_id") == [("j",)] * 4


def test_rebuild_preserves_merges_whose_master_still_has_orders(spark, lab, mart):
    for order_id, name in enumerate(["hanna", "anna", "ana", "ivan", "iwan"]):
        lab.case(order_id, day(1 + order_id), 100 * (order_id + 1), firstname=name)
    refresh(lab.source(spark), mart, day(6))
    merge(mart, 7, ("anna", "hanna"), ("ana", "hanna"), ("iwan", "ivan"))
    for order_id in (2, 3):
        lab.edit(ORDERS, order_id, deleted=True)

    drift_df = rebuild(lab.source(spark), mart, day(8)).filter(
        col("mart_table") == CASES.name
    )
    assert collect_as_dict(drift_df, "row_key", "drift") == {
        "2": "extra",
        "3": "extra",
        "4": "different",
    }
    assert collect_as_dict(
        mart.read(HISTORIES), "case_id", "delta_check.HGB_delta_pct"
    ) == {0: None, 1: 100, 4: None}
    lab.order(5, day(9), firstname="ana")
    refresh(lab.source(spark), mart, day(9), DIMENSION_TABLES)
    assert get_order_ids_by_patient(mart) == {
        hash_of("hanna"): [0, 1, 5],
        hash_of("iwan"): [4],
    }


def test_merge_rejects_assignment_without_exactly_one_surviving_master_per_member(
    spark, lab, mart
):
    for order_id, name in enumerate("abc"):
        lab.order(order_id, day(1), firstname=name)
    refresh(lab.source(spark), mart, day(1), DIMENSION_TABLES)
    loads_before = mart.log.loads
    for expected_error, pairs in (
        ("several_masters", [("a", "b"), ("a", "c")]),
        ("unknown_master", [("a", "z")]),
        ("unknown_master", [("a", None)]),
        ("master_is_a_member", [("a", "b"), ("b", "a")]),
    ):
        with pytest.raises(ValueError, match=expected_error):
            merge(mart, 2, *pairs)
    assert mart.log.loads == loads_before


def test_cli_applies_proposed_masters(spark, lab, mart, tmp_path):
    for order_id, name in enumerate(["anna", "hanna", "hanna"]):
        lab.order(order_id, day(1), firstname=name)
    lab.order(3, day(1), firstname="anna", birthdate=date(1950, 1, 1))
    refresh(lab.source(spark), mart, day(1), DIMENSION_TABLES)
    main(
        [
            "masters",
            "--source",
            lab.write(tmp_path / "lab"),
            "--output",
            str(tmp_path / "masters"),
        ]
    )
    main(
        [
            "consolidate",
            "--mart",
            mart.location,
            "--assignment",
            str(tmp_path / "masters"),
        ]
    )
    assert sorted(get_order_ids_by_patient(Mart(spark, mart.location)).values()) == [
        [0, 1, 2],
        [3],
    ]
