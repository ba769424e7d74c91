"""Tests for salt rotation on a populated mart. All patient data and both salts are synthetic."""

from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from assaymart.functions.identity import pseudonymize
from assaymart.mart import patients
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES, MEASUREMENTS, ORDER_MAP
from assaymart.plans.refresh import refresh
from assaymart.plans.rotation import repseudonymize
from tests.support.labs import SALT, LabBuilder, day
from tests.support.tables import collect_as_dict, rows_of

NEW_SALT = "another-salt"
NAMES = {1: "anna", 2: "boris", 3: "anna", 4: None}


@pytest.fixture(scope="module")
def source(spark):
    lab = LabBuilder()
    for case_id, name in NAMES.items():
        lab.case(case_id, day(case_id), case_id, firstname=name)
    return lab.source(spark)


@pytest.fixture(scope="module")
def old(spark, source, tmp_path_factory):
    """Build a mart with zero-digit pseudonyms, so that all patients collide on the same pseudonym."""
    mart = Mart(spark, str(tmp_path_factory.mktemp("old")))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(patients, "pseudonymize", partial(pseudonymize, digits=0))
        refresh(source, mart, day(9))
    return mart


@pytest.fixture(scope="module")
def new(spark, source, old, tmp_path_factory):
    mart = Mart(spark, str(tmp_path_factory.mktemp("new")))
    repseudonymize(old, mart, source.orders, lit(NEW_SALT))
    return mart


@pytest.mark.parametrize(
    "table", [ORDER_MAP, MEASUREMENTS, CASES], ids=lambda table: table.name
)
def test_rotation_resolves_pseudonym_collisions(new, table):
    def compute_pseudonym(name: str) -> str:
        return (
            "p_"
            + sha256(f"{name}|petrov|ilyich|1990-06-15{NEW_SALT}".encode()).hexdigest()[
                :12
            ]
        )

    expected = {
        order_id: name and compute_pseudonym(name)
        for order_id, name in NAMES.items()
        if name or table != ORDER_MAP
    }
    assert collect_as_dict(new.read(table), "order_id", "patient_pseudo_id") == expected


def test_rotation_separates_histories_of_colliding_patients(old, new):
    assert (
        collect_as_dict(old.read(HISTORIES), "case_id", "size(historical_results)")[3]
        == 2
    )
    assert (
        collect_as_dict(new.read(HISTORIES), "case_id", "size(historical_results)")[3]
        == 1
    )


def test_rotation_preserves_other_columns_and_load_status(old, new):
    before, after = (
        rows_of(mart.read(MEASUREMENTS).drop("patient_pseudo_id"))
        for mart in (old, new)
    )
    assert before == after and rows_of(old.log.status()) == rows_of(new.log.status())


def test_rotated_files_contain_no_names_salts_or_old_pseudonyms(new):
    contents = "".join(
        str(pq.read_table(file).to_pylist())
        for file in Path(new.location).rglob("*.parquet")
    ).lower()
    assert contents and not any(
        secret in contents for secret in ("anna", "petrov", SALT, NEW_SALT, "'p_'")
    )


def test_rotation_fails_when_patient_identity_is_missing(source, old, mart):
    with pytest.raises(Exception, match="no order carries the identity"):
        repseudonymize(old, mart, source.orders.filter("id != 2"), lit(NEW_SALT))
    assert not mart.log.loads
