"""Tests for propagating source deletions to a populated mart. All data is synthetic."""

from types import SimpleNamespace

import pytest

from assaymart.cli import main
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES, MEASUREMENTS
from assaymart.plans import deletions
from assaymart.plans.refresh import refresh
from assaymart.sources import schemas
from tests.support.labs import HGB, UNNAMED, LabBuilder, day
from tests.support.tables import collect_as_dict


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Load one patient's cases 1 to 7 (values 100 to 700), then run one failing and one successful deletion job."""
    lab = LabBuilder()
    tmp_dir = tmp_path_factory.mktemp("deletions")
    for case_id in range(1, 8):
        lab.case(case_id, day(case_id), 100 * case_id)
    lab.measurement(0, 1, HGB, 50)
    lab.measurement(20, 2, UNNAMED, 1)
    lab.measurement(50, 5, HGB, 999)
    mart = Mart(spark, str(tmp_dir / "mart"))
    refresh(lab.source(spark), mart, day(9))

    for measurement_id in (0, 2, 50):
        lab.edit(schemas.MEASUREMENTS, measurement_id, deleted=True)
    lab.edit(schemas.LINES, 3, deleted=True)
    lab.edit(schemas.ORDERS, 3, deleted=True)
    lab.edit(schemas.ORDERS, 4, deleted=True)
    lab.edit(schemas.LINES, 6, deleted=None)
    lab.tables[schemas.ORDERS].pop()
    loads_before = mart.log.loads
    watermarks_before = mart.log.marks
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deletions, "renew_timelines", lambda *_: 1 / 0)
        deletions.remove_deleted(lab.source(spark), mart, day(10))
    failed_run_committed = Mart(spark, mart.location).log.loads != loads_before
    source_dir = lab.write(tmp_dir / "lab")
    main(
        [
            "apply-deletions",
            "--source",
            source_dir,
            "--mart",
            mart.location,
            "--run-time",
            str(day(10)),
        ]
    )
    mart.log.reload()
    return SimpleNamespace(
        lab=lab,
        mart=mart,
        marks=watermarks_before,
        failure_left_a_trace=failed_run_committed,
    )


def test_measurement_is_removed_only_if_it_or_its_line_or_order_is_soft_deleted(
    cleaned,
):
    assert set(
        collect_as_dict(cleaned.mart.read(MEASUREMENTS), "measurecontext_id", "value")
    ) == {1, 5, 6, 7, 20}


def test_deletion_restores_superseded_result_and_drops_case_without_named_measurements(
    cleaned,
):
    cases_df = cleaned.mart.read(CASES)
    assert collect_as_dict(cases_df, "case_id", "indices_json.HGB.value") == {
        1: 100,
        5: 500,
        6: 600,
        7: 700,
    }
    assert collect_as_dict(cases_df, "case_id", "updated_at") == {
        1: day(9),
        5: day(10),
        6: day(9),
        7: day(9),
    }


def test_histories_are_recomputed_without_deleted_cases(cleaned):
    histories_df = cleaned.mart.read(HISTORIES)
    assert collect_as_dict(
        histories_df, "case_id", "double(delta_check.HGB_delta_pct)"
    ) == {1: None, 5: 400, 6: 20, 7: 16.7}
    assert collect_as_dict(histories_df, "case_id", "updated_at") == {
        1: day(9),
        5: day(10),
        6: day(10),
        7: day(10),
    }


def test_deletion_is_atomic_and_leaves_watermarks_unchanged(cleaned):
    assert not cleaned.failure_left_a_trace and cleaned.mart.log.marks == cleaned.marks


def test_repeated_deletion_and_next_refresh_are_no_ops(spark, cleaned):
    loads_before = cleaned.mart.log.loads
    source = cleaned.lab.source(spark)
    deletions.remove_deleted(source, cleaned.mart, day(10.5))
    refresh(source, cleaned.mart, day(11))
    assert cleaned.mart.log.loads == loads_before
