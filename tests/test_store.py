"""Tests for the mart's load log and table storage."""

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from assaymart.mart import log
from assaymart.mart.log import Watermark, MartBusyError
from assaymart.mart.store import Mart
from assaymart.mart.tables import Table
from assaymart.operators.incremental import LoadWindow
from assaymart.plans.maintenance import compact
from tests.support.labs import day
from tests.support.tables import get_executed_plan, rows_of, table

SCORES = Table("score", ("id",), {"id": "bigint", "value": "int"})


def merge_scores(mart: Mart, rows: list[tuple], run_day: int):
    return mart.merge(
        SCORES, table(mart.spark, "id bigint, value int", rows), day(run_day)
    )


def load(mart: Mart, rows: list[tuple], run_day: int) -> tuple[int, int]:
    pending_load = merge_scores(mart, rows, run_day)
    mart.log.advance_watermark(SCORES.target, day(run_day), [pending_load])
    return pending_load.inserted, pending_load.updated


def reopen_mart(mart: Mart) -> Mart:
    return Mart(mart.spark, mart.location)


@pytest.fixture
def filled(mart):
    assert load(mart, [(1, 10), (2, 20), (3, 30)], 1) == (3, 0)
    assert load(mart, [(1, 10), (2, 21), (4, 40)], 5) == (1, 1)
    assert load(mart, [(2, None), (4, 40)], 9) == (0, 1)
    return mart


CURRENT_ROWS = [(1, 10, day(1)), (2, None, day(9)), (3, 30, day(1)), (4, 40, day(5))]


def test_read_returns_latest_version_per_key_without_shuffle(filled):
    assert rows_of(reopen_mart(filled).read(SCORES)) == CURRENT_ROWS
    assert filled.log.stored_rows(SCORES.target) == 4
    assert "hashpartitioning" not in get_executed_plan(filled.read(SCORES))


def test_changed_since_scans_only_recent_loads(filled):
    changed_df = filled.changed_since(SCORES, LoadWindow(day(1), day(9)))
    assert rows_of(changed_df) == [(2, None, day(9)), (4, 40, day(5))]
    assert not any(
        filled.log.loads[0].folder in file for file in changed_df.inputFiles()
    )


def test_compaction_preserves_rows_and_existing_files(filled):
    files = filled.read(SCORES).inputFiles()
    compact(filled, [SCORES])
    assert (
        len(filled.log.loads) == 1
        and rows_of(reopen_mart(filled).read(SCORES)) == CURRENT_ROWS
    )
    assert all(Path(urlparse(file).path).exists() for file in files)
    recent_window = LoadWindow(day(5), day(9))
    assert not filled.is_all_changed(SCORES, recent_window)
    assert rows_of(filled.changed_since(SCORES, recent_window)) == [(2, None, day(9))]
    assert load(filled, [(2, 22)], 10) == (0, 1)
    assert rows_of(filled.read(SCORES).filter("id = 2")) == [(2, 22, day(10))]


def test_compaction_skips_large_base_load(mart):
    load(mart, [(key, 0) for key in range(100)], 1)
    load(mart, [(1, 1), (100, 1)], 2)
    load(mart, [(1, 2), (100, 2), (2, 2)], 3)
    rows_before = rows_of(mart.read(SCORES))
    base_load = mart.log.loads[0]
    compact(mart, [SCORES])
    assert [base_load, (1, 2)] == [
        mart.log.loads[0],
        *((delta.inserted, delta.updated) for delta in mart.log.loads[1:]),
    ]
    assert rows_of(mart.read(SCORES)) == rows_before


@pytest.mark.parametrize("fully", [False, True])
def test_compaction_preserves_deletes_and_reinserts(mart, fully):
    load(mart, [(key, 0) for key in range(100)], 1)
    load(mart, [(1, 1), (100, 1), (101, 1)], 2)
    mart.log.commit(
        [
            mart.delete(
                SCORES, table(mart.spark, "id bigint", zip([1, 2, 3, 100, 101])), day(3)
            )
        ]
    )
    assert load(mart, [(3, 4), (101, 4)], 4) == (2, 0)
    expected = [(0, 0), (3, 4), *((key, 0) for key in range(4, 100)), (101, 4)]
    for n_loads in (4, 1 if fully else 2):
        assert (
            len(mart.log.loads) == n_loads
            and rows_of(reopen_mart(mart).read(SCORES), "id", "value") == expected
        )
        assert rows_of(
            mart.changed_since(SCORES, LoadWindow(day(1), day(9))), "id"
        ) == [(3,), (101,)]
        assert (
            rows_of(mart.log.status(), "stored_rows")
            == [(mart.log.stored_rows(SCORES.target),)]
            == [(99,)]
        )
        compact(mart, [SCORES], fully)


def test_preview_shows_pending_loads_without_committing(filled):
    assert rows_of(
        filled.preview(merge_scores(filled, [(1, 11)], 10)).read(SCORES)
    ) == [(1, 11, day(10)), *CURRENT_ROWS[1:]]
    assert rows_of(filled.read(SCORES)) == CURRENT_ROWS


def test_empty_run_advances_watermark(mart):
    assert load(mart, [], 3) == (0, 0)
    assert reopen_mart(mart).log.load_window(SCORES.target, day(4)) == LoadWindow(
        day(2), day(4)
    )
    assert mart.read(SCORES).isEmpty()
    assert rows_of(mart.log.audit(), "run_time", "inserted") == [(day(3), 0)]


def test_uncommitted_rows_are_not_visible(mart):
    merge_scores(mart, [(1, 10)], 1)
    assert reopen_mart(mart).read(SCORES).isEmpty()


def test_merge_rejects_out_of_order_run_time(mart):
    load(mart, [(1, 10)], 5)
    with pytest.raises(ValueError, match="after the run time"):
        merge_scores(mart, [(1, 11)], 4)


def test_seed_preserves_existing_watermarks(mart):
    mart.log.seed(["a"], now=day(1), watermark=day(-9))
    mart.log.seed(["a", "b"], now=day(2), watermark=day(0))
    assert reopen_mart(mart).log.marks == {
        "a": Watermark(day(-9), day(1)),
        "b": Watermark(day(0), day(2)),
    }


def test_reopened_mart_reads_latest_log_entry(mart):
    for run_day in range(1, 20):
        mart.log.advance_watermark("a", day(run_day), [])
        assert reopen_mart(mart).log.marks["a"].last_watermark == day(run_day)


def test_stale_writer_cannot_overwrite_concurrent_commit(mart):
    stale_writer = reopen_mart(mart)
    mart.log.seed(["a"], day(1))
    with pytest.raises(MartBusyError):
        stale_writer.log.seed(["b"], day(1))


def test_lock_rejects_other_writers_and_is_released_on_failure(mart):
    with pytest.raises(ZeroDivisionError), mart.log.exclusive():
        for writer in (mart, reopen_mart(mart)):
            with pytest.raises(MartBusyError), writer.log.exclusive():
                pass
        with pytest.raises(MartBusyError):
            reopen_mart(mart).log.seed(["a"], day(1))
        raise ZeroDivisionError
    reopen_mart(mart).log.seed(["a"], day(1))


def test_writer_cannot_commit_after_expired_lock_is_taken_over(mart, monkeypatch):
    monkeypatch.setattr(log, "LOCK_PERIOD", timedelta(0))
    with mart.log.exclusive():
        with reopen_mart(mart).log.exclusive():
            pass
        with pytest.raises(MartBusyError):
            mart.log.seed(["a"], day(1))
