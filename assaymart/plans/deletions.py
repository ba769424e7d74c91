"""Propagate soft deletes from the laboratory source to a populated mart. A refresh never does this."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from assaymart.mart.cases import build_cases, read_referenced_patients
from assaymart.mart.history import renew_timelines
from assaymart.mart.log import Load
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, MEASUREMENTS
from assaymart.operators.joins import BatchKeyFilter
from assaymart.operators.merge import upsert_changed, with_deletions
from assaymart.session import run_concurrently
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize, materialize_batch, scratch_scope

# The source tables that a stored measurement depends on, keyed by foreign key column.
_SOURCE_TABLE_BY_KEY = {
    "measurecontext_id": schemas.MEASUREMENTS,
    "orderline_id": schemas.LINES,
    "order_id": schemas.ORDERS,
}


def remove_deleted(source: LabSource, mart: Mart, run_time: datetime) -> list[Load]:
    """Delete stored measurements whose source measurement, order line or order is soft-deleted.

    A null flag or a missing source row deletes nothing. Panels are rebuilt for affected order lines, and a case left
    with no named measurement is deleted along with its history. Affected patients' histories are recomputed.

    The three fact tables are updated in one commit. Only changed rows are written, so a rerun writes nothing.
    Patients, the order map and the watermarks are unchanged.
    """
    with mart.log.exclusive(), scratch_scope(mart.spark):
        deleted = materialize(find_deleted_measurements(source, mart))
        measurement_load = mart.delete(MEASUREMENTS, deleted, run_time)
        if not measurement_load.deleted:
            return []
        line_filter = BatchKeyFilter(
            materialize(deleted.select("orderline_id").distinct()), "orderline_id"
        )
        case_load = mart.write(
            CASES, _case_changes(mart.preview(measurement_load), line_filter), run_time
        )
        loads = [measurement_load, case_load, renew_timelines(mart, case_load)]
        mart.log.commit(loads)
    return loads


def find_deleted_measurements(source: LabSource, mart: Mart) -> DataFrame:
    """Return the id and line id of stored measurements that reference a deleted source row. Only ids are read."""

    def find_deleted_by_key(key_col: str) -> DataFrame:
        # Materialize the ids: they are read several times, and a live source could change between reads.
        deleted_ids = materialize(
            source.table(_SOURCE_TABLE_BY_KEY[key_col])
            .filter("deleted = true")
            .select("id")
        )
        stored = mart.read_touched(
            MEASUREMENTS, BatchKeyFilter(deleted_ids, "id"), key_col
        )
        return stored.select("measurecontext_id", "orderline_id")

    return reduce(
        DataFrame.union,
        run_concurrently(mart.spark, find_deleted_by_key, _SOURCE_TABLE_BY_KEY),
    ).distinct()


def _case_changes(mart: Mart, line_filter: BatchKeyFilter) -> DataFrame:
    """Return the upserts and deletes that sync the given order lines' cases with their measurements."""
    measurements = mart.read_touched(MEASUREMENTS, line_filter, "orderline_id")
    rebuilt = materialize_batch(
        build_cases(measurements, read_referenced_patients(mart, measurements))
    )
    stored = mart.read_touched(CASES, line_filter, "case_id")
    empty_case_ids = stored.select("case_id").join(rebuilt, "case_id", "left_anti")
    return with_deletions(
        upsert_changed(stored, rebuilt, CASES.key, CASES.mutable), empty_case_ids
    )
