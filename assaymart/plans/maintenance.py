"""Maintenance jobs for a populated mart: full rebuild and compaction."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    MART_TABLES,
    PATIENT_ALIASES,
    PATIENT_ORDERS,
    PATIENTS,
    STORED_TABLES,
    Table,
)
from assaymart.operators.joins import BatchKeyFilter, null_safe_join
from assaymart.operators.merge import diff_tables
from assaymart.plans.consolidation import consolidate
from assaymart.plans.delivery import reset_delivery_watermarks
from assaymart.plans.refresh import backfill
from assaymart.settings import FIRST_WATERMARK
from assaymart.sources.files import persist_table
from assaymart.sources.lab import LabSource


def rebuild(
    source: LabSource, live: Mart, run_time: datetime, since: datetime = FIRST_WATERMARK
) -> DataFrame:
    """Rebuild a mart from the source and return a report of the rows that had drifted.

    Incremental runs never delete rows and miss updates outside their window. The rebuild is staged in an empty mart
    alongside the live tables, and swapped in with one commit once both it and the report are complete.
    Patient merges are preserved unless no order has the master's identity any more.
    """
    subfolder = f"rebuilds/{run_time:%Y%m%dT%H%M%S}-{uuid4().hex}"
    with live.log.exclusive():
        rebuilt = Mart(live.spark, f"{live.location}/{subfolder}")
        backfill(source, rebuilt, since, run_time)
        if not live.is_empty(PATIENT_ALIASES):
            _replay_patient_merges(live, rebuilt, run_time)
        report = persist_table(
            drift_report(live, rebuilt), f"{rebuilt.location}/drift_report"
        )
        reset_delivery_watermarks(live)
        live.log.adopt(
            rebuilt.log, subfolder, [table.target for table in STORED_TABLES]
        )
    return report


def drift_report(actual: Mart, expected: Mart) -> DataFrame:
    """Return one row per table and key that differs between two marts, ignoring ``updated_at``."""

    def get_table_drift(table: Table) -> DataFrame:
        drift = (
            _patient_drift(actual, expected)
            if table == PATIENTS
            else _row_drift(actual, expected, table)
        )
        row_key = col(table.key[0]).cast("string")
        return drift.select(
            lit(table.name).alias("mart_table"), row_key.alias("row_key"), "drift"
        )

    return reduce(DataFrame.union, map(get_table_drift, MART_TABLES))


def compact(
    mart: Mart, tables: Sequence[Table] = STORED_TABLES, full: bool = False
) -> None:
    """Compact each table's recent loads into one so that readers open fewer files. The data is unchanged.

    An older load is included only once the later loads total at least half its size, so a large table is rarely
    rewritten unless ``full`` is set. The old folders are retained for readers that are still using them.
    """
    with mart.log.exclusive():
        for table in tables:
            loads = mart.log.loads_of(table.target)
            sizes = [load.size for load in loads]
            start = next(
                (
                    i
                    for i, size in enumerate(sizes)
                    if full or size <= 2 * sum(sizes[i + 1 :])
                ),
                len(loads),
            )
            if len(loads[start:]) > 1:
                mart.log.commit(
                    [mart.fold(table, loads[start:])], replacing=loads[start:]
                )


def _replay_patient_merges(live: Mart, rebuilt: Mart, run_time: datetime) -> None:
    masters = rebuilt.read(PATIENTS).selectExpr("natural_key_hash AS master_hash")
    aliases = null_safe_join(
        live.read(PATIENT_ALIASES), masters, ["master_hash"], "left_semi"
    )
    consolidate(rebuilt, aliases, run_time)
    # An alias with no current orders has no patient row to merge, but is still needed to resolve future orders.
    alias_filter = BatchKeyFilter(aliases, "natural_key_hash", listed=0)
    rebuilt.log.commit(
        [rebuilt.merge(PATIENT_ALIASES, aliases, run_time, alias_filter)]
    )


def _row_drift(actual: Mart, expected: Mart, table: Table) -> DataFrame:
    return diff_tables(
        actual.read(table), expected.read(table), table.key, list(table.columns)
    )


def _patient_drift(actual: Mart, expected: Mart) -> DataFrame:
    """Return the patients whose dimension row or set of orders differs."""
    link_diff = diff_tables(
        actual.read(PATIENT_ORDERS),
        expected.read(PATIENT_ORDERS),
        PATIENT_ORDERS.key,
        compared=[],
    )
    changed_keys = link_diff.select(*PATIENTS.key).distinct()
    return (
        _row_drift(actual, expected, PATIENTS)
        .join(changed_keys, list(PATIENTS.key), "full")
        .fillna("different")
    )
