"""Helpers for populating marts directly with synthetic rows."""

from assaymart.mart.store import Mart
from assaymart.mart.tables import Table
from tests.support.labs import day

MINUTELY_TIMESTAMP_SQL = "TIMESTAMP_NTZ '2026-01-01' + INTERVAL 1 MINUTE * id"


def commit_rows(
    mart: Mart, table: Table, ids: range, run_day: float, **column_exprs: str
) -> None:
    """Commit a run with one row per ``id``. Columns are given as SQL expressions and default to null."""
    columns = [
        f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in table.columns.items()
    ]
    df = mart.spark.range(ids.start, ids.stop, numPartitions=2).selectExpr(*columns)
    mart.log.advance_watermark(
        table.target, day(run_day), [mart.merge(table, df, day(run_day))]
    )
