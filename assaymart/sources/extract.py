"""Extraction of the source rows needed for one incremental run."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from assaymart.functions.rules import is_ready_in, ready_time
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import BatchKeyFilter, filter_by_batch_keys, salted_join
from assaymart.settings import OVERLAP
from assaymart.sources.files import persist_table
from assaymart.sources.lab import LabSource, TableSubset, table_file
from assaymart.sources.schemas import LINES, MEASUREMENTS, ORDERS
from assaymart.sources.staging import write_tables


def extract_increment(
    source: LabSource,
    output_dir: str,
    watermark: datetime,
    run_time: datetime,
    overlap: timedelta = OVERLAP,
) -> LabSource:
    """Write one run's rows to ``output_dir`` and return a source that reads them instead of the full tables.

    The extract contains the order lines that became ready in the load window, their measurements, and the orders
    created in the window or referenced by those lines. Soft-deleted rows are included.
    """
    window = LoadWindow.after(watermark, run_time, overlap)
    ready_lines = source.part(TableSubset.READY_LINES, window).filter(
        is_ready_in(window)
    )
    lines = persist_table(ready_lines, f"{output_dir}/{table_file(LINES)}")
    is_new = window.contains(col("creationtimestamp"))
    older_orders = source.part(TableSubset.ORDERS_OF_LINES, window).filter(
        ~is_new | is_new.isNull()
    )
    parent_orders = filter_by_batch_keys(
        older_orders, lines.selectExpr("order_id AS id"), "id"
    )
    line_ids = lines.selectExpr("id AS measureorderline_id")
    line_filter = BatchKeyFilter(line_ids, "measureorderline_id")
    measurements = line_filter.rows_near(
        source.part(TableSubset.MEASUREMENTS_OF_LINES, window), "measureorderline_id"
    )
    if not line_filter.need_no_shuffle:
        measurements = salted_join(
            measurements, line_ids.distinct(), "measureorderline_id", "id"
        )
    related_tables = {
        ORDERS: source.part(TableSubset.NEW_ORDERS, window)
        .filter(is_new)
        .unionByName(parent_orders),
        MEASUREMENTS: measurements,
    }
    return source.replacing(
        {LINES: lines, **write_tables(lines.sparkSession, related_tables, output_dir)}
    )


def list_extract(extract: LabSource, window: LoadWindow) -> DataFrame:
    """List each extracted row with its ``load_time`` and whether that falls within the load window."""
    lines = extract.lines.withColumn("load_time", ready_time())
    line_times = lines.selectExpr("id AS measureorderline_id", "load_time")
    table_dfs = [
        df.select(lit(table).alias("source_table"), "id", "load_time")
        for table, df in (
            (ORDERS, extract.orders.withColumn("load_time", col("creationtimestamp"))),
            (LINES, lines),
            (
                MEASUREMENTS,
                salted_join(
                    extract.measurements, line_times, "measureorderline_id", "id"
                ),
            ),
        )
    ]
    in_window = coalesce(window.contains(col("load_time")), lit(False))
    return reduce(DataFrame.union, table_dfs).withColumn("in_window", in_window)
