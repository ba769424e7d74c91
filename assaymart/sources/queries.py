"""Predefined staging, extraction and snapshot queries over a directory of source tables.

Each query writes its tables to a new ``output_dir``. If it is omitted, output is deleted when the application exits.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from assaymart.functions.rules import ready_time
from assaymart.operators.incremental import LoadWindow
from assaymart.settings import EXTRACT_TIME, PREVIOUS_RUN_TIME
from assaymart.sources.extract import extract_increment, list_extract
from assaymart.sources.lab import LabSource
from assaymart.sources.schemas import AUDITED_TABLES, LINES, MEASUREMENTS, ORDERS
from assaymart.sources.scratch import scratch_path
from assaymart.sources.staging import profile_columns, stage_sources, write_tables


def read_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and stage the source tables, then profile every staged column."""
    return profile_columns(
        stage_sources(spark, source_dir, output_dir or scratch_path(spark, "staging"))
    )


def extract_window(
    spark: SparkSession,
    source_dir: str,
    watermark: datetime = PREVIOUS_RUN_TIME,
    run_time: datetime = EXTRACT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract and list the source rows for one incremental run."""
    source = LabSource.from_folder(spark, source_dir)
    extract = extract_increment(
        source, output_dir or scratch_path(spark, "extract"), watermark, run_time
    )
    return list_extract(extract, LoadWindow.after(watermark, run_time))


def source_snapshot(
    spark: SparkSession,
    source_dir: str,
    moment: datetime = PREVIOUS_RUN_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot of orders, lines and measurements as of ``moment``, and return the row version for each id."""
    snapshot = LabSource.from_folder(spark, source_dir).as_of(moment)
    snapshot_dir = output_dir or scratch_path(spark, "snapshot")
    tables = write_tables(
        spark, {name: snapshot.table(name) for name in AUDITED_TABLES}, snapshot_dir
    )

    def align_schema(table: str, **column_exprs) -> DataFrame:
        common_columns = [
            lit(table).alias("source_table"),
            "id",
            "from_audit",
            "committed_at",
            "deleted",
        ]
        extra_columns = [
            column_exprs.get(name, lit(None)).alias(name)
            for name in ("parent_id", "load_time", "numericvalue")
        ]
        return tables[table].select(*common_columns, *extra_columns)

    return (
        align_schema(ORDERS, load_time=col("creationtimestamp"))
        .union(align_schema(LINES, parent_id=col("order_id"), load_time=ready_time()))
        .union(
            align_schema(
                MEASUREMENTS,
                parent_id=col("measureorderline_id"),
                numericvalue=col("numericvalue"),
            )
        )
    )
