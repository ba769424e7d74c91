"""Predefined queries that each build a scratch mart from a directory of source tables and report on it."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    map_values,
    row_number,
    size,
    substring_index,
    when,
    year,
)

from assaymart.functions.documents import RESULT_FIELDS, count_null_fields, panel_size
from assaymart.functions.times import timestamp_literal
from assaymart.identity.queries import master_patient_index
from assaymart.mart.cases import explode_panels
from assaymart.mart.history import history_summary, explode_deltas, with_history
from assaymart.mart.log import Load
from assaymart.mart.patients import patients_with_order_ids
from assaymart.mart.results import first_load_results
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    CASES,
    HISTORIES,
    LOG_TARGETS,
    MART_TABLES,
    MEASUREMENTS,
    ORDER_MAP,
    PATIENTS,
    UPDATED_AT,
    Table,
)
from assaymart.operators.joins import null_safe_join, salted_join
from assaymart.plans import publishing
from assaymart.plans.consolidation import consolidate
from assaymart.plans.deletions import remove_deleted
from assaymart.plans.maintenance import rebuild
from assaymart.plans.refresh import StepFailedError, backfill, refresh, replay
from assaymart.plans.rotation import repseudonymize
from assaymart.session import run_concurrently
from assaymart.settings import EXTRACT_TIME, PREVIOUS_RUN_TIME
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize, scratch_path

FIRST_RUN_TIME = datetime(2026, 3, 20)
INCREMENTAL_RUNS = (FIRST_RUN_TIME, PREVIOUS_RUN_TIME, EXTRACT_TIME)
HOURLY_RUNS = (PREVIOUS_RUN_TIME, PREVIOUS_RUN_TIME + timedelta(hours=1), EXTRACT_TIME)
BROKEN_RUN_TIME = datetime(2026, 3, 26)
REPAIR_TIME = EXTRACT_TIME + timedelta(hours=1)
START_OF_YEAR = datetime(2026, 1, 1)


def create_scratch_mart(spark: SparkSession) -> Mart:
    """Create an empty mart that exists for the lifetime of the Spark application."""
    return Mart(spark, scratch_path(spark, "mart"))


def run_first_load(
    spark: SparkSession, source_dir: str, last_table: Table = HISTORIES
) -> Mart:
    """Build a mart with an initial load of the current source rows, up to and including ``last_table``."""
    mart = create_scratch_mart(spark)
    refresh(
        LabSource.from_folder(spark, source_dir),
        mart,
        EXTRACT_TIME,
        _tables_through(last_table),
    )
    return mart


def refresh_as_of(
    mart: Mart,
    source_dir: str,
    run_times: Sequence[datetime],
    last_table: Table = HISTORIES,
) -> Mart:
    """Refresh a mart up to and including ``last_table``, using a source snapshot as of each run time."""
    source = LabSource.from_folder(mart.spark, source_dir)
    for run_time in run_times:
        refresh(source.as_of(run_time), mart, run_time, _tables_through(last_table))
    return mart


def run_incremental_loads(
    spark: SparkSession, source_dir: str, last_table: Table = HISTORIES
) -> Mart:
    """Build a mart with three incremental runs, up to and including ``last_table``."""
    return refresh_as_of(
        create_scratch_mart(spark), source_dir, INCREMENTAL_RUNS, last_table
    )


def init_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the load log status after seeding it, running the patient step twice and reseeding it (a no-op)."""
    source = LabSource.from_folder(spark, source_dir)
    mart = create_scratch_mart(spark)
    mart.log.seed(LOG_TARGETS, FIRST_RUN_TIME)
    for run_time in (PREVIOUS_RUN_TIME, EXTRACT_TIME):
        refresh(source, mart, run_time, [PATIENTS])
    mart.log.seed(LOG_TARGETS, EXTRACT_TIME + timedelta(days=1), START_OF_YEAR)
    return mart.log.status()


def load_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patient dimension after an initial load."""
    return patients_with_order_ids(run_first_load(spark, source_dir, PATIENTS)).drop(
        UPDATED_AT
    )


def load_order_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each identified order's pseudonym after an initial load."""
    return run_first_load(spark, source_dir, ORDER_MAP).read(ORDER_MAP).drop(UPDATED_AT)


def load_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the measurement fact table after an initial load."""
    return (
        run_first_load(spark, source_dir, MEASUREMENTS)
        .read(MEASUREMENTS)
        .drop(UPDATED_AT)
    )


def load_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the case fact table after an initial load, with one row per panel entry."""
    return explode_panels(run_first_load(spark, source_dir, CASES).read(CASES)).drop(
        "assay_id", UPDATED_AT
    )


def load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the history fact table after an initial load, with one row per delta."""
    return explode_deltas(run_first_load(spark, source_dir).read(HISTORIES)).drop(
        UPDATED_AT
    )


def merge_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the patient dimension after three incremental runs."""
    return patients_with_order_ids(run_incremental_loads(spark, source_dir, PATIENTS))


def merge_order_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order map after three incremental runs, with the last run's merge action for each order."""
    mart = refresh_as_of(
        create_scratch_mart(spark), source_dir, INCREMENTAL_RUNS[:-1], ORDER_MAP
    )
    before = mart.read(ORDER_MAP).selectExpr(
        "order_id", "patient_pseudo_id AS previous_pseudo_id"
    )
    after = (
        refresh_as_of(mart, source_dir, INCREMENTAL_RUNS[-1:], ORDER_MAP)
        .read(ORDER_MAP)
        .drop(UPDATED_AT)
    )
    previous = col("previous_pseudo_id")
    action = when(previous.isNull(), "inserted").when(
        previous != col("patient_pseudo_id"), "updated"
    )
    return after.join(before, "order_id", "left").withColumn(
        "action", action.otherwise("unchanged")
    )


def merge_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the measurement fact table after three incremental runs."""
    return run_incremental_loads(spark, source_dir, MEASUREMENTS).read(MEASUREMENTS)


def merge_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the case fact table after three incremental runs, with one row per panel entry."""
    return explode_panels(
        run_incremental_loads(spark, source_dir, CASES).read(CASES)
    ).drop("assay_id")


def merge_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the history fact table after three incremental runs, with one row per delta."""
    return explode_deltas(run_incremental_loads(spark, source_dir).read(HISTORIES))


def replay_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the load log's row counts for one refresh and two full replays. The second replay is a no-op."""
    mart = refresh_as_of(create_scratch_mart(spark), source_dir, [PREVIOUS_RUN_TIME])
    source = LabSource.from_folder(spark, source_dir).as_of(EXTRACT_TIME)
    for _ in range(2):
        replay(source, mart, EXTRACT_TIME)
    run_window = Window.partitionBy("target").orderBy("entry")
    steps = mart.log.audit().filter(
        col("target").isin([table.target for table in MART_TABLES])
    )
    return steps.select(
        row_number().over(run_window).alias("run_no"),
        substring_index("target", ".", -1).alias("mart_table"),
        "inserted",
        "updated",
        F.sum("inserted").over(run_window).alias("stored_rows"),
    )


def rebuild_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the drift report comparing three incremental runs with a full rebuild."""
    return rebuild(
        LabSource.from_folder(spark, source_dir),
        run_incremental_loads(spark, source_dir),
        EXTRACT_TIME,
    )


def rotate_salt(
    spark: SparkSession, source_dir: str, salt_suffix: str = "-2"
) -> DataFrame:
    """Return each mapped order's pseudonym before and after salt rotation, with row counts for the new pseudonym."""
    source = LabSource.from_folder(spark, source_dir)
    old_mart = run_first_load(spark, source_dir, CASES)
    new_mart = create_scratch_mart(spark)
    repseudonymize(
        old_mart, new_mart, source.orders, concat(source.salt(), lit(salt_suffix))
    )

    keys = list(ORDER_MAP.columns)
    report = new_mart.read(ORDER_MAP).select(*keys)
    for table, name in ((MEASUREMENTS, "measurements"), (CASES, "cases")):
        report = report.join(
            new_mart.read(table).groupBy(*keys).agg(count("*").alias(name)),
            keys,
            "left",
        )
    before = old_mart.read(ORDER_MAP).selectExpr(
        "order_id", "patient_pseudo_id AS old_pseudo_id"
    )
    return before.join(
        report.withColumnRenamed("patient_pseudo_id", "new_pseudo_id"), "order_id"
    ).fillna(0)


def publish_yearly_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish an initial load by collection year, republish the current year and return counts per year."""
    mart = run_first_load(spark, source_dir)
    publishing.publish_years(mart, EXTRACT_TIME)
    publishing.publish_years(mart, EXTRACT_TIME, [EXTRACT_TIME.year])

    year_col = publishing.YEAR
    oldest_at = history_summary()["oldest_at"]
    cases = publishing.read_published(mart, CASES).groupBy(year_col)
    histories = (
        publishing.read_published(mart, HISTORIES)
        .select(year_col, oldest_at.alias("oldest_at"))
        .groupBy(year_col)
    )
    case_counts = cases.agg(
        count("*").alias("cases"),
        count_distinct("patient_pseudo_id").alias("patients"),
        F.sum(panel_size(col("indices_json"))).alias("panel_entries"),
    )
    history_counts = histories.agg(
        count("oldest_at").alias("with_history"),
        count_if(year("oldest_at") < col(year_col)).alias("with_earlier_year"),
    )
    return null_safe_join(case_counts, history_counts, [year_col])


def export_case_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every case with its history as JSON, then read the documents back and summarise each one."""
    cases = first_load_results(spark, source_dir).cases(
        "case_id", "patient_pseudo_id", "collected_at", panel=RESULT_FIELDS
    )
    folder = scratch_path(spark, "documents")
    publishing.export_documents(
        with_history(materialize(cases)), folder, compression="gzip"
    )
    return (
        publishing.read_documents(spark, folder)
        .withColumns(history_summary())
        .select(
            "case_id",
            size("indices_json").alias("panel_size"),
            count_null_fields(col("indices_json")).alias("null_fields"),
            array_max(map_values("indices_json")["value"]).alias("max_value"),
            "history_len",
            "delta_count",
            "previous_at",
        )
    )


class _FailingMeasurementsMart(Mart):
    """A mart that injects a failure between the measurement step's write and its commit."""

    def write(
        self, table: Table, changes: DataFrame, run_time: datetime, buckets: int = 0
    ) -> Load:
        load = super().write(table, changes, run_time, buckets)
        if table == MEASUREMENTS:
            raise OSError("recovery drill: the step is stopped before its commit")
        return load


def _tables_through(last_table: Table) -> Sequence[Table]:
    return MART_TABLES[: MART_TABLES.index(last_table) + 1]
