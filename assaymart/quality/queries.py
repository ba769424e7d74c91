"""Predefined data quality queries over a directory of source tables.

Queries that write a table require a new ``output_dir``. If it is omitted, output is deleted when the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from assaymart.mart.patients import pseudonymized_orders
from assaymart.mart.results import first_load_results
from assaymart.mart.tables import MEASUREMENTS, ORDER_MAP
from assaymart.operators.incremental import FIRST_LOAD
from assaymart.plans.queries import (
    run_incremental_loads,
    refresh_as_of,
    create_scratch_mart,
)
from assaymart.quality import mart_checks, result_checks, source_checks
from assaymart.settings import PREVIOUS_RUN_TIME
from assaymart.sources.files import persist_table
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import scratch_path


def order_rejections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine orders that an initial load does not assign to a patient, omitting patient names."""
    rejected = source_checks.rejected_orders(
        LabSource.from_folder(spark, source_dir), FIRST_LOAD
    )
    return persist_table(
        rejected, output_dir or scratch_path(spark, "order-quarantine")
    )


def measurement_rejections(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine measurements that an initial load drops, and return their rejection reasons."""
    rejected = source_checks.rejected_measurements(
        LabSource.from_folder(spark, source_dir), FIRST_LOAD
    )
    quarantined = persist_table(
        rejected, output_dir or scratch_path(spark, "measurement-quarantine")
    )
    return quarantined.select("measurecontext_id", "orderline_id", "reason")


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls, dangling references and unreferenced parent rows for each foreign key in the source."""
    return source_checks.foreign_key_report(LabSource.from_folder(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source rows that arrive late for an hourly watermark, with the overlap needed to load each."""
    return source_checks.late_rows(LabSource.from_folder(spark, source_dir))


def measurement_versions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of all measurements as a table."""
    versions = source_checks.version_history(LabSource.from_folder(spark, source_dir))
    return persist_table(
        versions, output_dir or scratch_path(spark, "measurement-versions")
    )


def panel_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the catalogue of parameters by assay and unit."""
    return result_checks.panel_catalogue(first_load_results(spark, source_dir))


def incomplete_panels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return cases missing a result that is normally present for their assay."""
    return result_checks.missing_results(first_load_results(spark, source_dir))


def repeated_parameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return parameters with repeated measurements that panels deduplicate."""
    return result_checks.hidden_reruns(first_load_results(spark, source_dir))


def flag_range_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return measurements whose flag is inconsistent with their value and reference range."""
    return result_checks.contradicted_flags(first_load_results(spark, source_dir))


def validate_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the inconsistencies in a mart after three incremental runs."""
    return mart_checks.find_inconsistencies(
        run_incremental_loads(spark, source_dir, MEASUREMENTS)
    )


def contested_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders linked to multiple patients after three incremental runs."""
    current_pseudonyms = pseudonymized_orders(
        LabSource.from_folder(spark, source_dir), FIRST_LOAD
    )
    return mart_checks.find_disputed_orders(
        run_incremental_loads(spark, source_dir, ORDER_MAP), current_pseudonyms
    )


def stale_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return histories that are stale after three incremental runs because a case's patient or time changed."""
    return mart_checks.find_stale_histories(run_incremental_loads(spark, source_dir))


def withdrawn_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return measurements loaded by the previous run that have since been deleted or unlinked in the source."""
    mart = refresh_as_of(
        create_scratch_mart(spark), source_dir, [PREVIOUS_RUN_TIME], MEASUREMENTS
    )
    rejected = source_checks.rejected_measurements(
        LabSource.from_folder(spark, source_dir), FIRST_LOAD
    )
    return mart_checks.find_unretracted_measurements(mart, rejected)
