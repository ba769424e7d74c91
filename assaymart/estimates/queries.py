"""Approximate queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from assaymart.estimates import patients, values
from assaymart.mart.patients import identified_orders
from assaymart.mart.results import first_load_results
from assaymart.operators.incremental import FIRST_LOAD
from assaymart.sources.files import persist_table
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import scratch_path


def approx_distinct_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct patients per assay and month, with totals."""
    return patients.patients_by_assay_and_month(first_load_results(spark, source_dir))


def approx_active_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persist compact daily summaries and use them to estimate 7-, 30- and 365-day active patients."""
    orders = identified_orders(
        LabSource.from_folder(spark, source_dir).orders, FIRST_LOAD
    )
    return patients.estimate_active_patients(
        persist_table(
            patients.build_daily_summaries(orders), scratch_path(spark, "daily")
        )
    )


def approx_cohort_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the patient overlap for each pair of abnormal findings."""
    return patients.cohort_overlaps(first_load_results(spark, source_dir))


def approx_reference_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the central 95 percent range and median of each parameter by sex and age decade."""
    return values.percentiles_by_age(first_load_results(spark, source_dir))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy hitters in the source, such as control lines, placeholder identities and default birth dates."""
    return values.find_heavy_hitters(LabSource.from_folder(spark, source_dir))
