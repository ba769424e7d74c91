"""Entry points that build the operational reports from a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assaymart.mart.results import first_load_results
from assaymart.operations import analysers, controls, throughput
from assaymart.settings import EXTRACT_TIME
from assaymart.sources.lab import LabSource

BACKLOG_START = date(2025, 10, 1)


def turnaround_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the turnaround time from collection to result, per assay and month."""
    return throughput.compute_turnaround(LabSource.from_folder(spark, source_dir))


def open_line_backlog(
    spark: SparkSession, source_dir: str, since: date = BACKLOG_START
) -> DataFrame:
    """Count the order lines awaiting a result at each midnight, per assay."""
    return throughput.compute_backlog(
        LabSource.from_folder(spark, source_dir), since, EXTRACT_TIME.date()
    )


def control_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the quality-control measurements that violate a control-chart rule."""
    return controls.find_rule_violations(
        controls.control_measurements(LabSource.from_folder(spark, source_dir))
    )


def analyser_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly volume of each analyser."""
    return analysers.workload(first_load_results(spark, source_dir))


def analyser_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each pair of analysers on the samples that both measured."""
    return analysers.agreement(first_load_results(spark, source_dir))


def analyser_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the smoothed daily median of each analyser's patient results."""
    return analysers.drift(first_load_results(spark, source_dir))


def analyser_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each analyser's proportional bias, adjusted for patient mix."""
    return analysers.bias(first_load_results(spark, source_dir))
