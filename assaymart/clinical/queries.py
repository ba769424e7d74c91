"""Predefined clinical reports that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assaymart.clinical import case_links, courses, deltas, intervals, populations
from assaymart.mart.results import first_load_results
from assaymart.operators.incremental import LoadWindow
from assaymart.settings import EXTRACT_TIME, PREVIOUS_RUN_TIME
from assaymart.sources.files import persist_table
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import scratch_path


def prior_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link each case to the patient's five previous cases."""
    return case_links.previous_cases(first_load_results(spark, source_dir))


def affected_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cases invalidated by measurements committed since the previous run."""
    window = LoadWindow.after(PREVIOUS_RUN_TIME, EXTRACT_TIME)
    new_measurements = LabSource.from_folder(spark, source_dir).measurements.filter(
        window.contains(col("committed_at"))
    )
    changed_lines = new_measurements.selectExpr("measureorderline_id AS orderline_id")
    return case_links.find_invalidated_cases(
        first_load_results(spark, source_dir), changed_lines
    )


def nearest_chemistry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each blood count to the same patient's nearest biochemistry case within a week."""
    return case_links.nearest_partners(first_load_results(spark, source_dir))


def repeat_testing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tests repeated on a patient within three days."""
    return case_links.repeated_tests(first_load_results(spark, source_dir))


def latest_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient's most recent result for every parameter."""
    return courses.latest_values(first_load_results(spark, source_dir))


def patient_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the linear trend of each patient's parameters."""
    return courses.trends(first_load_results(spark, source_dir))


def abnormal_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the episodes in which a patient's parameter stayed low or stayed high."""
    return courses.episodes(first_load_results(spark, source_dir))


def abnormal_followup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each flagged result was retested within 30 days, and the outcome."""
    return courses.followups(first_load_results(spark, source_dir))


def personal_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each result with the same patient's results from the preceding 90 days."""
    return courses.baselines(first_load_results(spark, source_dir))


def comparable_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each result's percent change from the previous result of the same parameter and unit."""
    return deltas.same_unit_deltas(first_load_results(spark, source_dir))


def delta_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the results whose absolute delta exceeds the 95th percentile for their parameter."""
    return deltas.unusual_deltas(first_load_results(spark, source_dir))


def json_delta_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panels as JSON strings and run the delta check on the stored table."""
    panels = deltas.text_panels(first_load_results(spark, source_dir))
    return deltas.compute_deltas_from_json(
        persist_table(panels, scratch_path(spark, "text-panels"))
    )


def blood_count_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the wide research table of blood counts."""
    matrix = populations.blood_counts(first_load_results(spark, source_dir))
    return persist_table(matrix, scratch_path(spark, "blood-counts"))


def abnormal_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of abnormal results per parameter, sex and age band."""
    return populations.abnormal_shares(first_load_results(spark, source_dir))


def parameter_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the rank correlation of each pair of parameters measured on the same order."""
    return populations.rank_correlations(first_load_results(spark, source_dir))


def frequent_flag_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the combinations of low and high findings that frequently occur on the same order."""
    return populations.frequent_findings(first_load_results(spark, source_dir))


def trimmed_reference_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate reference intervals from routine results by iterative outlier removal."""
    return intervals.trimmed_intervals(first_load_results(spark, source_dir))
