"""Entry points that run the models on a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from assaymart.mart.results import first_load_results
from assaymart.models import age_curves, blood, corrections, mixups, patterns, workload
from assaymart.sources.lab import LabSource

TRAINING_CUTOFF = datetime(2026, 2, 15)
FORECAST_START = date(2026, 3, 1)


def similar_blood_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each blood count, find the five most similar ones from other patients."""
    return patterns.look_alikes(first_load_results(spark, source_dir))


def cluster_blood_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each blood count to one of five k-means clusters."""
    return patterns.clusters(first_load_results(spark, source_dir))


def blood_count_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute a multivariate outlier score for each blood count."""
    return patterns.outliers(first_load_results(spark, source_dir))


def predict_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the probability that each blood count is from a male patient."""
    return blood.sex_scores(first_load_results(spark, source_dir))


def predict_next_hgb(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each haemoglobin value from the patient's earlier blood counts."""
    return blood.predict_haemoglobin(first_load_results(spark, source_dir), cutoff)


def predict_corrections(
    spark: SparkSession, source_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each newly stored value is later corrected."""
    return corrections.predict_correction_risk(
        LabSource.from_folder(spark, source_dir), cutoff
    )


def forecast_workload(
    spark: SparkSession, source_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast each assay's daily order line count over a three-week horizon."""
    return workload.forecast_lines(LabSource.from_folder(spark, source_dir), start)


def age_reference_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit smooth reference limits by age and sex for each parameter."""
    return age_curves.reference_curves(first_load_results(spark, source_dir))


def detect_sample_mixups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score how likely each case's sample is to have come from a different patient."""
    return mixups.mixup_scores(first_load_results(spark, source_dir))
