"""Continuous age-dependent reference intervals estimated from routine results."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log, min_by, signum

from assaymart.mart.results import Results
from assaymart.settings import CENTRAL_95_PERCENT, FEMALE, MALE

_GROUP_KEYS = ["parametr_name", "unit", "sex"]
_CURVE_SCHEMA = (
    "parametr_name string, unit string, sex string, age_years int, patients bigint, healthy_share double, "
    "lower_limit double, median double, upper_limit double, support double"
)
# Relative width of the histogram bins. Binning bounds the input size of each task.
_BIN_WIDTH = 0.002
# The kernel bandwidth grows until the weighted patient count at each age reaches about this value.
_SUPPORT = 120
_ITERATIONS = 40
# Z-scores of outliers, such as overflow codes, are clipped to this magnitude.
_MAX_Z_SCORE = 12


def reference_curves(results: Results) -> DataFrame:
    """Estimate the median and central 95% interval of healthy patients by parameter, unit, sex and year of age.

    Routine results include both healthy and ill patients, so they are fitted with a Gaussian mixture: a narrow healthy
    component whose mean and standard deviation vary smoothly with age, and a broad pathological component. Values are
    log-transformed unless at least 2% are non-positive. Only each patient's first result per age is used, because ill
    patients are tested far more often.

    Every group gets a curve, which is flat if the group has few patients. ``support`` is the kernel-weighted patient
    count at each age; limits with support far below 120 are imprecise.
    """
    value = col("value")
    histogram = (
        results.entries(
            *_GROUP_KEYS, "age_years", "patient_pseudo_id", "case_id", "value"
        )
        .where(
            col("sex").isin(MALE, FEMALE)
            & col("age_years").isNotNull()
            & value.isNotNull()
        )
        .groupBy(*_GROUP_KEYS, "age_years", "patient_pseudo_id")
        .agg(min_by(value, "case_id").cast("double").alias("value"))
        .groupBy(
            *_GROUP_KEYS,
            "age_years",
            signum(value),
            floor(log(F.abs(value)) / _BIN_WIDTH)
        )
        .agg(F.min(value).alias("value"), count("*").alias("patients"))
        .select(*_GROUP_KEYS, "age_years", "value", "patients")
    )
    return histogram.groupBy(*_GROUP_KEYS).applyInPandas(_fit_curve, _CURVE_SCHEMA)


def _fit_curve(bins: pd.DataFrame) -> pd.DataFrame:
    """Fit a reference curve to one group's histogram, covering every age in its observed range."""
    counts = bins["patients"].to_numpy(float)
    values = bins["value"].to_numpy()
    ages = np.arange(bins["age_years"].min(), bins["age_years"].max() + 1)
    age_index = bins["age_years"].to_numpy() - ages[0]
    patients_by_age = np.bincount(age_index, counts)

    use_log_scale = np.average(values <= 0, weights=counts) < 0.02
    transformed = np.log(np.maximum(values, 1e-6)) if use_log_scale else values
    kernel = _age_kernel(ages, patients_by_age)
    mean, std, healthy_share = _fit_healthy_component(
        transformed, counts, age_index, kernel
    )
    limits = mean + np.outer([-CENTRAL_95_PERCENT, 0, CENTRAL_95_PERCENT], std)
    lower, median, upper = (
        np.exp(limits) if use_log_scale else np.maximum(limits, min(values.min(), 0))
    )
    curve = pd.DataFrame(
        {
            **bins[_GROUP_KEYS].iloc[0],
            "age_years": ages,
            "patients": patients_by_age.astype("int64"),
        }
    )
    curve = curve.assign(
        healthy_share=healthy_share, lower_limit=lower, median=median, upper_limit=upper
    )
    return curve.assign(support=kernel @ patients_by_age)


def _age_kernel(ages: np.ndarray, patients_by_age: np.ndarray) -> np.ndarray:
    """Return the smoothing weight of each observed age (column) for each target age (row).

    Distances use a square-root scale to give finer resolution in childhood.
    """
    if patients_by_age.sum() < _SUPPORT:
        return np.ones((len(ages), len(ages)))
    distances = np.sqrt(ages)[:, None] - np.sqrt(ages)
    bandwidths = np.geomspace(0.2, 10, 30)
    support = np.array(
        [
            _gaussian_kernel(distances / bandwidth) @ patients_by_age
            for bandwidth in bandwidths
        ]
    )
    bandwidth_index = np.minimum((support < _SUPPORT).sum(axis=0), len(bandwidths) - 1)
    return _gaussian_kernel(distances / bandwidths[bandwidth_index, None]) + 1e-12


def _fit_healthy_component(
    values: np.ndarray, counts: np.ndarray, age_index: np.ndarray, kernel: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the mixture by expectation-maximisation.

    Return the healthy component's mean and standard deviation at each age, and its mixture weight.
    """
    p16, median, p84 = np.quantile(
        values, [0.16, 0.5, 0.84], weights=counts, method="inverted_cdf"
    )
    min_std = max((p84 - p16) / 20, 1e-9)
    mean = np.full(len(kernel), median)
    std = np.full(len(kernel), 10 * min_std)
    healthy_share, ill_mean, ill_std = 0.85, 0.0, 3.0
    for _ in range(_ITERATIONS):
        z = np.clip(
            (values - mean[age_index]) / std[age_index], -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        healthy_density = (
            healthy_share * _gaussian_kernel(z) * (np.abs(z) < _MAX_Z_SCORE)
        )
        ill_density = (
            (1 - healthy_share) * _gaussian_kernel((z - ill_mean) / ill_std) / ill_std
        )
        healthy_counts = counts * healthy_density / (healthy_density + ill_density)
        ill_counts = counts - healthy_counts + 1e-9

        total_weight = kernel @ np.bincount(age_index, healthy_counts)
        mean = kernel @ np.bincount(age_index, healthy_counts * values) / total_weight
        variance = (
            kernel
            @ np.bincount(age_index, healthy_counts * (values - mean[age_index]) ** 2)
            / total_weight
        )
        std = np.maximum(np.sqrt(variance), min_std)
        # The bounds prevent label switching: the healthy component stays the majority and the ill one stays wider.
        healthy_share = np.clip(healthy_counts.sum() / counts.sum(), 0.6, 0.99)
        ill_mean = np.average(z, weights=ill_counts)
        ill_std = max(np.sqrt(np.average((z - ill_mean) ** 2, weights=ill_counts)), 2.0)
    return mean, std, healthy_share


def _gaussian_kernel(z: np.ndarray) -> np.ndarray:
    return np.exp(-(z**2) / 2)
