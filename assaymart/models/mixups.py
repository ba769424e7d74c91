"""Detect samples that were likely attributed to the wrong patient."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    col,
    count,
    floor,
    log,
    log1p,
    max_by,
    percentile_approx,
    size,
    sort_array,
    struct,
)

from assaymart.clinical.courses import get_complete_results
from assaymart.mart.history import build_patient_series
from assaymart.mart.results import Results
from assaymart.models.learning import sigmoid
from assaymart.operators.asof import top_n_before
from assaymart.operators.joins import null_safe_join
from assaymart.sources.scratch import materialize

_MEASURAND_KEYS = ["parametr_name", "unit"]
# The baseline is the median of this many prior results, so one mix-up does not also flag the next sample.
_LOOKBACK = 3
# Prior weight, in patients, for shrinking the between- and within-patient scales toward a pooled scale.
_PRIOR_PATIENTS = 3
_MIN_POOLED_SCALE = 0.01
# Few degrees of freedom give Student's t heavy tails, which limits the influence of a single erroneous value.
_DEGREES_OF_FREEDOM = 3
_INTERQUARTILE_RANGE = 1.53


def mixup_scores(results: Results, mixup_rate: float = 0.002) -> DataFrame:
    """Score each case with comparable prior results by how much better it fits the population than the patient.

    Between-patient and within-patient distributions are estimated for each parameter. ``score`` sums their
    log-likelihood ratios, so more patient-specific parameters carry more weight. Extreme values are unlikely under both
    and contribute little, so illness is not mistaken for a mix-up. ``mixup_probability`` is the posterior given the
    prior ``mixup_rate``, and ``telltale`` is the parameter with the highest log-likelihood ratio.
    """
    # asinh behaves like a log transform but is defined for zero and negative values.
    transformed_value = asinh(col("value").cast("double") * 10)
    df = materialize(
        get_complete_results(results, "unit")
        .withColumn("level", transformed_value)
        .drop("value")
    )
    sorted_history = sort_array("earlier.level")
    mid = (size("earlier") - 1) / 2
    residuals = materialize(
        top_n_before(
            build_patient_series(df, *_MEASURAND_KEYS),
            "earlier",
            ["collected_at", "level"],
            _LOOKBACK,
        )
        .filter(size("earlier") > 0)
        .withColumn(
            "surprise",
            col("level") - (sorted_history[floor(mid)] + sorted_history[ceil(mid)]) / 2,
        )
        .drop("earlier")
    )
    log_likelihood_ratio = _student_t_log_density(
        col("level") - col("centre"), col("between")
    ) - _student_t_log_density(col("surprise"), col("within"))
    log_odds = col("score") + math.log(mixup_rate / (1 - mixup_rate))
    return (
        null_safe_join(residuals, _estimate_scales(residuals), _MEASURAND_KEYS)
        .withColumn("evidence", log_likelihood_ratio)
        .groupBy("case_id", "patient_pseudo_id", "collected_at")
        .agg(
            count("*").cast("int").alias("compared_parameters"),
            F.max(struct("evidence", "parametr_name"))["parametr_name"].alias(
                "telltale"
            ),
            F.sum("evidence").alias("score"),
        )
        .withColumn("mixup_probability", sigmoid(log_odds))
        .withColumn("is_suspect", log_odds > 0)
    )


def _estimate_scales(residuals: DataFrame) -> DataFrame:
    """Estimate each parameter's population median and between- and within-patient scales, using one row per patient.

    For a rare or constant parameter the two scales are similar, so it contributes little to the score.
    """
    per_patient = residuals.groupBy(*_MEASURAND_KEYS, "patient_pseudo_id").agg(
        *(max_by(name, "case_id").alias(name) for name in ("level", "surprise"))
    )
    level_quartiles, residual_quartiles = (
        percentile_approx(name, [0.25, 0.5, 0.75]) for name in ("level", "surprise")
    )
    scales = per_patient.groupBy(*_MEASURAND_KEYS).agg(
        count("*").alias("pairs"),
        level_quartiles[1].alias("centre"),
        ((level_quartiles[2] - level_quartiles[0]) / _INTERQUARTILE_RANGE).alias(
            "between"
        ),
        ((residual_quartiles[2] - residual_quartiles[0]) / _INTERQUARTILE_RANGE).alias(
            "within"
        ),
    )
    scales = materialize(scales)
    (mean_scale,) = scales.agg(
        F.sum(col("pairs") * col("between")) / F.sum("pairs")
    ).first()
    pooled = max(mean_scale or 0, _MIN_POOLED_SCALE)
    data_weight = col("pairs") / (col("pairs") + _PRIOR_PATIENTS)
    return scales.withColumns(
        {
            name: pooled + data_weight * (col(name) - pooled)
            for name in ("between", "within")
        }
    )


def _student_t_log_density(deviation: Column, scale: Column) -> Column:
    return -log(scale) - (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(
        (deviation / scale) ** 2 / _DEGREES_OF_FREEDOM
    )
