"""Forecasting of daily order line counts."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    sequence,
    when,
)

from assaymart.mart.measurements import select_assays
from assaymart.operations.throughput import get_active_lines
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_ITERATIONS = 30
# Weight of the prior, in order lines, that shrinks an assay's weekday share toward its overall share.
_SHARE_PRIOR_LINES = 20_000


def forecast_lines(
    source: LabSource, start: date, horizon_days: int = 21, half_life_days: float = 28
) -> DataFrame:
    """Return predicted and actual daily line counts per assay from ``start``, training on all earlier days.

    The laboratory total is modelled as a trend plus weekly seasonality, with a fit that is robust to holidays and
    spikes. It is allocated to assays by historical share. A day's weight halves with every ``half_life_days`` of age.
    """
    last_day = start + timedelta(days=horizon_days - 1)
    counts = (
        get_active_lines(source)
        .select("assay_id", col("created_at").cast("date").alias("day"))
        .filter(col("day") <= last_day)
        .groupBy("assay_id", "day")
        .agg(count("*").alias("lines"))
        .join(select_assays(source), "assay_id", "left_semi")
    )
    date_spine = select_assays(source).select(
        "assay_id", explode(sequence(lit(start), lit(last_day))).alias("day")
    )
    daily_counts = materialize(
        counts.union(date_spine.withColumn("lines", lit(0)))
        .groupBy("assay_id", "day", datediff("day", lit(start)).alias("time"))
        .agg(F.sum("lines").alias("lines"))
    )

    is_past = col("time") < 0
    lines_by_offset = dict(
        daily_counts.filter(is_past).groupBy("time").agg(F.sum("lines")).collect()
    )
    offsets = np.arange(min(lines_by_offset, default=0), 0)
    totals = np.array([lines_by_offset.get(t, 0) for t in offsets], float)
    weights = 2 ** (offsets / half_life_days)
    forecast = get(
        lit(_forecast_totals(totals, weights, horizon_days).tolist()), "time"
    )

    def sum_decayed_lines(*keys) -> Column:
        decayed_lines = col("lines") * F.pow(2.0, col("time") / half_life_days)
        return F.sum(when(is_past, decayed_lines).otherwise(0)).over(
            Window.partitionBy(*keys)
        )

    weekday = F.weekday("day")
    overall_share = sum_decayed_lines("assay_id") / max(float(totals @ weights), 1)
    share = (
        sum_decayed_lines("assay_id", weekday) + _SHARE_PRIOR_LINES * overall_share
    ) / (sum_decayed_lines(weekday) + _SHARE_PRIOR_LINES)
    return (
        daily_counts.withColumn("predicted_lines", share * forecast)
        .filter(~is_past)
        .selectExpr(
            "assay_id",
            "day AS forecast_date",
            "lines AS actual_lines",
            "predicted_lines",
        )
    )


def _forecast_totals(
    totals: np.ndarray, weights: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast daily totals with a weighted robust regression of their square roots on time and weekday."""
    if len(totals) < 2 * _DAYS_PER_WEEK:
        return np.full(
            horizon, np.average(totals, weights=weights) if len(totals) else 0.0
        )
    offsets = np.arange(-len(totals), horizon)
    features = np.column_stack(
        [np.eye(_DAYS_PER_WEEK)[offsets % _DAYS_PER_WEEK], offsets]
    )
    train_features = features[: len(totals)]
    sqrt_totals = np.sqrt(totals)
    robust_weights = np.sqrt(weights)
    for iteration in range(_ITERATIONS):
        # Add the trend term only halfway through. By then, days from the laboratory's ramp-up period have been
        # downweighted and cannot be mistaken for growth.
        active_features = (
            train_features
            if 2 * iteration >= _ITERATIONS
            else train_features[:, :_DAYS_PER_WEEK]
        )
        coefficients = np.linalg.lstsq(
            active_features * robust_weights[:, None], sqrt_totals * robust_weights
        )[0]
        abs_errors = np.abs(sqrt_totals - active_features @ coefficients)
        median_error = np.quantile(
            abs_errors, 0.5, weights=weights, method="inverted_cdf"
        )
        robust_weights = np.sqrt(weights) / (
            1 + (abs_errors / (5 * median_error + 0.1)) ** 2
        )
    return np.maximum(features[len(totals) :] @ coefficients, 0) ** 2
