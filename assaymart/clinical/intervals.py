"""Estimate reference intervals from routine results by iterative outlier removal (sigma clipping).

Values are scaled to integer millionths, so comparisons against the limits are exact.
"""

import math
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by

from assaymart.mart.results import Results
from assaymart.operators.joins import null_safe_join
from assaymart.operators.series import WindowFrame, Series, total
from assaymart.settings import CENTRAL_95_PERCENT
from assaymart.sources.scratch import materialize

_GROUP_KEYS = ["parametr_name", "unit", "sex"]
_SIGMAS = 3
_SCALE = 10**6
# A sum of squares can overflow a decimal, so each value is split at this base and the products are summed separately.
_BASE = 10**9
_SUM_COLUMNS = ("n", "sum", "upper_squares", "products", "lower_squares")
_TRIMMED_SCHEMA = (
    "parametr_name string, unit string, sex string, results bigint, rounds int, kept bigint, kept_mean double, "
    "kept_sd double, low bigint, high bigint, is_settled boolean"
)


def trimmed_intervals(
    results: Results, least_results: int = 20, tail_values: int = 10_000
) -> DataFrame:
    """Compute the mean and reference limits per parameter, unit and sex after iterative three-sigma trimming.

    One Spark pass per iteration would be slow, and collecting a whole group in one task would need unbounded memory.
    Trimming only affects the tails of a distribution, so each task receives the ``tail_values`` lowest and highest
    distinct values plus one summary bin for the rest, and trims until it converges or reaches the summary bin. Groups
    that have not converged go through another pass with their remaining values.
    """
    entries = results.entries(*_GROUP_KEYS, "value").dropna(subset=["value", "sex"])
    counts = entries.groupBy(
        *_GROUP_KEYS, (col("value") * _SCALE).cast("long").alias("value")
    ).count()
    passes = []
    while True:
        counts = materialize(counts)
        passes.append(
            materialize(
                _build_bins(counts, tail_values)
                .groupBy(*_GROUP_KEYS)
                .applyInPandas(_trim_outliers, _TRIMMED_SCHEMA)
            )
        )
        unconverged = (
            passes[-1].where(~col("is_settled")).select(*_GROUP_KEYS, "low", "high")
        )
        if unconverged.isEmpty():
            break
        counts = (
            null_safe_join(counts, unconverged, _GROUP_KEYS)
            .where("value BETWEEN low AND high")
            .drop("low", "high")
        )

    margin = CENTRAL_95_PERCENT * col("kept_sd")
    return (
        reduce(DataFrame.union, passes)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.max("results").alias("results"),
            F.sum("rounds").cast("int").alias("rounds"),
            *(
                max_by(name, "is_settled").alias(name)
                for name in ("kept", "kept_mean", "kept_sd")
            ),
        )
        .where(col("results") >= least_results)
        .withColumns(
            {
                "lower_limit": col("kept_mean") - margin,
                "upper_limit": col("kept_mean") + margin,
            }
        )
    )


def _build_bins(counts: DataFrame, tail_values: int) -> DataFrame:
    """Build one bin per tail value and one summary bin for the rest, each with its bounds and exact sums."""
    ranked = Series.of(counts, _GROUP_KEYS, ["value"]).running(
        position=total(lit(1), WindowFrame.THROUGH),
        positions=total(lit(1), WindowFrame.ALL),
    )
    binned = ranked.rows.selectExpr(
        *_GROUP_KEYS,
        "value",
        f"IF(position <= {tail_values} OR position > positions - {tail_values}, position, NULL) AS bin",
        "CAST(count AS decimal(19, 0)) AS n",
        f"value div {_BASE} AS upper",
        f"value - value div {_BASE} * {_BASE} AS lower",
    )
    return binned.groupBy(*_GROUP_KEYS, "bin").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("n").alias("n"),
        expr("sum(n * value)").alias("sum"),
        expr("sum(n * (upper * upper))").alias("upper_squares"),
        expr("sum(n * (upper * lower))").alias("products"),
        expr("sum(n * (lower * lower))").alias("lower_squares"),
    )


def _trim_outliers(bins: pd.DataFrame) -> pd.DataFrame:
    """Trim one group until no bin lies outside the limits, or until a limit falls inside a bin."""
    inliers = bins.assign(
        **{
            name: pd.Series(map(int, bins[name]), bins.index, object)
            for name in _SUM_COLUMNS
        }
    )
    iterations = 0
    while True:
        n, value_sum, scaled_ssd = _compute_moments(inliers)
        # The limits are the mean plus or minus three standard deviations, rounded inward to integers.
        scaled_margin = math.isqrt(_SIGMAS**2 * n * scaled_ssd // max(n - 1, 1))
        low = -((scaled_margin - value_sum) // n)
        high = (value_sum + scaled_margin) // n
        is_inside = (inliers["low"] >= low) & (inliers["high"] <= high)
        is_outside = (inliers["high"] < low) | (inliers["low"] > high)
        iterations += not is_inside.all()
        if is_inside.all() or not (is_inside | is_outside).all():
            break
        inliers = inliers[is_inside]
    group = bins[_GROUP_KEYS].head(1)
    return group.assign(
        results=int(bins["n"].sum()),
        rounds=iterations,
        kept=n,
        kept_mean=value_sum / (n * _SCALE),
        kept_sd=math.sqrt(scaled_ssd / (n * max(n - 1, 1) * _SCALE**2)),
        low=max(low, int(inliers["low"].min())),
        high=min(high, int(inliers["high"].max())),
        is_settled=is_inside.all(),
    )


def _compute_moments(bins: pd.DataFrame) -> tuple[int, int, int]:
    """Return the count n, the sum, and n times the sum of squared deviations (SSD) from the mean."""
    n, value_sum, upper, products, lower = (
        sum(bins[name].to_numpy()) for name in _SUM_COLUMNS
    )
    return (
        n,
        value_sum,
        n * (upper * _BASE**2 + 2 * products * _BASE + lower) - value_sum**2,
    )
