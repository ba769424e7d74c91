"""Shared training and scoring utilities for the supervised models."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, percentile_approx, when

from assaymart.functions.times import timestamp_literal

TRAIN = "train"
TEST = "test"


def split_by_time(timestamp: Column, cutoff: datetime) -> Column:
    """Return ``train`` for timestamps before the cutoff and ``test`` otherwise."""
    return when(timestamp < timestamp_literal(cutoff), TRAIN).otherwise(TEST)


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(col("split") == TRAIN)


def compute_percentile_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float, float]]:
    """Return the approximate 0.5th, 50th and 99.5th percentiles of each column, or zeros if it has no values."""
    quantiles = [
        percentile_approx(col(name).cast("double"), [0.005, 0.5, 0.995])
        for name in columns
    ]
    return {
        name: tuple(values or (0.0, 0.0, 0.0))
        for name, values in zip(columns, df.agg(*quantiles).collect()[0])
    }


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]`` so that overflow codes and decimal-point errors cannot dominate a fit."""
    return (
        when(value < low, low).when(value > high, high).otherwise(value.cast("double"))
    )


def fit_logistic(train_df: DataFrame, penalty: float) -> tuple[float, list[float]]:
    """Fit an L2-regularized logistic regression on the ``features``, ``label`` and ``weight`` columns.

    Return the intercept and coefficients. If either class is missing, there are no coefficients and the intercept is
    the log-odds of the smoothed base rate. Callers build a column expression from the result, so scoring a large table
    needs no model object.
    """
    class_totals = train_df.selectExpr(
        "zeroifnull(sum(weight * label))", "zeroifnull(sum(weight * (1 - label)))"
    )
    positives, negatives = class_totals.collect()[0]
    if not positives or not negatives:
        return math.log((positives + 1) / (negatives + 1)), []
    model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / (positives + negatives),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()


def linear_predictor(
    features_col: str, intercept: float, coefficients: Sequence[float]
) -> Column:
    """Return the intercept plus the dot product of the coefficients and an array column."""
    products = (
        f"{features_col}[{index}] * {coefficient}D"
        for index, coefficient in enumerate(coefficients)
    )
    return expr(" + ".join([f"{intercept}D", *products]))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))
