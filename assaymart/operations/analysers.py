"""Analyser metrics derived from routine results: workload, agreement, drift and bias."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    log,
    max_by,
    size,
    sort_array,
    struct,
)

from assaymart.functions.times import month_start
from assaymart.mart.results import Results
from assaymart.operators.distributions import value_distribution, median
from assaymart.operators.grouping import regroup
from assaymart.operators.pairs import explode_item_pairs
from assaymart.settings import CONTROL_CODE

_MEASURAND_KEYS = ["parametr_name", "unit"]
_BIAS_SCHEMA = "parametr_name string, unit string, analyser_id bigint, results bigint, anchor_id bigint, bias_factor double"


def routine_measurements(results: Results, *columns: str) -> DataFrame:
    """Return the measurements of patient samples by filtering out control lines."""
    measurements = results.measurements(*columns, "assay_standardcode")
    return measurements.where(
        ~col("assay_standardcode").eqNullSafe(CONTROL_CODE)
    ).select(*columns)


def workload(results: Results) -> DataFrame:
    """Compute each analyser's monthly volume, manual entries, null values, flags and share of the monthly total."""
    columns = (
        "analyser_id",
        "analyser_name",
        "collected_at",
        "orderline_id",
        "was_entered_manually",
        "value",
        "flag",
    )
    month_total = F.sum("measurements").over(Window.partitionBy("collection_month"))
    return (
        routine_measurements(results, *columns)
        .groupBy(
            "analyser_id",
            month_start(col("collected_at")).alias("collection_month"),
            "analyser_name",
        )
        .agg(
            count("*").alias("measurements"),
            count_distinct("orderline_id").alias("line_count"),
            count_if("was_entered_manually").alias("manual_entries"),
            count_if(col("value").isNull()).alias("empty_values"),
            count("flag").alias("flagged"),
        )
        .withColumn("month_share", col("measurements") / month_total)
    )


def agreement(results: Results) -> DataFrame:
    """Summarise each analyser pair's differences on shared samples: the higher id's value minus the lower id's."""
    sample_keys = ["orderline_id", *_MEASURAND_KEYS]
    latest_values = (
        routine_measurements(
            results, *sample_keys, "analyser_id", "measurecontext_id", "value"
        )
        .dropna(subset=["parametr_name", "analyser_id", "value"])
        .groupBy(*sample_keys, "analyser_id")
        .agg(max_by("value", "measurecontext_id").alias("value"))
    )
    readings = regroup(latest_values, *sample_keys).agg(
        sort_array(collect_list(struct("analyser_id", "value"))).alias("readings")
    )
    differences = explode_item_pairs(readings, "readings").selectExpr(
        *_MEASURAND_KEYS,
        "a.analyser_id AS analyser_a",
        "b.analyser_id AS analyser_b",
        "b.value - a.value AS difference"
    )
    keys = [*_MEASURAND_KEYS, "analyser_a", "analyser_b"]
    pair_count = F.sum("occurrences")
    return (
        value_distribution(differences, keys, "difference")
        .groupBy(*keys)
        .agg(
            pair_count.alias("pairs"),
            (
                F.sum(col("difference") * col("occurrences")).cast("double")
                / pair_count
            ).alias("mean_difference"),
            median("difference").alias("median_difference"),
            F.max(F.abs("difference")).cast("double").alias("max_abs_difference"),
        )
    )


def drift(results: Results, weight: float = 0.2) -> DataFrame:
    """Compute the daily median per analyser and parameter, and its EWMA with smoothing factor ``weight``.

    The medians are computed on groups split across tasks, so smoothing only processes one row per series and date.
    """
    series_keys = ["analyser_id", *_MEASURAND_KEYS]
    measurements = (
        routine_measurements(results, *series_keys, "collected_at", "value")
        .dropna(subset=["analyser_id", "parametr_name", "collected_at"])
        .withColumn("collection_date", col("collected_at").cast("date"))
    )
    daily_series = (
        value_distribution(measurements, [*series_keys, "collection_date"], "value")
        .groupBy(*series_keys, "collection_date")
        .agg(
            F.sum("occurrences").alias("results"), median("value").alias("daily_median")
        )
        .groupBy(*series_keys)
        .agg(
            sort_array(
                collect_list(struct("collection_date", "results", "daily_median"))
            ).alias("days")
        )
    )
    medians = col("days.daily_median")
    smoothed = aggregate(
        F.slice(medians, 2, size(medians)),
        F.slice(medians, 1, 1),
        lambda acc, x: array_append(
            acc, weight * x + (1 - weight) * element_at(acc, -1)
        ),
    )
    return (
        daily_series.withColumn("smoothed", smoothed)
        .select(*series_keys, inline(arrays_zip("days", "smoothed")))
        .select(*series_keys, "days.*", "smoothed")
    )


def bias(results: Results) -> DataFrame:
    """Estimate each analyser's proportional bias per parameter, adjusted for patient mix.

    Bias is relative to the anchor, the analyser with the most results for the parameter. Log values are modelled as a
    patient effect plus an analyser effect. The patient effects are eliminated from the normal equations, and Spark
    aggregates the remaining terms into one equation per analyser, so each task only solves a small linear system.
    """
    patient_analyser_stats = (
        routine_measurements(
            results, *_MEASURAND_KEYS, "patient_pseudo_id", "analyser_id", "value"
        )
        .dropna()
        .where(col("value") > 0)
        .groupBy(*_MEASURAND_KEYS, "patient_pseudo_id", "analyser_id")
        .agg(count("*").alias("n"), F.sum(log("value")).alias("log_sum"))
    )
    patient_stats = regroup(
        patient_analyser_stats, *_MEASURAND_KEYS, "patient_pseudo_id"
    ).agg(
        F.sum("n").alias("patient_n"),
        (F.sum("log_sum") / F.sum("n")).alias("patient_mean"),
        collect_list(struct("analyser_id", "n", "log_sum")).alias("analysers"),
    )
    equations = (
        patient_stats.withColumn("own", explode("analysers"))
        .withColumn("other", explode("analysers"))
        .groupBy(
            *_MEASURAND_KEYS,
            "own.analyser_id",
            col("other.analyser_id").alias("other_id")
        )
        .agg(
            F.sum("own.n").alias("results"),
            expr("sum(own.n / patient_n * other.n)").alias("overlap"),
            expr("sum(own.log_sum - own.n * patient_mean)").alias("residual"),
        )
    )
    return equations.groupBy(*_MEASURAND_KEYS).applyInPandas(
        _solve_effects, _BIAS_SCHEMA
    )


def _solve_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one parameter's equations for the analysers connected to the anchor through shared patients."""
    analysers = equations[
        equations["analyser_id"] == equations["other_id"]
    ].sort_values("analyser_id")
    overlap = (
        equations.pivot(index="analyser_id", columns="other_id", values="overlap")
        .fillna(0.0)
        .to_numpy()
    )
    anchor_index = analysers["results"].to_numpy().argmax()
    is_connected = is_anchor = np.arange(len(analysers)) == anchor_index
    for _ in range(len(analysers)):
        is_connected = overlap[is_connected].any(axis=0)

    is_free = is_connected & ~is_anchor
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.where(is_anchor, 0.0, np.nan)
    effects[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], analysers["residual"].to_numpy()[is_free]
    )
    solved = analysers.assign(
        anchor_id=analysers["analyser_id"].iloc[anchor_index],
        bias_factor=np.exp(effects),
    )
    return solved.drop(columns=["other_id", "overlap", "residual"])
