"""Approximate distinct patient counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from assaymart.functions.rules import finding
from assaymart.functions.times import month_start
from assaymart.mart.results import Results
from assaymart.operators.pairs import explode_item_pairs
from assaymart.sources.scratch import materialize

# Sketches have 2**14 buckets, which gives a standard error below 1 percent.
SKETCH_BITS = 14


def patients_by_assay_and_month(results: Results) -> DataFrame:
    """Count cases and estimate distinct patients per assay code and month.

    A null key marks a total over all codes or all months. Cases are sketched once, and totals merge those sketches.
    """
    monthly_sketches = (
        results.cases("patient_pseudo_id", "collected_at", "assay_standardcode")
        .dropna()
        .groupBy(
            "assay_standardcode",
            month_start(col("collected_at")).alias("collection_month"),
        )
        .agg(
            count("*").alias("cases"),
            hll_sketch_agg("patient_pseudo_id", SKETCH_BITS).alias("sketch"),
        )
    )
    return monthly_sketches.cube("assay_standardcode", "collection_month").agg(
        F.sum("cases").alias("cases"),
        _estimate_union_size(col("sketch")).alias("patients"),
    )


def build_daily_summaries(orders: DataFrame) -> DataFrame:
    """Aggregate identified orders into a daily order count and an HLL sketch of patients."""
    return orders.groupBy(col("creationtimestamp").cast("date").alias("day")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg("natural_key_hash", SKETCH_BITS).alias("sketch"),
    )


def estimate_active_patients(
    summaries: DataFrame, window_days: Sequence[int] = (7, 30, 365)
) -> DataFrame:
    """Estimate distinct patients over trailing windows ending on each day from :func:`build_daily_summaries`."""
    day = col("day")
    days_ago = datediff("activity_date", "day")
    window_dates = summaries.select(
        day, explode(sequence(day, day + (max(window_days) - 1))).alias("activity_date")
    )
    return (
        window_dates.join(
            summaries.selectExpr("day AS activity_date", "order_count"), "activity_date"
        )
        .join(summaries.select("day", "sketch"), "day")
        .groupBy("activity_date", "order_count")
        .agg(
            *(
                _estimate_union_size(when(days_ago < days, col("sketch"))).alias(
                    f"patients_{days}d"
                )
                for days in window_days
            )
        )
    )


def cohort_overlaps(results: Results) -> DataFrame:
    """Estimate, for each pair of findings, how many patients ever had either and how many ever had both."""
    cohorts = materialize(
        results.entries("patient_pseudo_id", "parametr_name", "flag")
        .dropna()
        .groupBy(finding(col("parametr_name"), col("flag")).alias("finding"))
        .agg(theta_sketch_agg("patient_pseudo_id", SKETCH_BITS).alias("sketch"))
    )
    pairs = explode_item_pairs(
        cohorts.agg(sort_array(collect_list("finding")).alias("findings")), "findings"
    )
    return (
        pairs.join(cohorts.toDF("a", "sketch_a"), "a")
        .join(cohorts.toDF("b", "sketch_b"), "b")
        .select(
            col("a").alias("finding_a"),
            col("b").alias("finding_b"),
            theta_sketch_estimate(
                theta_union("sketch_a", "sketch_b", SKETCH_BITS)
            ).alias("either_patients"),
            theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
                "both_patients"
            ),
        )
    )


def _estimate_union_size(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
