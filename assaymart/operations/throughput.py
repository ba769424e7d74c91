"""Turnaround time and backlog metrics for order lines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from assaymart.functions.times import MINUTE, elapsed, month_start
from assaymart.mart.measurements import select_assays, live_lines, get_live_orders
from assaymart.operators.distributions import value_distribution, percentile
from assaymart.operators.joins import null_safe_join
from assaymart.sources.lab import LabSource


def get_active_lines(source: LabSource) -> DataFrame:
    """Return the live lines of live orders, with ``created_at``, ``collected_at`` and ``ready_at``."""
    return null_safe_join(
        live_lines(source.lines), get_live_orders(source.orders), ["order_id"]
    )


def compute_turnaround(source: LabSource) -> DataFrame:
    """Compute the median, 90th percentile and maximum minutes from collection to result, per assay and month.

    Lines that were ready before collection are counted as ``negative_lines`` and excluded from these statistics.
    """
    collected_at = col("collected_at")
    ready_at = col("ready_at")
    is_negative = col("is_negative")
    lines = (
        get_active_lines(source)
        .withColumn("ready_month", month_start(ready_at))
        .withColumn("is_negative", ready_at < collected_at)
        .withColumn("minutes", elapsed(collected_at, ready_at, MINUTE))
    )
    distribution = (
        value_distribution(lines, ["assay_id", "ready_month", "is_negative"], "minutes")
        .withColumn("minutes", when(~is_negative, col("minutes")))
        .join(select_assays(source), "assay_id", "left")
    )
    return distribution.groupBy("assay_id", "ready_month", "assay_name").agg(
        F.sum("occurrences").alias("line_count"),
        F.sum(when(is_negative, col("occurrences")).otherwise(0)).alias(
            "negative_lines"
        ),
        percentile("minutes", 50).alias("median_minutes"),
        percentile("minutes", 90).alias("p90_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def compute_backlog(source: LabSource, first_date: date, last_date: date) -> DataFrame:
    """Count each assay's open lines at each midnight, and those that are overdue (more than a day old).

    Lines with the same date range are pre-aggregated before the range is exploded, so the number of exploded rows
    is bounded by the number of distinct ranges rather than the number of lines.
    """
    created_at = col("created_at")
    open_intervals = (
        get_active_lines(source)
        .dropna(subset="created_at")
        .withColumn(
            "open_from", greatest(_date_before(created_at) + 1, lit(first_date))
        )
        .withColumn("open_until", least(_date_before(col("ready_at")), lit(last_date)))
        .withColumn(
            "overdue_from", greatest(created_at.cast("date") + 2, lit(first_date))
        )
        .filter("open_from <= open_until")
        .groupBy("assay_id", "open_from", "open_until", "overdue_from")
        .agg(count("*").alias("lines"), F.min(created_at).alias("created_at"))
    )
    is_overdue = col("backlog_date") >= col("overdue_from")
    return (
        open_intervals.withColumn(
            "backlog_date", explode(sequence("open_from", "open_until"))
        )
        .groupBy("backlog_date", "assay_id")
        .agg(
            F.sum("lines").alias("open_lines"),
            F.sum(when(is_overdue, col("lines")).otherwise(0)).alias("overdue_lines"),
            F.min(created_at).alias("oldest_created_at"),
        )
    )


def _date_before(timestamp: Column) -> Column:
    """Return the date of the last midnight strictly before ``timestamp``."""
    return (timestamp - lit(timedelta.resolution)).cast("date")
