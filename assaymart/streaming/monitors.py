"""Streaming metrics for laboratory output.

These aggregations have no watermark. Their state holds one row per time window and catalogue item, so it grows with
the time range covered rather than with the number of input rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, window
from pyspark.sql.streaming import DataStreamWriter

from assaymart.functions.rules import live_strict, ready_time
from assaymart.functions.times import hour_start
from assaymart.mart.measurements import attach_method, select_active_measurements
from assaymart.mart.store import Mart
from assaymart.mart.tables import Table
from assaymart.settings import OVERLAP
from assaymart.sources.lab import LabSource
from assaymart.streaming.running import upsert_aggregates

HOURLY_THROUGHPUT = Table(
    "hourly_throughput",
    key=("hour_start", "assay_id"),
    columns={
        "hour_start": "timestamp_ntz",
        "assay_id": "bigint",
        "line_count": "bigint",
        "validated_lines": "bigint",
        "late_lines": "bigint",
        "last_commit_at": "timestamp_ntz",
    },
)

SHIFT = timedelta(hours=6)
ANALYSER_SHIFTS = Table(
    "analyser_shift",
    key=("shift_start", "analyser_id", "measureparameter_id"),
    columns={
        "shift_start": "timestamp_ntz",
        "analyser_id": "bigint",
        "measureparameter_id": "bigint",
        "results": "bigint",
        "value_sum": "decimal(28,6)",
        "flagged": "bigint",
    },
)


def count_finished_lines(lines: DataFrame, mart: Mart) -> DataStreamWriter:
    """Count active order lines by ready hour and assay, plus those whose commit lag exceeds the load overlap."""
    counts_df = (
        lines.filter(live_strict() & ready_time().isNotNull())
        .groupBy(hour_start(ready_time()).alias("hour_start"), "assay_id")
        .agg(
            count("*").alias("line_count"),
            count("techvalidated_at").alias("validated_lines"),
            count_if(col("committed_at") - ready_time() > lit(OVERLAP)).alias(
                "late_lines"
            ),
            F.max("committed_at").alias("last_commit_at"),
        )
    )
    return upsert_aggregates(counts_df, mart, HOURLY_THROUGHPUT)


def sum_analyser_shifts(
    measurements: DataFrame, source: LabSource, mart: Mart
) -> DataStreamWriter:
    """Sum values by analyser, parameter and six-hour tumbling window on commit time, for :func:`sliding_means`."""
    shift_window = window("committed_at", f"{SHIFT.total_seconds():.0f} seconds")
    totals_df = (
        attach_method(source, select_active_measurements(measurements, "committed_at"))
        .dropna(subset=["value", "measureparameter_id", "analyser_id"])
        .groupBy(
            shift_window["start"].alias("shift_start"),
            "analyser_id",
            "measureparameter_id",
        )
        .agg(
            count("*").alias("results"),
            F.sum("value").alias("value_sum"),
            count_if(col("lessflag") | col("moreflag")).alias("flagged"),
        )
    )
    return upsert_aggregates(totals_df, mart, ANALYSER_SHIFTS)


def sliding_means(
    mart: Mart, window_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute means and flag counts over sliding windows that advance by one shift.

    Windows are rolled up from the stored shift aggregates, so the stream processes each measurement once rather than
    once per overlapping window.
    """
    shift_start = col("shift_start")
    window_starts = array(
        *(
            shift_start - lit(SHIFT * offset)
            for offset in range(window_duration // SHIFT)
        )
    )
    return (
        mart.read(ANALYSER_SHIFTS)
        .withColumn("period_start", explode(window_starts))
        .groupBy("period_start", "analyser_id", "measureparameter_id")
        .agg(
            F.sum("results").alias("results"),
            (F.sum("value_sum").cast("double") / F.sum("results")).alias("mean_value"),
            F.sum("flagged").alias("flagged"),
        )
    )
