"""Streaming jobs that track on-time order fulfilment and sessionize orders into patient visits."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit
from pyspark.sql.streaming import DataStreamWriter

from assaymart.functions.times import elapsed, timestamp_literal
from assaymart.mart.log import Load
from assaymart.mart.measurements import live_lines, get_live_orders
from assaymart.mart.patients import pseudonymized_orders
from assaymart.mart.store import Mart
from assaymart.mart.tables import UPDATED_AT, Table
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import BatchKeyFilter, null_safe_join
from assaymart.session import run_concurrently
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource
from assaymart.streaming.running import into_mart

RESULT_DEADLINE = timedelta(hours=24)
WATCHED_ORDERS = Table(
    "watched_order",
    ("order_id",),
    {"order_id": "bigint", "created_at": "timestamp_ntz"},
)
_LINE_COLUMNS = {
    "orderline_id": "bigint",
    "order_id": "bigint",
    "ready_at": "timestamp_ntz",
}
FINISHED_LINES = Table("finished_line", ("orderline_id",), _LINE_COLUMNS)
TIMELY_LINES = Table("timely_line", ("orderline_id",), _LINE_COLUMNS)

VISIT_GAP = timedelta(hours=72)
VISIT_ORDERS = Table(
    "visit_order",
    key=("order_id",),
    columns={
        "order_id": "bigint",
        "patient_pseudo_id": "string",
        "created_at": "timestamp_ntz",
    },
    frozen=("patient_pseudo_id", "created_at"),
)
VISIT_PARTS = Table(
    "visit_part",
    key=("patient_pseudo_id", "period"),
    columns={
        "patient_pseudo_id": "string",
        "period": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "order_count": "bigint",
        "first_order_id": "bigint",
    },
)


def join_orders_to_lines(
    orders: DataFrame, lines: DataFrame, mart: Mart
) -> DataStreamWriter:
    """Join the order and order line streams, whichever side arrives first, for :func:`read_order_fulfilment`.

    A stream-stream join without a watermark would keep both streams in the state store indefinitely. Instead, both
    are persisted as tables, and each batch joins only the rows for its affected orders.
    """
    events_df = (
        get_live_orders(orders)
        .dropna(subset="created_at")
        .select(*WATCHED_ORDERS.columns)
    )
    events_df = events_df.unionByName(
        live_lines(lines).select(*_LINE_COLUMNS).dropna(), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, batch_time: datetime) -> None:
        def upsert_table(table: Table) -> Load:
            return mart.merge(
                table,
                batch_df.select(*table.columns)
                .dropna()
                .dropDuplicates(list(table.key)),
                batch_time,
            )

        mart.log.commit(
            run_concurrently(mart.spark, upsert_table, [WATCHED_ORDERS, FINISHED_LINES])
        )
        order_filter = BatchKeyFilter(batch_df, "order_id")
        affected_lines = mart.read_around(FINISHED_LINES, order_filter, "order_id")
        affected_orders = mart.read_around(WATCHED_ORDERS, order_filter, "order_id")
        turnaround_time = col("ready_at") - col("created_at")
        timely_lines = null_safe_join(
            affected_lines, affected_orders.drop(UPDATED_AT), ["order_id"]
        ).filter(turnaround_time.between(lit(timedelta(0)), lit(RESULT_DEADLINE)))
        mart.log.commit(
            [
                mart.merge(
                    TIMELY_LINES,
                    timely_lines,
                    batch_time,
                    BatchKeyFilter(affected_lines, "orderline_id"),
                )
            ]
        )

    return into_mart(events_df, mart, process_batch)


def read_order_fulfilment(mart: Mart) -> DataFrame:
    """Return each order joined to its on-time lines, or as a single ``overdue`` row if it has none."""
    orders, lines = (
        mart.read(table).drop(UPDATED_AT) for table in (WATCHED_ORDERS, TIMELY_LINES)
    )
    # Use two joins, because Spark cannot split a skewed partition on the nullable side of an outer join.
    overdue_orders = orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return (
        null_safe_join(lines, orders, ["order_id"])
        .unionByName(overdue_orders, allowMissingColumns=True)
        .selectExpr(
            "order_id",
            "orderline_id",
            "created_at",
            "ready_at",
            "orderline_id IS NULL AS overdue",
        )
    )


def track_visits(
    orders: DataFrame, source: LabSource, mart: Mart, window: LoadWindow
) -> DataStreamWriter:
    """Pre-aggregate each patient's orders into tumbling windows of length ``VISIT_GAP``, for :func:`visits`.

    Orders in the same window always belong to the same visit, so a late order updates one row even if it merges
    visits, and even the busiest patient has only one row per window. Previously processed orders are skipped.
    """
    source.require_salt()

    def process_batch(batch_df: DataFrame, batch_time: datetime) -> None:
        incoming_df = pseudonymized_orders(
            source.replacing({schemas.ORDERS: batch_df}), window
        )
        incoming_df = incoming_df.withColumnRenamed(
            "creationtimestamp", "created_at"
        ).select(*VISIT_ORDERS.columns)
        new_orders_load = mart.merge(
            VISIT_ORDERS,
            incoming_df.distinct(),
            batch_time,
            BatchKeyFilter(batch_df, "id"),
        )
        new_parts = mart.read_load(VISIT_ORDERS, new_orders_load).select(
            "patient_pseudo_id",
            elapsed(
                timestamp_literal(datetime.min), col("created_at"), VISIT_GAP
            ).alias("period"),
            col("created_at").alias("started_at"),
            col("created_at").alias("ended_at"),
            lit(1).alias("order_count"),
            col("order_id").alias("first_order_id"),
        )
        patient_filter = BatchKeyFilter(new_parts, "patient_pseudo_id")
        existing_parts = mart.read_around(
            VISIT_PARTS, patient_filter, "patient_pseudo_id"
        ).drop(UPDATED_AT)
        merged_parts = _merge_visit_summaries(
            existing_parts.unionByName(new_parts), "period"
        )
        mart.log.commit(
            [
                new_orders_load,
                mart.merge(VISIT_PARTS, merged_parts, batch_time, patient_filter),
            ]
        )

    return into_mart(orders, mart, process_batch)


def visits(mart: Mart) -> DataFrame:
    """Sessionize each patient's orders into visits in which consecutive orders are at most ``VISIT_GAP`` apart."""
    patient_window = Window.partitionBy("patient_pseudo_id").orderBy("period")
    follows_gap = col("started_at") - lag("ended_at").over(patient_window) > lit(
        VISIT_GAP
    )
    parts = mart.read(VISIT_PARTS).withColumn("follows_gap", follows_gap)
    return _merge_visit_summaries(
        parts.withColumn("visit", count_if("follows_gap").over(patient_window)), "visit"
    ).drop("visit")


def _merge_visit_summaries(parts: DataFrame, group_key: str) -> DataFrame:
    return parts.groupBy("patient_pseudo_id", group_key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("order_count").alias("order_count"),
        F.min("first_order_id").alias("first_order_id"),
    )
