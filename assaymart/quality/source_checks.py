"""Data quality checks for source tables: rejected rows, referential integrity, late arrivals and change history."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from assaymart.functions.labels import first_matching_label
from assaymart.functions.rules import live_strict, ready_time
from assaymart.functions.times import HOUR, elapsed, hour_ceiling, timestamp_literal
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import null_safe_join, salted_join
from assaymart.operators.series import (
    WindowFrame,
    Series,
    next_row,
    previous_row,
    total,
)
from assaymart.settings import OVERLAP
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource

# All source foreign keys as (child table, column, parent table). Each references the parent's id.
FOREIGN_KEYS = (
    (schemas.LINES, "order_id", schemas.ORDERS),
    (schemas.LINES, "assay_id", schemas.ASSAYS),
    (schemas.MEASUREMENTS, "measureorderline_id", schemas.LINES),
    (schemas.MEASUREMENTS, "measureparameter_id", schemas.PARAMETERS),
    (schemas.MEASUREMENTS, "method_id", schemas.METHODS),
    (schemas.MEASUREMENTS, "measuringunit_id", schemas.UNITS),
    (schemas.PARAMETERS, "measuringunit_id", schemas.UNITS),
    (schemas.METHODS, "analyser_id", schemas.ANALYSERS),
)


def rejected_orders(source: LabSource, window: LoadWindow) -> DataFrame:
    """Return orders not assigned to a patient, with the first matching reason and the count of non-deleted lines."""
    created_at = col("creationtimestamp")
    reason = first_matching_label(
        deleted=col("deleted"),
        deleted_unknown=col("deleted").isNull(),
        no_firstname=col("firstname").isNull(),
        no_lastname=col("lastname").isNull(),
        no_birthdate=col("birthdate").isNull(),
        no_creation_time=created_at.isNull(),
        before_start=created_at <= timestamp_literal(window.start),
        after_run=created_at > timestamp_literal(window.end),
    )
    rejected = source.orders.select(
        col("id").alias("order_id"), reason.alias("reason")
    ).dropna(subset="reason")
    line_counts = (
        source.lines.filter(live_strict())
        .groupBy("order_id")
        .agg(count("*").alias("live_lines"))
    )
    return rejected.join(line_counts, "order_id", "left").fillna(0, "live_lines")


def rejected_measurements(source: LabSource, window: LoadWindow) -> DataFrame:
    """Return rejected measurements with the first matching reason. Line-level rules are evaluated once per line."""
    orders = source.orders.selectExpr(
        "id AS order_id", "deleted <=> false AS order_is_live"
    )
    assays = source.table(schemas.ASSAYS).selectExpr(
        "id AS assay_id", "true AS has_assay"
    )
    line_reason = first_matching_label(
        line_not_live=~col("deleted").eqNullSafe(False),
        no_order=col("order_is_live").isNull(),
        order_not_live=~col("order_is_live"),
        no_assay=col("has_assay").isNull(),
        not_ready=ready_time().isNull(),
        outside_window=~window.contains(ready_time()),
    )
    line_statuses = null_safe_join(
        source.lines.join(assays, "assay_id", "left"), orders, ["order_id"], "left"
    ).select(
        col("id").alias("orderline_id"),
        struct(line_reason.alias("reason")).alias("line"),
    )
    measurements = source.measurements.withColumnsRenamed(
        {"id": "measurecontext_id", "measureorderline_id": "orderline_id"}
    )
    reason = first_matching_label(deleted=col("deleted"), no_line=col("line").isNull())
    return (
        salted_join(
            measurements, line_statuses, "orderline_id", "measurecontext_id", "left"
        )
        .select(*measurements.columns, coalesce(reason, "line.reason").alias("reason"))
        .dropna(subset="reason")
    )


def foreign_key_report(source: LabSource) -> DataFrame:
    """Count nulls, dangling references and unreferenced parent rows for each foreign key.

    Child and parent rows are counted per key in one aggregation instead of joined, so a skewed key reduces to one row.
    """
    spark = source.orders.sparkSession
    key_dfs = []
    for child_table, column, parent_table in FOREIGN_KEYS:
        label_exprs = (f"'{child_table}' AS child_table", f"'{column}' AS child_column")
        key_dfs += [
            source.table(child_table).selectExpr(
                *label_exprs, f"{column} AS value", "1 AS uses", "0 AS parents"
            ),
            source.table(parent_table).selectExpr(*label_exprs, "id", "0", "1"),
            spark.range(1, numPartitions=1).selectExpr(*label_exprs, "NULL", "0", "0"),
        ]
    reference_count = col("uses")
    is_dangling = col("value").isNotNull() & (col("parents") == 0)
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("child_table", "child_column", "value")
        .agg(F.sum("uses").alias("uses"), F.sum("parents").alias("parents"))
        .groupBy("child_table", "child_column")
        .agg(
            F.sum(reference_count).alias("child_rows"),
            F.sum(when(col("value").isNull(), reference_count).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(when(is_dangling, reference_count).otherwise(0)).alias(
                "dangling_rows"
            ),
            count_if(is_dangling).alias("dangling_ids"),
            F.sum(when(reference_count == 0, col("parents")).otherwise(0)).alias(
                "unused_parents"
            ),
        )
    )


def late_rows(source: LabSource, overlap: timedelta = OVERLAP) -> DataFrame:
    """Return late-arriving rows, which an hourly refresh first reads at least an hour after their ``load_time``.

    ``overlap_hours`` is the minimum overlap needed to load a row, and ``missed`` is true if ``overlap`` is too short.
    """
    orders = source.orders.withColumn("load_time", col("creationtimestamp"))
    lines = source.lines.withColumn("load_time", ready_time())
    line_times = lines.selectExpr(
        "id AS measureorderline_id", "load_time", "committed_at AS line_committed_at"
    )
    measurements = salted_join(
        source.measurements, line_times, "measureorderline_id", "id", "left"
    ).withColumn("committed_at", greatest("committed_at", "line_committed_at"))
    first_run = hour_ceiling(greatest("load_time", "committed_at")).alias("first_run")
    arrival_dfs = [
        df.dropna(subset="load_time").select(
            lit(table).alias("source_table"), "id", "load_time", first_run
        )
        for table, df in zip(schemas.AUDITED_TABLES, (orders, lines, measurements))
    ]
    return (
        reduce(DataFrame.union, arrival_dfs)
        .withColumn("overlap_hours", elapsed(col("load_time"), col("first_run"), HOUR))
        .filter(col("overlap_hours") >= 1)
        .withColumn("missed", col("overlap_hours") > overlap // HOUR)
    )


def version_history(source: LabSource) -> DataFrame:
    """Return the SCD Type 2 history of all measurements, with each version's validity interval and change type."""
    exprs = (
        "id AS measurecontext_id",
        "committed_at AS valid_from",
        "numericvalue",
        "deleted <=> true AS is_deleted",
    )
    prior_versions = (
        source.audit_trail(schemas.MEASUREMENTS)
        .selectExpr(*exprs, "false AS is_current")
        .distinct()
    )
    versions = prior_versions.union(
        source.measurements.selectExpr(*exprs, "true AS is_current")
    )
    series = Series.of(
        versions, ["measurecontext_id"], ["is_current", "valid_from"]
    ).running(
        version_no=total(lit(1), WindowFrame.THROUGH),
        previous=previous_row(struct("numericvalue", "is_deleted")),
        valid_to=next_row(col("valid_from")),
    )
    is_deleted = col("is_deleted")
    was_deleted = col("previous.is_deleted")
    change_kind = first_matching_label(
        insert=col("previous").isNull(),
        delete=is_deleted & ~was_deleted,
        restore=was_deleted & ~is_deleted,
        value=~col("numericvalue").eqNullSafe(col("previous.numericvalue")),
        other=lit(True),
    )
    return series.rows.select(
        "measurecontext_id",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        "numericvalue",
        col("previous.numericvalue").alias("previous_value"),
        change_kind.alias("change_kind"),
    )
