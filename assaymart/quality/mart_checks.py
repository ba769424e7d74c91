"""Consistency checks for an incrementally loaded mart, whose tables can drift because a refresh never deletes rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit

from assaymart.mart.history import compare_with_stored_history
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    CASES,
    HISTORIES,
    MEASUREMENTS,
    ORDER_MAP,
    PATIENT_ORDERS,
    PATIENTS,
    UPDATED_AT,
)
from assaymart.operators.joins import null_safe_join
from assaymart.sources.scratch import materialize


def find_inconsistencies(mart: Mart) -> DataFrame:
    """Return one row per violation, with the check name, the offending key and the ``offenders`` count.

    * ``shared_pseudonym``: multiple patients have the same pseudonym.
    * ``mixed_line``: the measurements of an order line differ in order, patient, collection time or assay.
    * ``stale_patient``: the pseudonym on an order's measurements differs from the one in the order map.
    * ``unmapped_order``: an order has measurements but no row in the order map.
    * ``orphan_patient``: no order is mapped to a patient's pseudonym.
    """
    patients = mart.read(PATIENTS)
    order_map = mart.read(ORDER_MAP).selectExpr(
        "order_id", "patient_pseudo_id AS mapped_pseudo_id"
    )
    line_headers = materialize(
        mart.read(MEASUREMENTS)
        .groupBy(
            "orderline_id",
            "order_id",
            "patient_pseudo_id",
            "collected_at",
            "assay_name",
            "assay_standardcode",
        )
        .agg(count("*").alias("measurements"))
    )
    is_stale = expr("NOT patient_pseudo_id <=> mapped_pseudo_id")
    is_unmapped = isnull("mapped_pseudo_id")
    joined = null_safe_join(
        line_headers.select("order_id", "patient_pseudo_id", "measurements"),
        order_map,
        ["order_id"],
        "left",
    )
    mismatches = materialize(joined.filter(is_stale | is_unmapped))
    mapped_pseudonyms = order_map.select(
        col("mapped_pseudo_id").alias("patient_pseudo_id")
    ).distinct()
    orphans = patients.join(mapped_pseudonyms, "patient_pseudo_id", "left_anti")
    violations = {
        "shared_pseudonym": patients.groupBy("patient_pseudo_id")
        .count()
        .filter("count > 1"),
        "mixed_line": line_headers.groupBy("orderline_id").count().filter("count > 1"),
        "stale_patient": mismatches.filter(is_stale)
        .groupBy("order_id")
        .sum("measurements"),
        "unmapped_order": mismatches.filter(is_unmapped)
        .groupBy("order_id")
        .sum("measurements"),
        "orphan_patient": orphans.select("natural_key_hash", "orders_matched_count"),
    }
    check_results = [
        df.toDF("row_key", "offenders").select(
            lit(check_name).alias("check_name"),
            col("row_key").cast("string"),
            "offenders",
        )
        for check_name, df in violations.items()
    ]
    return reduce(DataFrame.union, check_results)


def find_disputed_orders(mart: Mart, current_pseudonyms: DataFrame) -> DataFrame:
    """Return orders linked to multiple patients, flagging those whose mapped and current pseudonyms do not match.

    ``current_pseudonyms`` contains the ``order_id`` and ``patient_pseudo_id`` that a full reload would produce.
    """
    patient_counts = (
        mart.read(PATIENT_ORDERS)
        .groupBy("order_id")
        .agg(count("*").cast("int").alias("claimants"))
    )
    order_map = mart.read(ORDER_MAP).selectExpr(
        "order_id", "patient_pseudo_id AS mapped_pseudo_id"
    )
    current_map = current_pseudonyms.selectExpr(
        "order_id", "patient_pseudo_id AS current_pseudo_id"
    )
    return (
        patient_counts.filter(col("claimants") > 1)
        .join(order_map, "order_id", "left")
        .join(current_map, "order_id", "left")
        .withColumn(
            "misassigned",
            coalesce(col("current_pseudo_id") != col("mapped_pseudo_id"), lit(True)),
        )
    )


def find_stale_histories(mart: Mart) -> DataFrame:
    """Return cases whose stored history differs from the history recomputed from the stored cases.

    A refresh only updates the cases that follow a changed case's new position. If it moved to another patient or a
    later time, its former successors still include it. ``deltas_differ`` means their delta check is also wrong.
    """
    histories = compare_with_stored_history(mart.read(CASES), mart.read(HISTORIES))
    return histories.filter("history_differs").select(
        "case_id", "patient_pseudo_id", "collected_at", "deltas_differ"
    )


def find_unretracted_measurements(mart: Mart, rejected: DataFrame) -> DataFrame:
    """Return stored measurements that a load would now reject, given the source's rejected measurements.

    A refresh never deletes rows, so a withdrawn result remains until deletions are applied or the mart is rebuilt.
    """
    stored = mart.read(MEASUREMENTS).select(
        "measurecontext_id",
        "orderline_id",
        "patient_pseudo_id",
        "parametr_name",
        "value",
        UPDATED_AT,
    )
    return stored.join(
        rejected.select("measurecontext_id", "reason"), "measurecontext_id"
    )
