"""Link cases that belong to the same patient."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bitwise_not,
    coalesce,
    col,
    lit,
    map_keys,
    posexplode,
    size,
    struct,
    when,
)

from assaymart.functions.documents import count_flags
from assaymart.functions.times import MINUTE, SECOND, elapsed
from assaymart.mart.history import on_timeline, build_patient_series
from assaymart.mart.results import Results
from assaymart.operators.asof import aggregate_strictly_before, top_n_before
from assaymart.operators.series import (
    WindowFrame,
    Series,
    highest,
    lowest,
    previous_row,
    total,
)
from assaymart.settings import BLOOD_COUNT_CODE, CHEMISTRY_CODE, HISTORY_DEPTH
from assaymart.sources.scratch import materialize

_CASE_POSITION_COLUMNS = ("case_id", "patient_pseudo_id", "collected_at")


def previous_cases(results: Results, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Pair each case with its ``depth`` most recent strictly earlier cases and count their shared parameters."""
    cases = results.cases(*_CASE_POSITION_COLUMNS, "assay_name", panel=["flag"])
    cases = materialize(
        cases.select(
            *_CASE_POSITION_COLUMNS,
            "assay_name",
            map_keys("indices_json").alias("parameters"),
        )
    )
    return (
        top_n_before(
            build_patient_series(cases),
            "priors",
            ["case_id", "collected_at", "assay_name", "parameters"],
            depth,
        )
        .select(
            "case_id", "parameters", posexplode("priors").alias("position", "prior")
        )
        .select(
            "case_id",
            (col("position") + 1).alias("prior_rank"),
            col("prior.case_id").alias("prior_case_id"),
            col("prior.collected_at").alias("prior_collected_at"),
            col("prior.assay_name").alias("prior_assay_name"),
            size("prior.parameters").alias("prior_entries"),
            size(array_intersect("parameters", "prior.parameters")).alias(
                "shared_parameters"
            ),
        )
    )


def find_invalidated_cases(results: Results, changed_lines: DataFrame) -> DataFrame:
    """Return the cases listed in ``changed_lines.orderline_id`` and all later cases of the same patients."""
    changed_ids = changed_lines.selectExpr(
        "orderline_id AS case_id", "true AS changed"
    ).distinct()
    cases = materialize(
        results.cases(*_CASE_POSITION_COLUMNS)
        .join(changed_ids, "case_id", "left")
        .fillna(False, "changed")
    )
    change_counts = aggregate_strictly_before(
        build_patient_series(cases),
        earlier_changes=total(col("changed").cast("int"), WindowFrame.BEFORE),
    )
    return (
        change_counts.unionByName(
            cases.filter(~on_timeline()), allowMissingColumns=True
        )
        .fillna(0, "earlier_changes")
        .filter("changed OR earlier_changes > 0")
    )


def nearest_partners(
    results: Results,
    code: str = BLOOD_COUNT_CODE,
    partner_code: str = CHEMISTRY_CODE,
    tolerance: timedelta = timedelta(days=7),
) -> DataFrame:
    """Match each ``code`` case to the patient's nearest ``partner_code`` case within ``tolerance``, before or after.

    Ties are broken by the earlier collection time, then by the smallest case id.
    """
    cases = materialize(
        results.cases(*_CASE_POSITION_COLUMNS, "assay_standardcode", panel=["flag"])
        .filter(col("assay_standardcode").isin(code, partner_code))
        .select(
            *_CASE_POSITION_COLUMNS,
            (col("assay_standardcode") == code).alias("seeks"),
            count_flags(col("indices_json")).alias("flagged"),
        )
    )
    is_anchor = col("seeks")
    collected_at = col("collected_at")

    def build_candidate(tie_break: Column) -> Column:
        return when(
            ~is_anchor,
            struct("collected_at", tie_break.alias("tie_break"), "case_id", "flagged"),
        )

    # Partner cases sort before anchor cases with the same timestamp, so the backward search finds them.
    series = Series.of(
        cases.filter(on_timeline()),
        ["patient_pseudo_id"],
        ["collected_at", "seeks", "case_id"],
    ).running(
        before=highest(build_candidate(bitwise_not("case_id")), WindowFrame.BEFORE),
        after=lowest(build_candidate(col("case_id")), WindowFrame.AFTER),
    )
    after_is_nearer = col("after.collected_at") - collected_at < collected_at - col(
        "before.collected_at"
    )
    nearest = when(after_is_nearer, col("after")).otherwise(coalesce("before", "after"))
    return (
        series.rows.withColumn(
            "partner",
            when(
                F.abs(nearest["collected_at"] - collected_at) <= lit(tolerance), nearest
            ),
        )
        .unionByName(cases.filter(~on_timeline()), allowMissingColumns=True)
        .filter(is_anchor)
        .select(
            "case_id",
            "patient_pseudo_id",
            col("partner.case_id").alias("partner_case_id"),
            elapsed(collected_at, col("partner.collected_at"), SECOND).alias(
                "offset_seconds"
            ),
            col("partner.flagged").alias("partner_flagged"),
        )
    )


def repeated_tests(
    results: Results, within: timedelta = timedelta(days=3)
) -> DataFrame:
    """Return cases collected at most ``within`` after the patient's previous case with the same assay code."""
    columns = (*_CASE_POSITION_COLUMNS, "assay_standardcode", "order_id")
    cases = results.cases(*columns, panel=["flag"]).dropna(subset="assay_standardcode")
    cases = materialize(
        cases.select(
            *columns, (count_flags(col("indices_json")) == 0).alias("is_normal")
        )
    )
    previous = previous_row(struct("case_id", "collected_at", "order_id", "is_normal"))
    collected_at = col("collected_at")
    previous_collected_at = col("previous.collected_at")
    return (
        build_patient_series(cases, "assay_standardcode")
        .running(previous=previous)
        .rows.filter(collected_at - previous_collected_at <= lit(within))
        .select(
            "case_id",
            "patient_pseudo_id",
            "assay_standardcode",
            col("previous.case_id").alias("previous_case_id"),
            elapsed(previous_collected_at, collected_at, MINUTE).alias("gap_minutes"),
            (col("order_id") == col("previous.order_id")).alias("same_order"),
            col("previous.is_normal").alias("previous_normal"),
        )
    )
