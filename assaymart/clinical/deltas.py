"""Delta checks: how much a result changed since the patient's previous result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    map_contains_key,
    struct,
    to_json,
)

from assaymart.clinical.courses import get_complete_results
from assaymart.functions.documents import JSON_OPTIONS, collect_panel
from assaymart.functions.numbers import is_plain_number, parse_value, percent_change
from assaymart.functions.times import HOUR, elapsed
from assaymart.mart.cases import get_latest_measurements, filter_named_measurements
from assaymart.mart.history import history_summary, build_patient_series, with_history
from assaymart.mart.results import Results
from assaymart.operators.asof import latest_before
from assaymart.operators.distributions import value_distribution, percentile
from assaymart.operators.grouping import regroup
from assaymart.operators.joins import null_safe_join
from assaymart.sources.scratch import materialize

_TEXT_PANEL_TYPE = "map<string, struct<value: string>>"


def same_unit_deltas(results: Results) -> DataFrame:
    """Compute the change from the patient's previous result of the same parameter and unit, with no lookback limit."""
    series = build_patient_series(
        materialize(get_complete_results(results, "unit")), "parametr_name", "unit"
    )
    return (
        latest_before(series, "previous", ["case_id", "collected_at", "value"])
        .dropna(subset="previous")
        .select(
            "case_id",
            "parametr_name",
            "unit",
            "value",
            col("previous.case_id").alias("previous_case_id"),
            col("previous.value").alias("previous_value"),
            elapsed(col("previous.collected_at"), col("collected_at"), HOUR).alias(
                "gap_hours"
            ),
            percent_change(col("value"), col("previous.value")).alias("delta_pct"),
        )
    )


def unusual_deltas(results: Results, percent: int = 95) -> DataFrame:
    """Return deltas whose magnitude exceeds ``limit_pct``, the given percentile of the parameter's absolute deltas."""
    cases = materialize(
        results.cases("case_id", "patient_pseudo_id", "collected_at", panel=["value"])
    )
    deltas = materialize(
        with_history(cases, depth=1)
        .select(
            "case_id",
            explode("delta_check").alias("delta_key", "delta_pct"),
            history_summary()["previous_at"].alias("previous_at"),
            "patient_pseudo_id",
            "collected_at",
        )
        .dropna(subset="delta_pct")
    ).withColumn("size", F.abs("delta_pct"))
    distribution = value_distribution(deltas, ["delta_key"], "size")
    thresholds = distribution.groupBy("delta_key").agg(
        percentile("size", percent).alias("limit_pct")
    )
    return (
        null_safe_join(deltas, thresholds, ["delta_key"])
        .filter(col("size") > col("limit_pct"))
        .select(
            "case_id",
            "delta_key",
            "delta_pct",
            "limit_pct",
            "previous_at",
            "patient_pseudo_id",
            "collected_at",
        )
    )


def text_panels(results: Results) -> DataFrame:
    """Return each case with its ``panel`` serialized as JSON. Non-numeric results fall back to their status text."""
    case_keys = ("orderline_id", "patient_pseudo_id", "collected_at")
    measurements = results.measurements(
        *case_keys,
        "measurecontext_id",
        "parametr_name",
        "value",
        "resultrefcharstatus_raw"
    )
    entries = get_latest_measurements(filter_named_measurements(measurements))
    value_text = coalesce(col("value").cast("string"), "resultrefcharstatus_raw").alias(
        "value"
    )
    panel = to_json(
        collect_panel(col("parametr_name"), struct(value_text)), JSON_OPTIONS
    )
    return (
        regroup(entries, *case_keys)
        .agg(panel.alias("panel"))
        .withColumnRenamed("orderline_id", "case_id")
    )


def compute_deltas_from_json(cases: DataFrame) -> DataFrame:
    """Run the delta check on stored cases whose ``panel`` is a JSON string. Only plain numbers are compared."""
    parsed = cases.withColumn(
        "panel", from_json("panel", _TEXT_PANEL_TYPE, {"mode": "FAILFAST"})
    )
    parameter = col("parametr_name")
    current = col("current_text")
    previous = col("previous_text")
    return (
        latest_before(build_patient_series(parsed), "before", ["panel"])
        .selectExpr(
            "case_id",
            "before.panel AS earlier",
            "explode_outer(panel) AS (parametr_name, result)",
        )
        .filter(map_contains_key("earlier", parameter))
        .select(
            "case_id",
            parameter,
            col("result.value").alias("current_text"),
            col("earlier")[parameter]["value"].alias("previous_text"),
        )
        .withColumn("comparable", is_plain_number(current) & is_plain_number(previous))
        .withColumns(
            {"current": parse_value(current), "previous": parse_value(previous)}
        )
        .withColumn("delta_pct", percent_change(col("current"), col("previous")))
        .drop("current", "previous")
    )
