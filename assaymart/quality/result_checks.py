"""Data quality checks for results: panel contents, missing values, reruns and inconsistent flags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    map_contains_key,
    map_keys,
    max_by,
    min_by,
    posexplode,
    size,
    when,
)

from assaymart.functions.documents import get_panel_value
from assaymart.functions.labels import first_matching_label
from assaymart.functions.rules import abnormal_flag
from assaymart.mart.results import Results
from assaymart.operators.joins import null_safe_join
from assaymart.sources.scratch import materialize


def panel_catalogue(results: Results) -> DataFrame:
    """Profile panel parameters by assay and unit, including the number of distinct units per parameter."""
    group_keys = ("assay_standardcode", "parametr_name", "unit")
    parameter_stats = (
        results.entries(*group_keys, "value")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("entries"),
            count_if(col("value").isNull()).alias("null_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    distinct_units = collect_set("unit").over(Window.partitionBy("parametr_name"))
    return parameter_stats.withColumn(
        "units_of_parameter", size(distinct_units).cast("long")
    )


def missing_results(results: Results, expected_percent: int = 90) -> DataFrame:
    """Return each case's absent or null parameters that occur in at least ``expected_percent`` of its assay's cases."""
    cases = materialize(results.cases("case_id", "assay_id", panel=["value"]))
    parameter_name = col("parametr_name")
    panel = col("indices_json")
    # Each case has exactly one entry at position 0, so counting those gives the cases per assay in the same pass.
    assay_case_count = F.sum("first_entries").over(Window.partitionBy("assay_id"))
    expected_parameters = (
        cases.select(
            "assay_id", posexplode(map_keys(panel)).alias("position", "parametr_name")
        )
        .groupBy("assay_id", "parametr_name")
        .agg(
            count("*").alias("entries"),
            count_if(col("position") == 0).alias("first_entries"),
        )
        .withColumn("assay_cases", assay_case_count)
        .filter(col("entries") * 100 >= col("assay_cases") * expected_percent)
        .groupBy("assay_id")
        .agg(collect_list(parameter_name).alias("expected"))
    )
    problem = when(map_contains_key(panel, parameter_name), "null_value").otherwise(
        "absent"
    )
    return (
        null_safe_join(cases, expected_parameters, ["assay_id"])
        .withColumn("parametr_name", explode("expected"))
        .filter(get_panel_value(panel, parameter_name).isNull())
        .select("case_id", "parametr_name", "assay_id", problem.alias("problem"))
    )


def hidden_reruns(results: Results) -> DataFrame:
    """Return parameters measured more than once in an order line, with the value retained in the panel."""
    group_keys = ("orderline_id", "parametr_name")
    return (
        results.measurements(*group_keys, "measurecontext_id", "value")
        .dropna(subset="parametr_name")
        .groupBy(*group_keys, "value")
        .agg(
            count("*").alias("rows"),
            F.min("measurecontext_id").alias("first_id"),
            F.max("measurecontext_id").alias("last_id"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("measurements"),
            F.max("last_id").alias("kept_id"),
            max_by("value", "last_id").alias("kept_value"),
            min_by("value", "first_id").alias("first_value"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("measurements") > 1)
    )


def contradicted_flags(results: Results) -> DataFrame:
    """Return measurements with an inverted reference range or a flag inconsistent with their value and range."""
    value = col("value")
    ref_min = col("ref_min")
    ref_max = col("ref_max")
    flag = col("flag")
    expected_flag = col("expected_flag")
    problem = first_matching_label(
        inverted_range=ref_min > ref_max,
        missing_flag=flag.isNull() & expected_flag.isNotNull(),
        spurious_flag=flag.isNotNull() & expected_flag.isNull(),
        opposite_flag=flag != expected_flag,
    )
    return (
        results.measurements(
            "measurecontext_id", "parametr_name", "value", "ref_min", "ref_max", "flag"
        )
        .filter(value.isNotNull() & (ref_min.isNotNull() | ref_max.isNotNull()))
        .withColumn("expected_flag", abnormal_flag(value < ref_min, value > ref_max))
        .withColumn("problem", problem)
        .dropna(subset="problem")
    )
