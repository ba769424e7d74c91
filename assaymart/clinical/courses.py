"""Time series reports per patient and parameter."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    datediff,
    lit,
    regr_slope,
    struct,
    when,
)

from assaymart.functions.labels import first_matching_label
from assaymart.functions.numbers import precise_mean
from assaymart.functions.times import DAY, HOUR, elapsed, timestamp_literal
from assaymart.mart.history import on_timeline, build_patient_series
from assaymart.mart.results import Results
from assaymart.operators.asof import latest_before
from assaymart.operators.grouping import repartition_by_keys, estimate_task_count
from assaymart.operators.series import (
    WindowFrame,
    Series,
    nearest,
    next_row,
    previous_row,
)
from assaymart.operators.trailing import trailing_statistics
from assaymart.settings import EXTRACT_TIME
from assaymart.sources.scratch import materialize

_SERIES_KEYS = ("patient_pseudo_id", "parametr_name")


def get_complete_results(results: Results, *extra_columns: str) -> DataFrame:
    """Return panel entries with a non-null patient, collection time and value."""
    entries = results.entries(
        *_SERIES_KEYS, "case_id", "collected_at", "value", *extra_columns
    )
    return entries.filter(on_timeline() & col("value").isNotNull())


def latest_values(results: Results) -> DataFrame:
    """Return each patient's most recent result for every parameter, across all assays."""
    return (
        get_complete_results(results, "unit", "flag")
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.max(struct("collected_at", "case_id", "value", "unit", "flag")).alias(
                "latest"
            ),
            count("*").alias("results"),
            F.min("collected_at").alias("first_at"),
        )
        .select(
            *_SERIES_KEYS,
            *(
                f"latest.{name}"
                for name in ("case_id", "collected_at", "value", "unit", "flag")
            ),
            "results",
            "first_at",
        )
    )


def trends(results: Results) -> DataFrame:
    """Compute the least-squares slope per day for each patient, parameter and unit with three or more dates."""
    # Offsets from a recent timestamp are small enough to be represented exactly as doubles.
    origin = timestamp_literal(EXTRACT_TIME)
    offset = elapsed(origin, col("collected_at"), timedelta.resolution).cast("double")
    day = datediff(col("collected_at").cast("date"), origin.cast("date")).cast(
        "decimal(8,0)"
    )
    # The sum of (day - min_day) * (max_day - day) is positive if and only if a third date lies between the two.
    # Its expanded form avoids the second shuffle that counting distinct dates would need.
    min_day, max_day = F.min(day), F.max(day)
    has_third_date = (min_day + max_day) * F.sum(day) > F.sum(day * day) + count(
        "*"
    ) * min_day * max_day
    entries = get_complete_results(results, "unit")
    group_keys = (*_SERIES_KEYS, "unit")
    # Repartition first: a series is spread across tasks, so partial aggregation would only fill a hash table in each.
    return (
        repartition_by_keys(
            entries,
            group_keys,
            estimate_task_count(entries.sparkSession, results.most_rows()),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("results"),
            F.min("collected_at").alias("first_at"),
            F.max("collected_at").alias("last_at"),
            precise_mean(col("value")).alias("mean_value"),
            (
                regr_slope(col("value").cast("double"), offset)
                * (DAY / timedelta.resolution)
            ).alias("slope_per_day"),
            has_third_date.alias("has_third_date"),
        )
        .filter("has_third_date")
        .drop("has_third_date")
    )


def episodes(results: Results) -> DataFrame:
    """Find runs of two or more consecutive results with the same abnormal flag, per patient and parameter."""
    flag = col("flag")
    collected_at = col("collected_at")
    is_episode_start = ~flag.eqNullSafe(col("previous.flag"))
    entries = (
        build_patient_series(
            materialize(get_complete_results(results, "flag").drop("value")),
            "parametr_name",
        )
        .running(previous=previous_row(struct("flag")), next_at=next_row(collected_at))
        .running(
            first_case_id=nearest(
                when(is_episode_start, col("case_id")), WindowFrame.THROUGH
            )
        )
        .rows
    )
    return (
        entries.filter(flag.isNotNull())
        .groupBy("first_case_id", "parametr_name", "patient_pseudo_id", "flag")
        .agg(
            F.min(collected_at).alias("started_at"),
            F.max(collected_at).alias("last_at"),
            count("*").alias("results"),
            when(count("next_at") == count("*"), F.max("next_at")).alias("ended_at"),
        )
        .filter(col("results") > 1)
    )


def followups(results: Results, within: timedelta = timedelta(days=30)) -> DataFrame:
    """Match each flagged result to its first strictly later retest ``within`` a period, and classify the outcome."""
    # Reverse the sort order so that a backward as-of lookup finds the next result.
    reversed_time = elapsed(
        col("collected_at"), timestamp_literal(EXTRACT_TIME), timedelta.resolution
    )
    entries = materialize(get_complete_results(results, "flag")).withColumns(
        {"countdown": reversed_time, "reversed_id": bitwise_not("case_id")}
    )
    series = Series.of(entries, _SERIES_KEYS, ["countdown", "reversed_id"])
    collected_at = col("collected_at")
    retest_at = col("retest.collected_at")
    retest_flag = col("retest.flag")
    outcome = first_matching_label(
        not_retested=col("retest").isNull(),
        normalised=retest_flag.isNull(),
        persisting=retest_flag == col("flag"),
        reversed=lit(True),
    )
    return (
        latest_before(series, "retest", ["case_id", "collected_at", "value", "flag"])
        .dropna(subset="flag")
        .withColumn(
            "retest", when(retest_at - collected_at <= lit(within), col("retest"))
        )
        .select(
            "case_id",
            "parametr_name",
            "flag",
            col("retest.case_id").alias("retest_case_id"),
            col("retest.value").alias("retest_value"),
            elapsed(collected_at, retest_at, HOUR).alias("gap_hours"),
            outcome.alias("outcome"),
        )
    )


def baselines(
    results: Results, span: timedelta = timedelta(days=90), least_results: int = 3
) -> DataFrame:
    """Compare each result with the patient's baseline for that parameter and unit over the preceding ``span``."""
    entries = materialize(get_complete_results(results, "unit"))
    return (
        trailing_statistics(
            entries, [*_SERIES_KEYS, "unit"], "collected_at", "case_id", "value", span
        )
        .filter(col("trailing_count") >= least_results)
        .select(
            "case_id",
            "parametr_name",
            "value",
            col("trailing_count").alias("baseline_results"),
            (col("trailing_sum").cast("double") / col("trailing_count")).alias(
                "baseline_mean"
            ),
            col("trailing_min").alias("baseline_min"),
            col("trailing_max").alias("baseline_max"),
            (~col("value").between(col("trailing_min"), col("trailing_max"))).alias(
                "is_outside"
            ),
        )
    )
