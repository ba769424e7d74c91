"""Control-chart (Westgard) rules for quality-control measurements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    col,
    count,
    get,
    signum,
    size,
    stddev_samp,
    when,
    zeroifnull,
)

from assaymart.functions.rules import live_lenient
from assaymart.mart.measurements import select_assays
from assaymart.operators.joins import null_safe_join, filter_by_batch_keys
from assaymart.operators.series import Series
from assaymart.settings import CONTROL_CODE
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize

_CHART_KEYS = ["method_id", "measureparameter_id"]
_RUN_LENGTH = 10
# Prevents rounding error from pushing a deviation that is exactly on a control limit over it.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-11


def control_measurements(source: LabSource) -> DataFrame:
    """Return the live measurements on control lines, regardless of line status."""
    control_assays = select_assays(source).filter(
        col("assay_standardcode") == CONTROL_CODE
    )
    control_lines = source.lines.join(
        control_assays, "assay_id", "left_semi"
    ).selectExpr("id AS measureorderline_id")
    return (
        filter_by_batch_keys(
            source.measurements.filter(live_lenient()),
            control_lines,
            "measureorderline_id",
        )
        .select(
            col("id").alias("measurecontext_id"),
            *_CHART_KEYS,
            "committed_at",
            "numericvalue",
        )
        .dropna()
    )


def find_rule_violations(controls: DataFrame) -> DataFrame:
    """Return the control measurements that violate a control-chart rule for their method and parameter.

    * ``beyond_3s``: the value is more than three standard deviations from the chart's mean.
    * ``two_beyond_2s``: it and the previous value are over two standard deviations from the mean, on the same side.
    * ``ten_one_side``: it and the previous nine values are on the same side of the mean.
    """
    controls = materialize(controls)
    value = col("numericvalue")
    chart_stats = (
        controls.groupBy(*_CHART_KEYS)
        .agg(
            count("*").cast("decimal(15,0)").alias("n"),
            F.sum(value).alias("sum"),
            stddev_samp(value).alias("sd"),
            (F.min(value) < F.max(value)).alias("varies"),
        )
        .filter("varies")
    )
    # Subtract before dividing instead of computing the mean, so the sign of the deviation is exact.
    deviation = (value * col("n") - col("sum")).cast("double") / col("n")
    with_zones = null_safe_join(controls, materialize(chart_stats), _CHART_KEYS).select(
        *controls.columns, _sigma_zone(deviation, col("sd")).alias("zone")
    )
    series = Series.of(with_zones, _CHART_KEYS, ["committed_at", "measurecontext_id"])
    zone = col("zone")
    previous_zones = col("earlier.zone")
    last_two = array(zone, zeroifnull(get(previous_zones, 0)))
    last_ten = array_append(previous_zones, zone)
    return (
        series.look_back("earlier", ["zone"], _RUN_LENGTH - 1)
        .select(
            *controls.columns,
            (F.abs(zone) == 3).alias("beyond_3s"),
            _all_reach_zone(last_two, 2).alias("two_beyond_2s"),
            ((size(last_ten) == _RUN_LENGTH) & _all_reach_zone(last_ten, 1)).alias(
                "ten_one_side"
            ),
        )
        .filter("beyond_3s OR two_beyond_2s OR ten_one_side")
    )


def _sigma_zone(deviation: Column, sd: Column) -> Column:
    """Return the zone: 0 at the mean, 1 within 2 SD, 2 beyond 2 SD and 3 beyond 3 SD; negative below the mean."""
    sigma = sd * _ROUNDING_TOLERANCE_FACTOR
    abs_zone = (
        when(F.abs(deviation) > 3 * sigma, 3)
        .when(F.abs(deviation) > 2 * sigma, 2)
        .otherwise(1)
    )
    return abs_zone * signum(deviation).cast("int")


def _all_reach_zone(zones: Column, threshold: int) -> Column:
    return (array_min(zones) >= threshold) | (array_max(zones) <= -threshold)
