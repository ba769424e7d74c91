"""Approximate result percentiles and heavy-hitter detection on source keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
)

from assaymart.functions.identity import natural_key_hash
from assaymart.functions.numbers import VALUE_TYPE
from assaymart.functions.rules import order_identity
from assaymart.mart.results import Results
from assaymart.operators.frequencies import heavy_keys
from assaymart.sources.lab import LabSource

QUANTILES = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# The threshold is midway between the 1 percent share that must be reported and the 0.5 percent share that must not.
_MIN_REPORTED_SHARE = 0.0075


def percentiles_by_age(results: Results) -> DataFrame:
    """Estimate the central 95 percent range and median per parameter, unit, sex and age decade."""
    group_keys = ("parametr_name", "unit", "sex", "age_decade")
    stats = (
        results.entries("parametr_name", "unit", "sex", "age_years", "value")
        .dropna(subset=["value", "sex", "age_years"])
        .withColumn("age_decade", floor("age_years", lit(-1)).cast("int"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("results"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            percentile_approx(
                col("value").cast("double"),
                list(QUANTILES.values()),
                _QUANTILE_ACCURACY,
            ).alias("q"),
        )
    )

    def clamp(estimate: Column) -> Column:
        """Clamp to the group's min and max, since the sketch uses doubles and rounding can exceed those bounds."""
        return least(
            greatest(estimate.cast("decimal(19,6)"), "lowest"), "highest"
        ).cast(VALUE_TYPE)

    return stats.select(
        *group_keys,
        "results",
        *(clamp(col("q")[i]).alias(name) for i, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(source: LabSource) -> DataFrame:
    """Find order lines, birth dates and identities that account for about 1 percent or more of their table's rows."""
    key_value = col("key_value")

    def build_report(
        key_kind: str, df: DataFrame, key: Column, display_value: Column
    ) -> DataFrame:
        return heavy_keys(df, key, _MIN_REPORTED_SHARE).select(
            lit(key_kind).alias("key_kind"),
            display_value.cast("string").alias("key_value"),
            "estimated_rows",
            "total_rows",
        )

    return (
        build_report(
            "orderline", source.measurements, col("measureorderline_id"), key_value
        )
        .union(build_report("birthdate", source.orders, col("birthdate"), key_value))
        .union(
            build_report(
                "identity", source.orders, order_identity(), natural_key_hash(key_value)
            )
        )
    )
