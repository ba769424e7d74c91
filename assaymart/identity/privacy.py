"""Measure pseudonym collisions and the re-identification risk of cleartext columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    left,
    lit,
    trunc,
    when,
)

from assaymart.functions.identity import salted_hash
from assaymart.mart.patients import aggregate_patients

PSEUDONYM_LENGTHS = (4, 6, 8, 10, 12, 16)
SMALL_GROUP_THRESHOLD = 5


def count_collisions_by_length(
    orders: DataFrame, salt: Column, lengths: Sequence[int] = PSEUDONYM_LENGTHS
) -> DataFrame:
    """Count the patients in the identified orders whose pseudonyms would collide at each pseudonym length."""
    pseudonym_counts = (
        orders.groupBy("identity_key")
        .agg(count("*").alias("orders"))
        .withColumn("digest", salted_hash(col("identity_key"), salt))
        .withColumn("digits", explode(lit(list(lengths))))
        .groupBy("digits", left("digest", "digits"))
        .agg(count("*").alias("patients"), F.sum("orders").alias("orders"))
    )
    is_collision = col("patients") > 1
    report = pseudonym_counts.groupBy("digits").agg(
        F.sum("patients").alias("patients"),
        count("*").alias("pseudonyms"),
        count_if(is_collision).alias("shared_pseudonyms"),
        F.sum(when(is_collision, col("patients"))).alias("affected_patients"),
        F.sum(when(is_collision, col("orders"))).alias("affected_orders"),
    )
    return _fill_missing_levels(report, "digits", lengths)


def compute_k_anonymity(orders: DataFrame) -> DataFrame:
    """Count the patients who are unique or in small groups by sex and dates, at each date disclosure level."""
    patients = aggregate_patients(
        orders, "birthdate", first_day=F.min("collected_at").cast("date")
    )
    birthdate = col("birthdate")
    first_day = col("first_day")
    suppressed = lit(None)
    disclosed_dates = {
        "birthdate": array(birthdate, suppressed),
        "birth_year": array(trunc(birthdate, "year"), suppressed),
        "birthdate_first_day": array(birthdate, first_day),
        "birth_year_first_month": array(
            trunc(birthdate, "year"), trunc(first_day, "month")
        ),
    }
    group_size = col("count")
    report = (
        patients.select(
            "sex_normalized",
            *(dates.alias(level) for level, dates in disclosed_dates.items()),
        )
        .unpivot("sex_normalized", list(disclosed_dates), "disclosure", "dates")
        .groupBy("disclosure", "sex_normalized", "dates")
        .count()
        .groupBy("disclosure")
        .agg(
            F.sum(group_size).alias("patients"),
            count("*").alias("group_count"),
            count_if(group_size == 1).alias("unique_patients"),
            F.sum(when(group_size < SMALL_GROUP_THRESHOLD, group_size)).alias(
                f"patients_below_{SMALL_GROUP_THRESHOLD}"
            ),
            F.max(group_size).alias("largest_group"),
        )
    )
    return _fill_missing_levels(report, "disclosure", list(disclosed_dates))


def _fill_missing_levels(report: DataFrame, column: str, levels: Sequence) -> DataFrame:
    """Add a zero-filled row for each level missing from the report."""
    all_levels = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(levels))).alias(column)
    )
    return all_levels.join(report, column, "left").fillna(0)
