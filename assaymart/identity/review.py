"""Find patients whose identity needs manual review. The inputs are identified orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    when,
)

from assaymart.functions.identity import review_flag
from assaymart.functions.times import DAY, age_years
from assaymart.operators.joins import null_safe_join
from assaymart.operators.series import WindowFrame, Series, total
from assaymart.settings import MAX_AGE
from assaymart.sources.scratch import materialize

_PATIENT_KEY = "natural_key_hash"


def find_conflicting_demographics(orders: DataFrame) -> DataFrame:
    """Return patients whose orders disagree on sex, or were collected before birth or at an impossible age."""
    birthdate = col("birthdate")
    collected_at = col("collected_at")
    counts_by_sex = orders.groupBy(_PATIENT_KEY, "sex").agg(
        count("*").alias("orders"),
        count_if(collected_at.cast("date") < birthdate).alias("unborn"),
        count_if(age_years(birthdate, collected_at) > MAX_AGE).alias("overage"),
    )
    # The mode is tied if breaking ties by highest and by lowest code gives different results.
    has_sex = col("sex").isNotNull()
    highest_mode = max_by("sex", when(has_sex, struct("orders", "sex")))
    lowest_mode = min_by("sex", when(has_sex, struct(-col("orders"), "sex")))
    return (
        counts_by_sex.groupBy(_PATIENT_KEY)
        .agg(
            F.sum("orders").alias("orders_matched_count"),
            count("sex").cast("int").alias("sex_codes"),
            (~highest_mode.eqNullSafe(lowest_mode)).alias("sex_tied"),
            F.sum("unborn").alias("unborn_orders"),
            F.sum("overage").alias("overage_orders"),
        )
        .filter("sex_codes > 1 OR unborn_orders > 0 OR overage_orders > 0")
    )


def build_review_queue(orders: DataFrame) -> DataFrame:
    """Rank the patients flagged for review by descending order count. Expects pseudonymized orders.

    Many orders within 24 hours and many spellings suggest a placeholder identity rather than a frequent visitor.
    """
    orders = orders.select(
        _PATIENT_KEY,
        "patient_pseudo_id",
        col("creationtimestamp").alias("created_at"),
        struct("firstname", "lastname", "middlename").alias("spelling"),
    )
    flagged_patients = (
        orders.groupBy(_PATIENT_KEY)
        .count()
        .filter(review_flag(col("count")))
        .select(_PATIENT_KEY)
    )
    flagged_orders = materialize(
        null_safe_join(orders, flagged_patients, [_PATIENT_KEY], "left_semi")
    )
    evidence = flagged_orders.groupBy(_PATIENT_KEY, "patient_pseudo_id").agg(
        count("*").alias("orders_matched_count"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        count_distinct(col("created_at").cast("date")).alias("order_days"),
        count_distinct("spelling").alias("spellings"),
    )
    queue = evidence.join(
        _compute_peak_orders(flagged_orders), _PATIENT_KEY
    ).withColumns({"queue": lit(0), "fewest_orders": -col("orders_matched_count")})
    ranked = Series.of(
        materialize(queue), ["queue"], ["fewest_orders", _PATIENT_KEY]
    ).running(queue_position=total(lit(1), WindowFrame.THROUGH))
    return ranked.rows.select(
        *evidence.drop("spellings").columns,
        "peak_orders_24h",
        "spellings",
        "queue_position"
    )


def _compute_peak_orders(orders: DataFrame) -> DataFrame:
    """Return each patient's peak order count in a sliding 24-hour window.

    Each order adds 1 at creation and subtracts 1 after 24 hours, so the peak is the maximum of the running sum.
    """
    created_at = col("created_at")
    deltas = (
        orders.select(
            _PATIENT_KEY,
            stack(lit(2), created_at, lit(1), created_at + lit(DAY), lit(-1)),
        )
        .toDF(_PATIENT_KEY, "moment", "step")
        .groupBy(_PATIENT_KEY, "moment")
        .agg(F.sum("step").alias("step"))
    )
    series = Series.of(materialize(deltas), [_PATIENT_KEY], ["moment"]).running(
        level=total(col("step"), WindowFrame.THROUGH)
    )
    return series.rows.groupBy(_PATIENT_KEY).agg(
        F.max("level").alias("peak_orders_24h")
    )
