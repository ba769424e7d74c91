"""Exact quantiles and ranks for groups of any size.

Spark's exact ``percentile`` holds all distinct values of a group in the memory of one task. This module counts the
values first, then computes cumulative counts with a :class:`~assaymart.operators.series.Series`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from assaymart.operators.series import WindowFrame, Series, total
from assaymart.sources.scratch import materialize


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and non-null value, with its ``occurrences``, ``at_or_below`` and ``group_size``."""
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("occurrences"))
    )
    occurrences = col("occurrences")
    series = Series.of(materialize(counts), keys, [value_col])
    return series.running(
        at_or_below=total(occurrences, WindowFrame.THROUGH),
        group_size=total(occurrences, WindowFrame.ALL),
    ).rows


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`value_distribution` to the smallest value with at least ``percent`` of rows at or below it."""
    return F.min(
        when(col("at_or_below") * 100 >= col("group_size") * percent, col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate a :func:`value_distribution` to its median as a double, averaging the middle two for an even count."""
    upper_median = F.min(
        when(col("at_or_below") * 2 > col("group_size"), col(value_col))
    )
    return (percentile(value_col, 50) + upper_median).cast("double") / 2


def centred_rank() -> Column:
    """Return the average rank of a :func:`value_distribution` row's value minus the average rank of its group."""
    return (col("at_or_below") * 2 - col("occurrences") - col("group_size")) / 2
