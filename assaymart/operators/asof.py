"""As-of lookups and aggregates over strictly earlier rows, excluding rows with the same timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from assaymart.operators.series import RunningAggregate, Series, previous_row


def aggregate_strictly_before(
    series: Series, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over strictly earlier rows to a time-ordered series."""
    with_aggregates = series.running(
        _previous_time=previous_row(col(series.order[0])), **aggregates
    )
    return with_aggregates.level_ties(col("_previous_time"), *aggregates).rows.drop(
        "_previous_time"
    )


def latest_before(series: Series, output_col: str, columns: Sequence[str]) -> DataFrame:
    """Add the ``columns`` of the latest strictly earlier row, or null if there is none (a backward as-of self-join)."""
    return top_n_before(series, output_col, columns, 1).withColumn(
        output_col, get(output_col, 0)
    )


def top_n_before(
    series: Series, output_col: str, columns: Sequence[str], n: int
) -> DataFrame:
    """Add an array with the ``columns`` of the latest ``n`` strictly earlier rows, newest first."""
    return series.look_back(output_col, columns, n, skip_ties=True)
