"""Rolling time-window statistics computed in linear time.

Spark recomputes a sliding frame for every row, which is quadratic for a hot key. This module instead splits time into
blocks of the window length. A row's window then consists of a prefix of its own block and a suffix of the previous
block, both of which are cumulative aggregates. To combine them, each row gets a copy ("echo") shifted one period later.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

from assaymart.functions.times import elapsed, timestamp_literal
from assaymart.operators.asof import aggregate_strictly_before
from assaymart.operators.series import WindowFrame, Series, highest, lowest, total


def trailing_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id_col: str,
    value: str,
    period: timedelta,
) -> DataFrame:
    """Add ``trailing_count``, ``_sum``, ``_min`` and ``_max`` columns, which are null when the window is empty.

    Aggregates ``value`` over rows with the same key that are strictly earlier, by at most ``period``. ``df`` is scanned
    more than once, so materialize it first.
    """
    is_shifted = col("_is_echo")
    events = (
        df.withColumn("_is_echo", explode(lit([False, True])))
        .withColumn(
            time_col,
            when(is_shifted, col(time_col) + lit(period)).otherwise(col(time_col)),
        )
        .withColumn(
            "_block", elapsed(timestamp_literal(datetime.min), col(time_col), period)
        )
    )
    statistics = {
        "count": (total, "1"),
        "sum": (total, value),
        "min": (lowest, value),
        "max": (highest, value),
    }
    partial_aggs, result_cols = {}, []
    for name, (running_agg, operand) in statistics.items():
        prefix = partial_aggs[f"_own_{name}"] = running_agg(
            when(~is_shifted, expr(operand)), WindowFrame.BEFORE
        )
        partial_aggs[f"_echoed_{name}"] = running_agg(
            when(is_shifted, expr(operand)), WindowFrame.AFTER
        )
        result_cols.append(
            prefix.combine(col(f"_own_{name}"), col(f"_echoed_{name}")).alias(
                f"trailing_{name}"
            )
        )

    # Shifted copies sort last on timestamp ties, so a row exactly one period earlier is still included.
    series = Series.of(events, [*keys, "_block"], [time_col, "_is_echo", row_id_col])
    return (
        aggregate_strictly_before(series, **partial_aggs)
        .filter(~is_shifted)
        .select(*df.columns, *result_cols)
    )
