"""Grouping operators: top-N per key, deduplication, group size estimation and repartitioning."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from assaymart.operators.frequencies import estimate_key_counts
from assaymart.session import shuffle_partitions

TASK_ROWS_SETTING = "spark.assaymart.shuffle.taskRows"
_TASK_ROWS = 500_000
_MIN_BUCKETS = 4
# Spark's limit on the number of buckets in a table.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class GroupSizes:
    """The ``total`` non-null count of the id column ``key``, and estimated row counts for its ``heaviest`` values.

    ``buckets`` is the number of hash buckets needed for each to fit in one task, or 0 for small inputs.
    """

    key: str
    total: int
    heaviest: Mapping[int, int]
    buckets: int

    def hot(self, num_partitions: int) -> dict[int, int]:
        """Return the row counts of hot keys, which would each fill at least half of an average partition."""
        return {
            value: count
            for value, count in self.heaviest.items()
            if 2 * num_partitions * count >= self.total
        }


def estimate_group_sizes(df: DataFrame, key: str) -> GroupSizes:
    """Estimate the group sizes of an id column in a single pass with a fixed-size sketch."""
    total, top_counts = estimate_key_counts(df, col(key))
    tasks = estimate_task_count(df.sparkSession, total)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return GroupSizes(
        key,
        total,
        top_counts,
        min(max(tasks, cores), _MAX_BUCKETS) if tasks >= _MIN_BUCKETS else 0,
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered from 1 in ``rank_col``.

    Spark applies the rank limit in every map task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def first_per_member(
    df: DataFrame, group_col: str, member_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`first_per_key` to a group id and a member, in one shuffle that partitions by ``group_col``.

    Aggregating or joining on the group then needs no further shuffle. Hot groups that would fill half a partition are
    detected with a sketch and deduplicated beforehand. ``df`` is read more than once, so materialize it first.
    """
    keys = [group_col, member_col]
    sizes = estimate_group_sizes(df, group_col)
    num_tasks = estimate_task_count(df.sparkSession, sizes.total)
    is_hot = isnull(group_col) | col(group_col).isin(
        list(sizes.hot(shuffle_partitions(df.sparkSession)))
    )
    df = df.filter(~is_hot).union(first_per_key(df.filter(is_hot), keys, order_by))
    return first_per_key(
        repartition_by_keys(df, [group_col], num_tasks), keys, order_by
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort or group ``row_count`` narrow, flat rows in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_TASK_ROWS)))
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition by ``keys`` into at least ``num_tasks`` partitions, or let Spark choose if it has that many cores."""
    spark = df.sparkSession
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # Set the count explicitly: AQE sizes partitions by compressed bytes, which underestimates the memory a sort needs.
    return df.repartition(max(num_tasks, shuffle_partitions(spark)), *keys)


def regroup(aggregated_df: DataFrame, *keys: str) -> GroupedData:
    """Group the output of a finer-grained aggregation, which has already reduced every group to a few rows.

    Those rows are in different partitions, so a partial aggregate would only serialise them one by one.
    Repartitioning first skips the map-side aggregation.
    """
    return aggregated_df.repartition(*keys).groupBy(*keys)
