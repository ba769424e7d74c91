"""Skew-tolerant window functions over ordered series that may be too long for a single task.

A plain window sends all rows of a key to one task, and a placeholder patient or a control line can account for a
third of a table. :class:`Series` splits such long series into consecutive slices and runs the window on each slice.
State is carried between slices in a table with a few rows per slice. Results are exact regardless of where the slice
boundaries fall, and if no series is long the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from assaymart.functions.documents import shuffle_with_packed_panels
from assaymart.operators.grouping import (
    repartition_by_keys,
    estimate_task_count,
    top_per_key,
)
from assaymart.operators.joins import null_safe_join
from assaymart.session import shuffle_partitions

LONG_SERIES_SETTING = "spark.assaymart.series.longRows"
_LONG_SERIES_ROWS = 2_000
# A series is long if it would fill half a shuffle partition. These are the samples and slices per that many rows.
_SAMPLES_PER_SLICE = 64
_SLICES = 4
_WHOLE, _IS_CUT, _SLICE, _OWN_CUT, _NEXT_CUT = _HELPERS = (
    "_whole",
    "_is_cut",
    "_slice",
    "_own_cut",
    "_next_cut",
)


class WindowFrame(Enum):
    """The rows of a series that a running aggregate covers, relative to the current row."""

    BEFORE = (False, -1)
    THROUGH = (False, Window.currentRow)
    AFTER = (True, -1)
    ALL = (False, Window.unboundedFollowing)

    def __init__(self, backward: bool, end: int):
        self.backward = backward
        self.end = end

    @property
    def among_slices(self) -> WindowFrame:
        """The slice-level frame, covering the slices that fall entirely within this frame."""
        return WindowFrame.BEFORE if self is WindowFrame.THROUGH else self

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. Looking ahead reverses the sort, as shrinking frames take quadratic time in Spark."""
        direction = desc if self.backward else asc
        ordered = Window.partitionBy(*keys).orderBy(*map(direction, order))
        return ordered.rowsBetween(Window.unboundedPreceding, self.end)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be computed per slice and then combined. Null values are ignored."""

    value: Column
    reach: WindowFrame
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def within(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        """Aggregate the rows in the frame that belong to the current row's slice."""
        return self.aggregate(self.value).over(self.reach.window(partition_cols, order))

    def of_slice(self, position: Column) -> Column:
        """Aggregate an entire slice, whose rows may arrive in any order."""
        return self.aggregate(self.value)

    def with_carry(self, partial: Column, carry: Column) -> Column:
        """Combine the in-slice result with the carry from other slices, which is null for an unsplit series."""
        return (
            coalesce(carry, partial)
            if self.reach is WindowFrame.ALL
            else self.combine(partial, carry)
        )


class _NearestValue(RunningAggregate):
    def of_slice(self, position: Column) -> Column:
        agg_func = min_by if self.reach.backward else max_by
        return agg_func(self.value, when(self.value.isNotNull(), position))


class _AdjacentValue(_NearestValue):
    def within(self, partition_cols: Sequence[str], order: Sequence[str]) -> Column:
        shift = lead if self.reach.backward else lag
        return shift(self.value).over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )


def total(value: Column, reach: WindowFrame) -> RunningAggregate:
    """Return the sum of the values in the frame, or null if there are none."""
    return RunningAggregate(
        value,
        reach,
        F.sum,
        lambda partial, carry: coalesce(partial + carry, partial, carry),
    )


def lowest(value: Column, reach: WindowFrame) -> RunningAggregate:
    """Return the minimum value in the frame."""
    return RunningAggregate(value, reach, F.min, least)


def highest(value: Column, reach: WindowFrame) -> RunningAggregate:
    """Return the maximum value in the frame."""
    return RunningAggregate(value, reach, F.max, greatest)


def nearest(value: Column, reach: WindowFrame) -> RunningAggregate:
    """Return the closest non-null value in the frame."""
    return _NearestValue(value, reach, _last_non_null, coalesce)


def previous_row(value: Column) -> RunningAggregate:
    """Return the previous row's value (lag). The value must be non-null; wrap nullable values in a struct."""
    return _AdjacentValue(value, WindowFrame.BEFORE, _last_non_null, coalesce)


def next_row(value: Column) -> RunningAggregate:
    """Return the next row's value (lead). The value must be non-null; wrap nullable values in a struct."""
    return _AdjacentValue(value, WindowFrame.AFTER, _last_non_null, coalesce)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``, which must be non-null and unique within a key."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    tasks: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_weight: int = 0,
    ) -> Series:
        """Split the long series in ``df`` into slices. ``df`` is read more than once, so materialize it first.

        If :meth:`look_back` will produce wide rows, set ``row_weight`` to the memory size of one, measured in flat
        rows. It then runs with enough tasks to keep those rows in memory.
        """
        row_count = df.count()
        num_tasks = estimate_task_count(df.sparkSession, row_count * row_weight)
        boundaries, max_boundaries = _find_slice_boundaries(
            df, keys, order, row_count, num_tasks
        )
        sliced = (
            df
            if boundaries is None
            else _assign_slice_ids(df, keys, order, boundaries, max_boundaries)
        )
        return cls(
            sliced,
            tuple(keys),
            tuple(order),
            has_cuts=boundaries is not None,
            tasks=num_tasks,
        )

    @classmethod
    def whole(cls, df: DataFrame, order: Sequence[str]) -> Series:
        """Treat all rows of ``df`` as a single series."""
        return cls.of(df.withColumn(_WHOLE, lit(True)), [_WHOLE], order)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding internal helper columns."""
        return self.sliced.drop(*_HELPERS)

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add one column for each named aggregate."""
        partial = self.within_slices(**aggregates)
        if not self.has_cuts:
            return partial

        slice_aggs = self._cut_rows.groupBy(*self._partition).agg(
            *(
                agg.of_slice(struct(*self.order)).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carry_cols = [
            agg.aggregate(col(name))
            .over(agg.reach.among_slices.window(self.keys, [_SLICE]))
            .alias(name)
            for name, agg in aggregates.items()
        ]
        carries = slice_aggs.select(
            *self._partition, struct(*carry_cols).alias("_carry")
        )
        combined = {
            name: agg.with_carry(col(name), col(f"_carry.{name}"))
            for name, agg in aggregates.items()
        }
        joined = null_safe_join(
            partial.sliced, broadcast(carries), self._partition, "left"
        )
        return replace(self, sliced=joined.withColumns(combined).drop("_carry"))

    def within_slices(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates that reset at every slice boundary. This is cheaper than :meth:`running`."""
        partial_cols = {
            name: agg.within(self._partition, self.order)
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=self.sliced.withColumns(partial_cols))

    def level_ties(self, previous: Column, *columns: str) -> Series:
        """For rows that tie on the first order column, copy ``columns`` from the first tied row to the rest.

        This turns aggregates over preceding rows into aggregates over strictly earlier rows. ``previous`` is the
        previous row's value of the first order column.
        """
        is_first_peer = ~previous.eqNullSafe(col(self.order[0]))
        filled = self.running(
            _leader=nearest(when(is_first_peer, struct(*columns)), WindowFrame.THROUGH)
        ).sliced
        return replace(
            self,
            sliced=filled.withColumns(
                {name: col(f"_leader.{name}") for name in columns}
            ).drop("_leader"),
        )

    def look_back(
        self, output_col: str, columns: Sequence[str], n: int, skip_ties: bool = False
    ) -> DataFrame:
        """Add an array holding the ``columns`` of the ``n`` preceding rows, nearest first.

        With ``skip_ties``, rows that tie with the current row on the first order column are excluded.
        """
        df = self._with_borders(n) if self.has_cuts else self.sliced
        result = _collect_preceding_rows(
            df,
            self._partition,
            self.order,
            output_col,
            columns,
            n,
            skip_ties,
            self.tasks,
        )
        return (
            result.filter("_copy = 0").drop("_copy", *_HELPERS)
            if self.has_cuts
            else result
        )

    def _with_borders(self, n: int) -> DataFrame:
        """Replicate into each slice the earlier rows that its lookback needs.

        These overlap rows are identified from keys and positions alone, so wide rows are read and shuffled only once.
        """
        position = struct(*self.order)
        time_col = self.order[0]
        flagged = self._cut_rows.select(
            *self._partition,
            *self.order,
            position.eqNullSafe(col(_OWN_CUT)).alias("_is_first"),
            col(time_col).eqNullSafe(col(_NEXT_CUT)[time_col]).alias("_ties_with_next"),
        )
        boundary_rows = top_per_key(
            flagged,
            [*self._partition, "_is_first", "_ties_with_next"],
            [*map(desc, self.order)],
            n,
            "_back",
        )
        for name, skip_ties in (("_adjacent", False), ("_earlier", True)):
            boundary_rows = _collect_preceding_rows(
                boundary_rows, self.keys, self.order, name, self.order, n, skip_ties
            )
        overlap = (
            boundary_rows.filter("_is_first")
            .select(*self._partition, inline(array_union("_adjacent", "_earlier")))
            .groupBy(*self.keys, *self.order)
            .agg(collect_list(_SLICE).alias("_also_in"))
        )
        return (
            null_safe_join(
                self.sliced, broadcast(overlap), [*self.keys, *self.order], "left"
            )
            .withColumnRenamed(_SLICE, "_own")
            .selectExpr(
                "*",
                f"posexplode(array(_own) || coalesce(_also_in, array())) AS (_copy, {_SLICE})",
            )
            .drop("_own", "_also_in")
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        return (*self.keys, _IS_CUT, _SLICE) if self.has_cuts else self.keys

    @property
    def _cut_rows(self) -> DataFrame:
        # A filter on the slice id would be pushed down with the whole binary search inlined at every level.
        return self.sliced.filter(_IS_CUT)


def _collect_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    columns: Sequence[str],
    n: int,
    skip_ties: bool,
    num_tasks: int = 0,
) -> DataFrame:
    # Keep these columns only inside the item struct, so wide columns are not shuffled and sorted twice.
    packed = [column for column in columns if column not in (*keys, *order)]
    window = Window.partitionBy(*keys).orderBy(*order)
    items = reverse(collect_list("_item").over(window.rowsBetween(-n, -1)))
    if num_tasks > 1:
        df = shuffle_with_packed_panels(
            df, lambda packed_df: repartition_by_keys(packed_df, keys, num_tasks)
        )
    result = df.withColumn("_item", struct(*columns)).drop(*packed)
    if skip_ties:
        is_first_peer = ~lag(order[0]).over(window).eqNullSafe(col(order[0]))
        result = result.withColumn(output_col, when(is_first_peer, items))
        items = _last_non_null(col(output_col)).over(
            WindowFrame.THROUGH.window(keys, order)
        )
    return result.withColumn(output_col, items).select(
        *(f"_item.{c}" if c in packed else c for c in df.columns), output_col
    )


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    num_tasks: int,
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries (``_cuts``) of each long series, and the maximum boundary count per series.

    As in range partitioning, the boundaries come from sampling a fixed number of random rows per slice. The slice
    count scales with the number of shuffle partitions or ``num_tasks``, which bounds the size of every broadcast.
    """
    spark = df.sparkSession
    half_partition_rows = row_count // (2 * max(shuffle_partitions(spark), num_tasks))
    threshold = max(
        half_partition_rows,
        int(spark.conf.get(LONG_SERIES_SETTING, str(_LONG_SERIES_ROWS))),
    )
    if row_count <= threshold:
        return None, 0
    num_samples = min(_SAMPLES_PER_SLICE, threshold)
    step = max(num_samples // _SLICES, 1)
    boundary_indices = sequence(lit(step), size("_probes") - 1, lit(step))
    boundaries = (
        df.select(*keys, *order)
        .sample(num_samples / threshold, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("_probes"))
        .filter(size("_probes") > num_samples)
        .select(
            *keys,
            transform(boundary_indices, lambda index: col("_probes")[index]).alias(
                "_cuts"
            ),
        )
    )
    # Collect the boundaries so they stay fixed: a retried task must assign its rows to the same slices.
    collected = boundaries.toArrow()
    if collected.num_rows == 0:
        return None, 0
    return spark.createDataFrame(collected, boundaries.schema), max(
        len(positions) for positions in collected["_cuts"]
    )


def _assign_slice_ids(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Assign each row a slice id by binary search over the boundaries of its series."""
    df = null_safe_join(df, broadcast(boundaries), keys, "left").withColumns(
        {_IS_CUT: isnotnull("_cuts"), _SLICE: lit(0)}
    )
    position = f"struct({', '.join(order)})"
    for stride in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        step = f"IF(get(_cuts, {_SLICE} + {stride - 1}) <= {position}, {stride}, 0)"
        df = df.withColumn(_SLICE, expr(f"{_SLICE} + {step}"))
    bounds = {
        _OWN_CUT: expr(f"get(_cuts, {_SLICE} - 1)"),
        _NEXT_CUT: expr(f"get(_cuts, {_SLICE})"),
    }
    return df.withColumns(bounds).drop("_cuts")
