"""Cogroup two DataFrames by cell, splitting skewed cells into tiles to bound the input size of each call."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import ceil, col, count_if, expr, greatest, lit

from assaymart.operators.joins import broadcast_if_small
from assaymart.sources.scratch import materialize


def compare_by_cell(
    left: DataFrame,
    right: DataFrame,
    row_key: str,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply ``compare_fn`` so that each pair of left and right rows in the same ``cell`` is compared exactly once.

    If a cell has more than ``tile_rows`` rows on one side, that side is salted into slices by a hash of the columns
    listed in ``row_key``, and each pair of slices gets its own call. Both DataFrames are read twice, so they should be
    cheap to compute.
    """
    cell_sides = left.select("cell", lit(True).alias("is_left")).union(
        right.select("cell", lit(False))
    )
    slice_counts = [
        greatest(ceil(count_if(col("is_left") == is_left) / tile_rows), lit(1)).alias(
            name
        )
        for name, is_left in (("left_slices", True), ("right_slices", False))
    ]
    skewed = materialize(
        cell_sides.groupBy("cell")
        .agg(*slice_counts)
        .filter("left_slices > 1 OR right_slices > 1")
    )
    skewed = broadcast_if_small(skewed, skewed.count())

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        own_slice = expr(
            f"pmod(xxhash64({row_key}), coalesce({side}_slices, 1)) AS {side}_slice"
        )
        other_slices = expr(
            f"explode(sequence(0L, coalesce({other_side}_slices, 1) - 1)) AS {other_side}_slice"
        )
        # Aliasing creates new attributes, avoiding ambiguous references if both sides derive from the same DataFrame.
        columns = [col(name).alias(name) for name in df.columns]
        replicated = df.join(skewed, "cell", "left").select(
            *columns, own_slice, other_slices
        )
        return replicated.groupBy("cell", "left_slice", "right_slice")

    return (
        group_by_tile(left, "left", "right")
        .cogroup(group_by_tile(right, "right", "left"))
        .applyInArrow(compare_fn, schema)
    )
