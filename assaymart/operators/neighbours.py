"""Approximate nearest neighbour search for low-dimensional vectors.

Points are sorted along several Z-order curves, each with a different rotation and shift, and compared with nearby
points on each curve (Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce", 2012). Each
curve is split into segments by point count, so the work per point and the group size are bounded regardless of how
the points cluster.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    explode,
    expr,
    inline,
    sequence,
    struct,
)

from assaymart.operators.grouping import top_per_key
from assaymart.operators.joins import null_safe_join
from assaymart.operators.series import (
    WindowFrame,
    Series,
    next_row,
    previous_row,
    total,
)
from assaymart.session import shuffle_partitions
from assaymart.sources.scratch import materialize

_POINT_COLUMNS = ["id", "owner", "vector"]
_GROUP_KEYS = ["curve", "stretch", "tile"]
_NUM_CURVES = 4
_SEGMENT_SIZE = 1024
# The curves cover [-_EXTENT, _EXTENT] on each axis; points outside that cube are clamped to its boundary.
_EXTENT = 16


def nearest_neighbours(points: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours among the points of other owners.

    ``points`` must be materialized, with ``id``, ``owner`` and a standardised ``vector``. The result has ``id``,
    ``neighbour_rank``, ``neighbour_id`` and the exact Euclidean ``distance``. A point gets fewer than ``k`` neighbours
    only if no more exist.
    """
    # An owner's duplicate vectors share the same neighbours, and at most k of them can be in any point's top k.
    capped = top_per_key(points, ["owner", "vector"], ["id"], k, "copy")
    # The next steps are CPU-heavy on little data, so use all partitions rather than partitioning by data size.
    num_partitions = shuffle_partitions(points.sparkSession)
    projected = materialize(
        _project_onto_z_curves(capped.repartition(num_partitions, "id"), dimensions)
    )
    fallback = _select_fallback_points(points, k)
    nearest = (
        _assign_segments(projected)
        .repartition(num_partitions, *_GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .applyInPandas(
            lambda group: _search_group(group, fallback, k),
            "id bigint, neighbour_id bigint, distance double",
        )
        .withColumn(
            "neighbour_rank",
            dense_rank().over(
                Window.partitionBy("id").orderBy("distance", "neighbour_id")
            ),
        )
        .where(col("neighbour_rank") <= k)
        .groupBy("id")
        .agg(
            collect_set(struct("neighbour_rank", "neighbour_id", "distance")).alias(
                "nearest"
            )
        )
    )
    by_vector = (
        capped.where(col("copy") == 1)
        .join(nearest, "id")
        .select("owner", "vector", "nearest")
    )
    return null_safe_join(points, by_vector, ["owner", "vector"]).select(
        "id", inline("nearest")
    )


def _search_group(group: pd.DataFrame, fallback: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each point in ``group``, find the ``k`` nearest points of other owners in ``group`` and ``fallback``."""
    candidates = pd.concat([group, fallback]).drop_duplicates("id")
    ids = candidates["id"].to_numpy()
    vectors = np.stack(candidates["vector"])
    owners = pd.factorize(candidates["owner"])[0]
    queries = np.arange(len(group))
    # Squared distances, omitting a term that is constant for each query point.
    centred = (vectors - vectors[0]).astype("float32")
    scores = centred[queries] @ (-2 * centred.T)
    scores += (centred**2).sum(axis=1)
    scores[owners[queries, None] == owners] = np.inf
    matches = []
    for _ in range(k):
        best = scores.argmin(axis=1)
        matches.append(np.stack([queries, best])[:, scores[queries, best] < np.inf])
        scores[queries, best] = np.inf
    query_idx, neighbour_idx = np.hstack(matches)
    distance = np.sqrt(((vectors[query_idx] - vectors[neighbour_idx]) ** 2).sum(axis=1))
    return pd.DataFrame(
        {"id": ids[query_idx], "neighbour_id": ids[neighbour_idx], "distance": distance}
    )


def _assign_segments(projected: DataFrame) -> DataFrame:
    """Assign the points of each ``curve`` to a segment (``stretch``) and a ``tile`` within it.

    A run of points with the same owner counts as one step along the curve, so every segment includes other owners.
    The interior points of long runs are split into tiles, and the segment's other points are replicated to each tile.
    """
    series = Series.of(projected, ["curve"], ["position", "id"])
    # The adjacent row is unknown at a slice boundary, so assume the run continues.
    series = series.within_slices(
        owner_before=previous_row(col("owner")), owner_after=next_row(col("owner"))
    )
    is_interior = "(owner != owner_before OR owner != owner_after) IS NOT TRUE"
    series = series.running(
        runs=total(expr("IF(owner != owner_before, 1, 0)"), WindowFrame.THROUGH),
        insiders=total(expr(f"int({is_interior})"), WindowFrame.THROUGH),
    )
    group_exprs = (
        f"runs div {_SEGMENT_SIZE} AS stretch",
        f"insiders div {_SEGMENT_SIZE} AS tile",
    )
    segmented = materialize(
        series.rows.selectExpr(
            *_POINT_COLUMNS, "curve", *group_exprs, f"{is_interior} AS is_inside"
        )
    )
    segment_window = Window.partitionBy("curve", "stretch")
    tiles = sequence(
        F.min("tile").over(segment_window), F.max("tile").over(segment_window)
    )
    replicated = (
        segmented.where("NOT is_inside")
        .withColumn("tile", tiles)
        .withColumn("tile", explode("tile"))
    )
    return segmented.where("is_inside").unionByName(replicated)


def _project_onto_z_curves(points: DataFrame, dimensions: int) -> DataFrame:
    """Return one row per point and ``curve``, with its grid cell's Morton code (interleaved bits) as ``position``."""
    rng = np.random.default_rng(0)
    axis_bits = 62 // dimensions

    def build_cell_expr() -> str:
        rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        axes = (
            " + ".join(f"vector[{i}] * {weight}D" for i, weight in enumerate(row))
            for row in rotation.tolist()
        )
        buckets = (
            f"width_bucket({x} + {rng.uniform(-1, 1)}D, -{_EXTENT}, {_EXTENT}, {2**axis_bits - 2})"
            for x in axes
        )
        return f"array({', '.join(buckets)})"

    # The lookup table spreads six bits at a time, leaving gaps for the bits of the other axes.
    morton_table = [
        sum((number >> bit & 1) << bit * dimensions for bit in range(6))
        for number in range(64)
    ]
    position = " | ".join(
        f"shiftleft(spaced[int(shiftright(cell[{axis}], {offset}) & 63)], {offset * dimensions + axis})"
        for offset in range(0, axis_bits, 6)
        for axis in range(dimensions)
    )
    cells = f"posexplode(array({', '.join(build_cell_expr() for _ in range(_NUM_CURVES))})) AS (curve, cell)"
    with_cells = points.selectExpr(
        *_POINT_COLUMNS,
        cells,
        f"array({', '.join(f'{value}L' for value in morton_table)}) AS spaced",
    )
    return with_cells.selectExpr(*_POINT_COLUMNS, "curve", f"{position} AS position")


def _select_fallback_points(points: DataFrame, k: int) -> pd.DataFrame:
    """Select ``2 * k`` candidates shared by all searches, round-robin by owner so each finds k from other owners."""
    round_robin = top_per_key(points, ["owner"], ["id"], k, "turn").orderBy(
        "turn", "id"
    )
    return round_robin.select(*_POINT_COLUMNS).limit(2 * k).toArrow().to_pandas()
