"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It needs a logarithmic number of iterations even for long chains, never increases the edge count, and
handles high-degree nodes with an aggregate and a join instead of an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from assaymart.operators.joins import null_safe_join
from assaymart.sources.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated ``node``, labelled with the smallest node of its ``component``."""
    links = edges.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    links = links.filter(col("node") != col("parent"))
    while True:
        links = materialize(_small_star(_large_star(links)))
        if _is_star_forest(links):
            break
    roots = links.select(col("parent").alias("node"), "parent").distinct()
    return links.union(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = null_safe_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that one."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return (
        null_safe_join(edges, min_parents, ["node"])
        .select(child, "smallest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("parent", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees.filter("is_child AND links > 1").isEmpty()
