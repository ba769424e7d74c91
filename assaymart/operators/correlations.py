"""Pairwise rank correlations between variables with missing observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from assaymart.operators.distributions import centred_rank, value_distribution
from assaymart.operators.grouping import regroup
from assaymart.operators.joins import null_safe_join
from assaymart.operators.pairs import explode_item_pairs
from assaymart.sources.scratch import materialize


def spearman(df: DataFrame, observation: str, variable: str, value: str) -> DataFrame:
    """Compute Spearman's ``correlation`` for each variable pair ``a < b`` over the ``observations`` that have both.

    ``df`` holds one value per observation and variable, and the variables come from a bounded set. A value's rank
    depends on the other variable in the pair, so each value is joined once to its ranks for all pairings. The far more
    numerous value pairs are generated only inside aggregations and are never shuffled.
    """
    observed = sort_array(collect_list(struct(variable, value))).alias("observed")
    observations = materialize(regroup(df, observation).agg(observed))
    distinct_variables = (
        observations.select(explode(f"observed.{variable}")).distinct().collect()
    )
    names = lit(sorted(name for (name,) in distinct_variables)).cast("array<string>")
    values = (
        observations.withColumn(
            "partners",
            transform(f"observed.{variable}", lambda n: array_position(names, n)),
        )
        .selectExpr(
            observation,
            "CAST(partners AS array<int>)",
            f"posexplode(observed.{value}) AS (place, value)",
        )
        .withColumn("code", expr("partners[place]"))
    )
    ranks = value_distribution(
        values.withColumn("partner", explode("partners")), ["code", "partner"], "value"
    )
    rank_map = map_from_entries(collect_list(struct("partner", centred_rank()))).alias(
        "by_partner"
    )
    ranked = null_safe_join(
        values,
        regroup(ranks, "code", "value").agg(rank_map).hint("merge"),
        ["code", "value"],
    )
    ranked = ranked.withColumn(
        "ranks", expr("transform(partners, partner -> by_partner[partner])")
    )
    regrouped = regroup(ranked, observation).agg(
        expr("sort_array(collect_list(struct(place, code, ranks))) cells")
    )
    return (
        explode_item_pairs(regrouped, "cells")
        .selectExpr(
            "a.code AS a",
            "b.code AS b",
            "a.ranks[b.place] AS x",
            "b.ranks[a.place] AS y",
        )
        .groupBy("a", "b")
        .agg(
            count("*").alias("observations"),
            expr("try_divide(sum(x * y), sqrt(sum(x * x) * sum(y * y)))").alias(
                "correlation"
            ),
        )
        .withColumns({side: element_at(names, col(side)) for side in "ab"})
    )
