"""Candidate generation for records blocked on three fields, without expanding large blocks into all pairs.

Patients whose fourth field is similar to a record's are found through join keys and paired with it individually. The
remaining patients of each ``kind`` all produce the same comparison vector, so the highest-ranked one represents them
and carries their combined order count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    length,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from assaymart.identity.linkage.comparison import is_near_date, date_blocking_keys
from assaymart.operators.joins import null_safe_join
from assaymart.operators.similarity import find_similar_pairs
from assaymart.sources.scratch import materialize

_GROUP_KEYS = ["view", "kind"]


@dataclass(frozen=True)
class SharedBlocks:
    """Three-field blocks that contain a patient and at least one other record.

    ``views`` holds their rows, where ``value`` hashes the blocking key (``view``) with the fourth field. ``members``
    holds the highest-ranked patient per value and sex, where ``place`` is their rank within the block and ``kind``.
    """

    views: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, blocks: DataFrame) -> SharedBlocks:
        """Select the shared three-field blocks from the materialized candidate blocks."""
        blocks = blocks.filter(size("fields") == 3)
        block_stats = blocks.groupBy("view").agg(
            count("*").alias("records"),
            count_if("is_patient").alias("patients"),
            collect_set(length("fourth")).alias("lengths"),
        )
        shared_blocks = null_safe_join(
            blocks, block_stats.filter("records > 1 AND patients > 0"), ["view"]
        )
        shared_blocks = materialize(
            shared_blocks.withColumn("value", xxhash64("view", "fourth"))
        )
        members = (
            shared_blocks.filter("is_patient")
            .groupBy(*_GROUP_KEYS, "value", "patients")
            .agg(F.min("standing").alias("best"))
            .withColumn(
                "place",
                row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy("best")),
            )
            .selectExpr("*", "best.record_id AS other_id", "-best.rarity AS orders")
        )
        return cls(shared_blocks, materialize(members))

    def alike(self) -> DataFrame:
        """Pair each record (``standing``) with the top patient (``best``) of each value with a similar fourth field."""
        values = self.views.dropna(subset="fourth").select(
            "view", "value", "fourth", "fields", "lengths"
        )
        values = materialize(values.dropDuplicates(["value"]))
        is_name = array_contains("fields", "birth")
        similar_pairs = _find_similar_name_pairs(values.filter(is_name)).union(
            _find_near_date_pairs(values.filter(~is_name))
        )
        symmetric_pairs = similar_pairs.selectExpr(
            "stack(2, key_a, key_b, key_b, key_a) AS (own_value, value)"
        )
        probe_records = self.views.filter("is_partial").selectExpr(
            "standing", "value AS own_value"
        )
        return null_safe_join(
            null_safe_join(probe_records, symmetric_pairs, ["own_value"]),
            self.members,
            ["value"],
        )

    def stand_ins(self, existing_pairs: DataFrame) -> DataFrame:
        """Select, per record, block and ``kind``, the top member that outranks the record and is not paired with it.

        ``rival_orders`` sums the orders of the other such members. ``existing_pairs`` must be unique on
        (``own_id``, ``other_id``).
        """
        paired_stats = (
            null_safe_join(
                existing_pairs.select("own_id", "other_id"), self.members, ["other_id"]
            )
            .groupBy("own_id", *_GROUP_KEYS)
            .agg(
                sort_array(collect_list("place")).alias("places"),
                F.sum("orders").alias("paired_orders"),
            )
        )
        unpaired = null_safe_join(
            self._orders_ahead(), paired_stats, ["own_id", *_GROUP_KEYS], "left"
        ).selectExpr(
            "own_id",
            *_GROUP_KEYS,
            "zeroifnull(array_size(filter(places, (place, i) -> place = i + 1))) + 1 AS place",
            "orders_ahead - zeroifnull(paired_orders) AS open_orders",
        )
        return (
            null_safe_join(
                unpaired.filter("open_orders > 0"),
                self.members,
                [*_GROUP_KEYS, "place"],
            )
            .groupBy("own_id", "other_id")
            .agg(
                expr("min(open_orders - orders) AS rival_orders"),
                F.min("patients").alias("patients"),
            )
        )

    def _orders_ahead(self) -> DataFrame:
        """Sum the orders of the members that outrank each record, per block and ``kind``."""
        probe_records = self.views.filter("is_partial").selectExpr(
            "view", "standing", "record_id AS own_id"
        )
        outranked = null_safe_join(
            probe_records, self.members.filter("place = 1"), ["view"]
        ).filter("best < standing")
        combined = outranked.selectExpr(
            *_GROUP_KEYS, "standing", "0L AS orders", "own_id"
        ).union(self.members.selectExpr(*_GROUP_KEYS, "best", "orders", "NULL"))
        running_total = F.sum("orders").over(
            Window.partitionBy(_GROUP_KEYS).orderBy("standing", "orders")
        )
        return combined.select(
            "own_id", *_GROUP_KEYS, running_total.alias("orders_ahead")
        ).dropna(subset="own_id")


def _find_similar_name_pairs(values: DataFrame) -> DataFrame:
    """Find name pairs in each block that are within edit distance 2 or where one is a prefix of the other."""
    prefixes = (
        values.withColumn("length", explode("lengths"))
        .filter("length < length(fourth)")
        .selectExpr("value AS key_a", "xxhash64(view, left(fourth, length)) AS key_b")
    )
    prefix_pairs = null_safe_join(
        prefixes, values.selectExpr("value AS key_b"), ["key_b"], "left_semi"
    )
    return prefix_pairs.union(
        find_similar_pairs(values, "value", "view", "fourth").drop("edits")
    )


def _find_near_date_pairs(values: DataFrame) -> DataFrame:
    """Find near-date pairs in each block. Join fan-out is bounded by the number of dates that can share a key."""
    keyed_dates = values.select(
        "view", explode(date_blocking_keys(col("fourth"))), "value", "fourth"
    )
    left, right = (
        keyed_dates.toDF("view", "date_key", f"key_{side}", f"date_{side}")
        for side in "ab"
    )
    pairs = null_safe_join(left, right.hint("merge"), ["view", "date_key"]).filter(
        "key_a < key_b"
    )
    return pairs.filter(is_near_date(col("date_a"), col("date_b"))).select(
        "key_a", "key_b"
    )
