"""Detection of probable duplicate identities that exact matching misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    left,
    length,
    lit,
    struct,
    zeroifnull,
)

from assaymart.functions.identity import natural_key_hash
from assaymart.functions.rules import has_identity, order_identity
from assaymart.mart.patients import aggregate_patients
from assaymart.operators.components import connected_components
from assaymart.operators.joins import null_safe_join, prefilter_by_key_hash
from assaymart.operators.similarity import find_similar_pairs_in_small_blocks
from assaymart.sources.scratch import materialize

_PATIENT_KEY = "natural_key_hash"


def find_probable_duplicates(orders: DataFrame) -> DataFrame:
    """Find all patient pairs in the identified orders with the same birth date and names within edit distance 2."""
    patients = _materialize_patients(orders)
    pairs = _find_similar_pairs(patients).toDF("hash_a", "hash_b", "edits")
    for side in "ab":
        order_counts = patients.select(_PATIENT_KEY, "orders_matched_count").toDF(
            f"hash_{side}", f"orders_{side}"
        )
        pairs = null_safe_join(pairs, order_counts, [f"hash_{side}"])
    return pairs


def select_master_patients(orders: DataFrame) -> DataFrame:
    """Map each patient in the pseudonymized orders to the member of their duplicate cluster with the most orders."""
    patients = _materialize_patients(orders, "patient_pseudo_id")
    clusters = connected_components(
        materialize(_find_similar_pairs(patients)), "key_a", "key_b"
    ).toDF(_PATIENT_KEY, "group")
    members = prefilter_by_key_hash(
        patients, _PATIENT_KEY, clusters.select(_PATIENT_KEY)
    ).join(clusters, _PATIENT_KEY)
    masters = members.groupBy("group").agg(
        F.min(
            struct(-col("orders_matched_count"), _PATIENT_KEY, "patient_pseudo_id")
        ).alias("master"),
        count("*").alias("group_patients"),
        F.sum("orders_matched_count").alias("group_orders"),
    )
    # Most patients have no duplicates, so they skip the aggregation and default to being their own master.
    return patients.join(
        null_safe_join(clusters, masters, ["group"]), _PATIENT_KEY, "left"
    ).select(
        _PATIENT_KEY,
        coalesce(f"master.{_PATIENT_KEY}", _PATIENT_KEY).alias("master_hash"),
        coalesce("master.patient_pseudo_id", "patient_pseudo_id").alias(
            "master_pseudo_id"
        ),
        coalesce("group_patients", lit(1)).alias("group_patients"),
        coalesce("group_orders", "orders_matched_count").alias("group_orders"),
    )


def find_identity_clusters(order_versions: DataFrame) -> DataFrame:
    """Group identities that appear on different versions of the same order into connected components."""
    order_identities = materialize(
        order_versions.filter(has_identity())
        .select(
            col("id").alias("order_id"),
            natural_key_hash(order_identity()).alias(_PATIENT_KEY),
        )
        .distinct()
    )
    shared_orders = (
        order_identities.groupBy("order_id")
        .agg(
            count("*").alias("identities"), F.min(_PATIENT_KEY).alias("first_identity")
        )
        .filter(col("identities") > 1)
    )
    members = materialize(null_safe_join(order_identities, shared_orders, ["order_id"]))
    # Linking each identity to one representative per order yields the same components as linking all pairs.
    clusters = connected_components(members, _PATIENT_KEY, "first_identity").toDF(
        _PATIENT_KEY, "tangle_id"
    )
    cluster_sizes = clusters.groupBy("tangle_id").agg(count("*").alias("tangle_size"))
    return null_safe_join(clusters, cluster_sizes, ["tangle_id"]).join(
        _count_linked_identities(members), _PATIENT_KEY
    )


def _count_linked_identities(members: DataFrame) -> DataFrame:
    """Count the distinct other identities that each identity shares an order with.

    The count for its largest order (the one with the most identities) is already known. Only its other orders are
    joined to find additional identities, which avoids a quadratic self-join on an order with very many identities.
    """
    largest_orders = (
        members.groupBy(_PATIENT_KEY)
        .agg(F.max(struct("identities", "order_id")).alias("largest"))
        .selectExpr(
            _PATIENT_KEY,
            "largest.order_id AS main_order",
            "largest.identities - 1 AS main_links",
        )
    )
    order_identities = members.select("order_id", _PATIENT_KEY)
    other_orders = null_safe_join(
        order_identities, largest_orders, [_PATIENT_KEY]
    ).filter("order_id != main_order")
    pairs = null_safe_join(
        other_orders, order_identities.toDF("order_id", "other"), ["order_id"]
    )
    extra_links = (
        null_safe_join(
            pairs,
            order_identities.toDF("main_order", "other"),
            ["main_order", "other"],
            "left_anti",
        )
        .groupBy(_PATIENT_KEY)
        .agg(count_distinct("other").alias("further_links"))
    )
    link_count = col("main_links") + zeroifnull("further_links")
    return largest_orders.join(extra_links, _PATIENT_KEY, "left").select(
        _PATIENT_KEY, link_count.alias("links")
    )


def _materialize_patients(orders: DataFrame, *attributes: str) -> DataFrame:
    return materialize(
        aggregate_patients(orders, "identity_key", "birthdate", *attributes).drop(
            "sex_normalized"
        )
    )


def _find_similar_pairs(patients: DataFrame) -> DataFrame:
    # Keys in a block share the birth date suffix. Stripping it preserves distances and makes signatures more selective.
    names = left(
        "identity_key",
        length("identity_key") - length(col("birthdate").cast("string")) - 1,
    )
    return find_similar_pairs_in_small_blocks(
        patients.withColumn("names", names), _PATIENT_KEY, "birthdate", "names"
    )
