"""The patient dimension and the order-to-patient map.

The source has no patient table. A patient is a distinct combination of cleaned name and birth date, linked to the
orders with that identity. Names and the salt are never stored.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from assaymart.functions.identity import (
    modal_value,
    natural_key_hash,
    pseudonymize,
    review_flag,
)
from assaymart.functions.reuse import built_once
from assaymart.functions.rules import (
    collection_time,
    has_identity,
    live_strict,
    order_identity,
)
from assaymart.mart.log import Load
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    ORDER_MAP,
    PATIENT_ALIASES,
    PATIENT_ORDERS,
    PATIENTS,
    UPDATED_AT,
)
from assaymart.operators.grouping import first_per_key
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import BatchKeyFilter, null_safe_join
from assaymart.operators.merge import (
    ACTION,
    INSERTED,
    UPDATED,
    insert_if_absent,
    with_action,
)
from assaymart.session import run_concurrently
from assaymart.sources.lab import LabSource, TableSubset
from assaymart.sources.scratch import materialize_batch


@built_once
def is_identified(window: LoadWindow) -> Column:
    """Return whether an order is active, has a patient identity and was created in the window."""
    return live_strict() & has_identity() & window.contains(col("creationtimestamp"))


def identified_orders(orders: DataFrame, window: LoadWindow) -> DataFrame:
    """Return the orders that pass :func:`is_identified`, with their ``identity_key``, its hash and ``collected_at``."""
    return (
        orders.filter(is_identified(window))
        .withColumnRenamed("id", "order_id")
        .withColumns(
            {"identity_key": order_identity(), "collected_at": collection_time()}
        )
        .withColumn("natural_key_hash", natural_key_hash(col("identity_key")))
    )


def pseudonymized_orders(source: LabSource, window: LoadWindow) -> DataFrame:
    """Return :func:`identified_orders` with each order's ``patient_pseudo_id``."""
    pseudonym = pseudonymize(col("identity_key"), source.salt())
    return identified_orders(
        source.part(TableSubset.NEW_ORDERS, window), window
    ).withColumn("patient_pseudo_id", pseudonym)


def aggregate_patients(
    orders: DataFrame, *attributes: str, **aggregates: Column
) -> DataFrame:
    """Aggregate identified orders to one row per patient, with the order count, most frequent sex and ``aggregates``.

    ``attributes`` lists columns to keep that are determined by the identity, such as the birth date or the pseudonym.
    """
    # The hash is longer than the key and does not compress, so compute it after the shuffle when the key is kept.
    has_identity_key = "identity_key" in attributes
    patients = orders.groupBy(
        *([] if has_identity_key else ["natural_key_hash"]), *attributes
    ).agg(
        count("*").alias("orders_matched_count"),
        modal_value(col("sex")).cast("string").alias("sex_normalized"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    if not has_identity_key:
        return patients
    return patients.select(
        natural_key_hash(col("identity_key")).alias("natural_key_hash"), "*"
    )


def upsert_accumulate(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Build dimension upserts that add to the stored order counts. ``incoming`` must cover newly linked orders only."""
    existing = stored.select(
        "natural_key_hash",
        struct(*PATIENTS.frozen, "orders_matched_count").alias("old"),
    )
    merged = incoming.join(existing, "natural_key_hash", "left").selectExpr(
        "natural_key_hash",
        *(f"IF(old IS NULL, {name}, old.{name}) AS {name}" for name in PATIENTS.frozen),
        "orders_matched_count + zeroifnull(old.orders_matched_count) AS orders_matched_count",
        f"IF(old IS NULL, '{INSERTED}', '{UPDATED}') AS {ACTION}",
    )
    return merged.withColumn(
        "needs_manual_review", review_flag(col("orders_matched_count"))
    )


def load_patients(
    source: LabSource, mart: Mart, window: LoadWindow, stamp: datetime | None = None
) -> list[Load]:
    """Upsert the window's patients and link their new orders. Existing patient-order links are never removed.

    Changed rows get ``stamp`` as their ``updated_at``, which defaults to the end of the window.
    """
    stamp = stamp or window.end
    patient_orders = pseudonymized_orders(source, window).select(
        *PATIENT_ORDERS.key, "patient_pseudo_id", "birthdate", "sex"
    )
    patient_orders = materialize_batch(
        _find_new_claims(mart, _resolve_claim_aliases(mart, patient_orders))
    )
    # Don't inline the keys as literals, which would leak unsalted name hashes into query plans and logs.
    stored = mart.read_around(
        PATIENTS,
        BatchKeyFilter(patient_orders, "natural_key_hash", listed=0),
        "natural_key_hash",
    )
    changes = {
        PATIENTS: upsert_accumulate(
            stored, aggregate_patients(patient_orders, "patient_pseudo_id", "birthdate")
        ),
        PATIENT_ORDERS: patient_orders,
    }
    return run_concurrently(
        mart.spark, lambda table: mart.write(table, changes[table], stamp), changes
    )


def load_order_map(mart: Mart, window: LoadWindow) -> list[Load]:
    """Update the order map for the patients changed in the window.

    An order whose identity was corrected is linked to several patients. It maps to the most recently updated one, with
    ties broken by the smallest pseudonym. Only these contested orders and new ones can change the map, so a patient's
    other orders, which may be many, are skipped.
    """
    changed_patients = mart.changed_since(PATIENTS, window).select(
        "natural_key_hash", "patient_pseudo_id", UPDATED_AT
    )
    patient_orders = mart.read(PATIENT_ORDERS)
    order_filter = BatchKeyFilter(patient_orders, "order_id")
    if not mart.is_all_changed(PATIENT_ORDERS, window, unseen_by=ORDER_MAP.target):
        new_links = mart.changed_since(
            PATIENT_ORDERS, window, unseen_by=ORDER_MAP.target
        )
        order_filter = BatchKeyFilter(
            new_links.union(patient_orders.filter("is_contested")), "order_id"
        )
        patient_orders = mart.read_touched(PATIENT_ORDERS, order_filter, "order_id")
    candidates = null_safe_join(
        patient_orders.drop(UPDATED_AT), changed_patients, ["natural_key_hash"]
    )
    order_map = first_per_key(
        candidates, ["order_id"], [desc(UPDATED_AT), "patient_pseudo_id"]
    )
    return [mart.merge(ORDER_MAP, order_map, window.end, order_filter)]


def patients_with_order_ids(mart: Mart) -> DataFrame:
    """Return the dimension with each patient's orders collected into the ascending array ``order_ids``.

    Intended for consumers that need the array. It puts all of a patient's orders in a single row, so jobs join
    ``dim_patient_order`` instead.
    """
    order_ids_by_patient = (
        mart.read(PATIENT_ORDERS)
        .groupBy("natural_key_hash")
        .agg(sort_array(collect_list("order_id")).alias("order_ids"))
    )
    return (
        mart.read(PATIENTS)
        .join(order_ids_by_patient, "natural_key_hash")
        .select(
            "natural_key_hash",
            "patient_pseudo_id",
            "order_ids",
            "birthdate",
            "sex_normalized",
            "orders_matched_count",
            "needs_manual_review",
            UPDATED_AT,
        )
    )


def _resolve_claim_aliases(mart: Mart, patient_orders: DataFrame) -> DataFrame:
    """Replace each merged identity in ``patient_orders`` with that of its master patient."""
    if mart.is_empty(PATIENT_ALIASES):
        return patient_orders
    identity_columns = ("natural_key_hash", "patient_pseudo_id", "birthdate")
    masters = mart.read(PATIENTS).selectExpr(
        "natural_key_hash AS master_hash",
        f"struct({', '.join(identity_columns)}) master",
    )
    aliases = null_safe_join(
        mart.read(PATIENT_ALIASES), masters, ["master_hash"]
    ).select("natural_key_hash", "master")
    joined = null_safe_join(patient_orders, aliases, ["natural_key_hash"], "left")
    return joined.withColumns(
        {name: coalesce(f"master.{name}", name) for name in identity_columns}
    ).drop("master")


def _find_new_claims(mart: Mart, patient_orders: DataFrame) -> DataFrame:
    """Return the patient-order links not yet stored, with ``is_contested`` set if the order already has a stored link."""
    if mart.is_empty(PATIENT_ORDERS):
        return with_action(patient_orders, INSERTED).withColumn(
            "is_contested", lit(False)
        )
    if mart.is_large(PATIENT_ORDERS):
        # Materialize the batch: filtering the stored rows reads it again, and a live source might change between reads.
        patient_orders = materialize_batch(patient_orders)
    stored = mart.read_around(
        PATIENT_ORDERS, BatchKeyFilter(patient_orders, "order_id"), "order_id"
    )
    matching_links = stored.selectExpr("order_id AS listed_id").filter(
        col("listed_id") == col("order_id").outer()
    )
    return insert_if_absent(stored, patient_orders, PATIENT_ORDERS.key).withColumn(
        "is_contested", matching_links.exists()
    )
