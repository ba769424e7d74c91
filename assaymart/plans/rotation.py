"""Salt rotation: re-pseudonymise a populated mart with a new salt."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    raise_error,
)

from assaymart.functions.identity import natural_key_hash, pseudonymize
from assaymart.functions.rules import has_identity, order_identity
from assaymart.mart.history import with_history
from assaymart.mart.log import Load
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    CASES,
    HISTORIES,
    PATIENT_ORDERS,
    PATIENTS,
    STORED_TABLES,
    Table,
)
from assaymart.operators.joins import (
    null_safe_join,
    copartitioned_join,
    prefilter_by_key_hash,
)
from assaymart.session import run_concurrently
from assaymart.sources.scratch import materialize

_PSEUDONYM = "patient_pseudo_id"
_OWNER = ("order_id", _PSEUDONYM)
_MAX_BROADCAST_OWNERS = 100_000


def repseudonymize(
    old_mart: Mart, new_mart: Mart, orders: DataFrame, salt: Column
) -> None:
    """Copy a mart into an empty one, regenerating every patient's pseudonym with a new salt.

    The mart stores no names, so ``orders`` must contain the identity of every stored patient; include the audit trail
    if names have been corrected. Patients who shared a pseudonym are disambiguated by their orders, which is why
    histories are recomputed. The copy is committed atomically and contains no old pseudonyms.

    Bucketed measurements and cases keep their bucketing. Only each order line's pseudonym is shuffled.
    """
    if new_mart.log.marks:
        raise ValueError(f"{new_mart.location} holds a mart already")
    patients = _with_new_pseudonyms(old_mart.read(PATIENTS), orders, salt)
    defaults, overrides = _build_pseudonym_mappings(
        patients, old_mart.read(PATIENT_ORDERS)
    )
    last_run_time = max((load.run_time for load in old_mart.log.loads), default=None)

    def add_new_pseudonym(df: DataFrame) -> DataFrame:
        df = null_safe_join(
            null_safe_join(df, defaults, [_PSEUDONYM], "left"),
            overrides,
            _OWNER,
            "left",
        )
        return df.withColumn(
            "new_pseudo_id", coalesce("new_pseudo_id", "usual_pseudo_id")
        ).drop("usual_pseudo_id")

    def write(table: Table, df: DataFrame, num_buckets: int = 0) -> Load:
        return new_mart.rewrite(
            table,
            df.withColumn(_PSEUDONYM, col("new_pseudo_id")),
            last_run_time,
            num_buckets,
        )

    def rewrite_table(table: Table) -> list[Load]:
        if _PSEUDONYM not in table.columns:
            return [new_mart.rewrite(table, old_mart.read(table), last_run_time)]
        if not table.bucketed_by:
            return [
                write(
                    table,
                    (
                        patients
                        if table == PATIENTS
                        else add_new_pseudonym(old_mart.read(table))
                    ),
                )
            ]
        if not (num_buckets := old_mart.buckets_of(table)):
            return [
                write(table, _remap_wide_rows(old_mart.read(table), add_new_pseudonym))
            ]
        bucketed, unbucketed = old_mart.read_bucketed(table)
        lines = add_new_pseudonym(
            bucketed.select(table.bucketed_by, *_OWNER).distinct()
        )
        remapped = copartitioned_join(
            bucketed, lines.hint("shuffle_hash"), table.bucketed_by, _OWNER, "left"
        )
        return [
            write(table, remapped, num_buckets),
            write(table, _remap_wide_rows(unbucketed, add_new_pseudonym)),
        ]

    tables_to_copy = [
        table
        for table in STORED_TABLES
        if table != HISTORIES and not old_mart.is_empty(table)
    ]
    loads = [
        load
        for written in run_concurrently(new_mart.spark, rewrite_table, tables_to_copy)
        for load in written
    ]
    if not old_mart.is_empty(HISTORIES):
        loads.append(
            new_mart.merge(
                HISTORIES,
                with_history(new_mart.preview(*loads).read(CASES)),
                last_run_time,
            )
        )
    new_mart.log.commit(
        loads,
        {
            name: replace(watermark, seen=0)
            for name, watermark in old_mart.log.marks.items()
        },
    )


def _build_pseudonym_mappings(
    patients: DataFrame, order_links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the default old-to-new pseudonym mapping and the per-order overrides that resolve pseudonym collisions."""
    default_id = min_by("new_pseudo_id", "natural_key_hash").alias("usual_pseudo_id")
    defaults = materialize(
        patients.groupBy(_PSEUDONYM).agg(default_id, count("*").alias("holders"))
    )
    shared_ids = defaults.filter("holders > 1")
    colliding = prefilter_by_key_hash(
        patients, _PSEUDONYM, shared_ids.select(_PSEUDONYM)
    ).join(shared_ids, _PSEUDONYM)
    non_default = colliding.filter(col("new_pseudo_id") != col("usual_pseudo_id"))
    overrides = materialize(
        null_safe_join(
            prefilter_by_key_hash(
                order_links, "natural_key_hash", non_default.select(*PATIENTS.key)
            ),
            non_default,
            PATIENTS.key,
        )
        .groupBy(*_OWNER)
        .agg(F.min("new_pseudo_id").alias("new_pseudo_id"))
    )
    return defaults.drop("holders"), overrides


def _remap_wide_rows(
    wide_df: DataFrame, add_new_pseudonym: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the new pseudonym to wide rows. With few orders (e.g. control lines), broadcast to avoid shuffling them."""
    owners = materialize(wide_df.select(*_OWNER).distinct())
    if owners.count() > _MAX_BROADCAST_OWNERS:
        return add_new_pseudonym(wide_df)
    return null_safe_join(wide_df, broadcast(add_new_pseudonym(owners)), _OWNER, "left")


def _with_new_pseudonyms(
    patients: DataFrame, orders: DataFrame, salt: Column
) -> DataFrame:
    key = col("identity_key")
    new_pseudonyms = (
        orders.filter(has_identity())
        .select(order_identity().alias("identity_key"))
        .distinct()
        .select(
            natural_key_hash(key).alias("natural_key_hash"),
            pseudonymize(key, salt).alias("new_pseudo_id"),
        )
    )
    unmatched_error = raise_error(
        concat(lit("no order carries the identity of patient "), "natural_key_hash")
    )
    joined = patients.join(new_pseudonyms, "natural_key_hash", "left")
    return materialize(
        joined.withColumn("new_pseudo_id", coalesce("new_pseudo_id", unmatched_error))
    )
