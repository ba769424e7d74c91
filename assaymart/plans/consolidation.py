"""Merge duplicate patients across a populated mart so that each history covers all of a person's identities."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from assaymart.functions.labels import first_matching_label
from assaymart.mart.cases import attach_demographics, read_referenced_patients
from assaymart.mart.history import renew_timelines
from assaymart.mart.log import Load
from assaymart.mart.patients import upsert_accumulate
from assaymart.mart.store import Mart
from assaymart.mart.tables import (
    CASES,
    MEASUREMENTS,
    ORDER_MAP,
    PATIENT_ALIASES,
    PATIENT_ORDERS,
    PATIENTS,
    Table,
)
from assaymart.operators.joins import (
    BatchKeyFilter,
    broadcast_if_small,
    null_safe_join,
    prefilter_by_key_hash,
    salted_join,
)
from assaymart.operators.merge import (
    UPDATED,
    insert_if_absent,
    upsert_changed,
    with_action,
    with_deletions,
)
from assaymart.session import run_concurrently
from assaymart.sources.scratch import materialize, scratch_scope

_PATIENT = "natural_key_hash"
_MASTER = "master_hash"
_PSEUDONYM = "patient_pseudo_id"


def consolidate(mart: Mart, assignment: DataFrame, run_time: datetime) -> list[Load]:
    """Merge each patient ``natural_key_hash`` in ``assignment`` into the master record ``master_hash``.

    A master receives its duplicates' orders and keeps its own pseudonym, birth date and sex. Duplicates are deleted and
    recorded as aliases so that a later refresh does not recreate them. Order map rows, measurements and cases are
    reassigned by order, so an unrelated patient who shares a duplicate's pseudonym keeps their rows.

    Patients that map to themselves or are not in the mart are skipped, so a rerun writes nothing. Raises ``ValueError``
    if a duplicate has multiple masters, or a master is unknown or itself a duplicate. All tables change in one commit.
    """
    with mart.log.exclusive(), scratch_scope(mart.spark):
        duplicates = materialize(_get_patients_to_merge(mart, assignment))
        if duplicates.isEmpty():
            return []
        _require_final_masters(duplicates)
        candidate_orders = prefilter_by_key_hash(
            mart.read(PATIENT_ORDERS), _PATIENT, duplicates.select(_PATIENT)
        )
        order_links = materialize(
            null_safe_join(candidate_orders, duplicates, [_PATIENT])
        )
        owners = materialize(_owners(mart, order_links))
        order_filter = BatchKeyFilter(owners, "order_id")
        owner_lookup = broadcast_if_small(owners, owners.count())
        changes = {
            PATIENT_ALIASES: _alias_changes(mart, duplicates),
            **_patient_changes(mart, duplicates, order_links),
        }
        for table in (ORDER_MAP, MEASUREMENTS):
            df = salted_join(
                mart.read_touched(table, order_filter, "order_id"),
                owner_lookup,
                "order_id",
                table.key[0],
            )
            reassigned = df.filter(f"NOT {_PSEUDONYM} <=> owner").withColumn(
                _PSEUDONYM, col("owner")
            )
            changes[table] = with_action(reassigned, UPDATED)
        loads = run_concurrently(
            mart.spark,
            lambda table: mart.write(table, changes[table], run_time),
            changes,
        )
        case_load = _reassign_cases(mart.preview(*loads), duplicates, owners, run_time)
        loads += [case_load, renew_timelines(mart, case_load)]
        mart.log.commit(loads)
    return loads


def _get_patients_to_merge(mart: Mart, assignment: DataFrame) -> DataFrame:
    """Return the stored duplicates with their own and their master's pseudonym, resolving masters that are aliases."""
    pairs = assignment.select(_PATIENT, _MASTER)
    if not mart.is_empty(PATIENT_ALIASES):
        aliases = (
            mart.read(PATIENT_ALIASES)
            .select(_PATIENT, _MASTER)
            .toDF(_MASTER, "successor")
        )
        resolved_master = coalesce("successor", _MASTER).alias(_MASTER)
        pairs = null_safe_join(pairs, aliases, [_MASTER], "left").select(
            _PATIENT, resolved_master
        )
    pairs = materialize(pairs.filter(f"NOT {_PATIENT} <=> {_MASTER}").distinct())
    patient_keys = pairs.select(explode(array(_PATIENT, _MASTER)))
    patients = prefilter_by_key_hash(
        mart.read(PATIENTS).select(_PATIENT, _PSEUDONYM), _PATIENT, patient_keys
    )
    return null_safe_join(
        pairs.join(patients, _PATIENT),
        patients.toDF(_MASTER, "master_pseudo_id"),
        [_MASTER],
        "left",
    )


def _require_final_masters(duplicates: DataFrame) -> None:
    merged_keys = duplicates.selectExpr(
        f"{_PATIENT} AS {_MASTER}", "true AS leaves"
    ).distinct()
    error_label = first_matching_label(
        several_masters=count("*") > 1,
        unknown_master=count("master_pseudo_id") == 0,
        master_is_a_member=count("leaves") > 0,
    )
    errors = (
        null_safe_join(duplicates, merged_keys, [_MASTER], "left")
        .groupBy(_PATIENT)
        .agg(error_label.alias("fault"))
    )
    counts = dict(errors.dropna().groupBy("fault").count().collect())
    if counts:
        raise ValueError(
            f"some patients of the assignment have no single surviving master: {counts}"
        )


def _owners(mart: Mart, order_links: DataFrame) -> DataFrame:
    """Return each linked order's post-merge pseudonym as ``owner``. Orders mapped to another patient keep theirs."""
    order_map = mart.read_around(
        ORDER_MAP, BatchKeyFilter(order_links, "order_id"), "order_id"
    )
    new_owner = F.min(when(col(_PSEUDONYM) == col("mapped"), col("master_pseudo_id")))
    return (
        order_links.join(
            order_map.selectExpr("order_id", f"{_PSEUDONYM} AS mapped"), "order_id"
        )
        .groupBy("order_id")
        .agg(coalesce(new_owner, F.min("mapped")).alias("owner"))
    )


def _alias_changes(mart: Mart, duplicates: DataFrame) -> DataFrame:
    """Return upserts that record the duplicates as aliases and repoint their existing aliases to the new master."""
    stored = mart.read(PATIENT_ALIASES)
    new = duplicates.select(_PATIENT, _MASTER)
    repointed = null_safe_join(
        stored, new.toDF(_MASTER, "successor"), [_MASTER]
    ).select(_PATIENT, "successor")
    return upsert_changed(
        stored, new.union(repointed), PATIENT_ALIASES.key, PATIENT_ALIASES.mutable
    )


def _patient_changes(
    mart: Mart, duplicates: DataFrame, order_links: DataFrame
) -> dict[Table, DataFrame]:
    """Return the changes to the patient dimension and its order links, deduplicating orders per master."""
    master_links = order_links.groupBy(col(_MASTER).alias(_PATIENT), "order_id").agg(
        F.max("is_contested")
    )
    existing = mart.read_around(
        PATIENT_ORDERS, BatchKeyFilter(order_links, "order_id"), "order_id"
    )
    new_links = materialize(
        insert_if_absent(
            existing, master_links.toDF(*PATIENT_ORDERS.columns), PATIENT_ORDERS.key
        )
    )
    patients = mart.read_around(
        PATIENTS, BatchKeyFilter(duplicates, _MASTER, listed=0), _PATIENT
    )
    increments = new_links.groupBy(_PATIENT).agg(
        count("*").alias("orders_matched_count")
    )
    masters = upsert_accumulate(
        patients, increments.join(patients.select(_PATIENT, *PATIENTS.frozen), _PATIENT)
    )
    return {
        PATIENTS: with_deletions(masters, duplicates.select(_PATIENT)),
        PATIENT_ORDERS: with_deletions(
            new_links, order_links.select(*PATIENT_ORDERS.key)
        ),
    }


def _reassign_cases(
    mart: Mart, duplicates: DataFrame, owners: DataFrame, run_time: datetime
) -> Load:
    """Reassign cases to their order's owner and recompute age and sex from the surviving patients.

    Cases that keep a duplicate's pseudonym are also recomputed, since their age and sex may have come from it.
    """
    by_order = mart.read_touched(CASES, BatchKeyFilter(owners, "order_id"), "order_id")
    by_pseudonym = mart.read_touched(
        CASES, BatchKeyFilter(duplicates, _PSEUDONYM), _PSEUDONYM
    )
    headers = (
        by_order.union(by_pseudonym)
        .select("case_id", "order_id", _PSEUDONYM, "collected_at")
        .distinct()
    )
    cases = null_safe_join(headers, owners, ["order_id"], "left")
    cases = materialize(
        cases.select(
            "case_id", coalesce("owner", _PSEUDONYM).alias(_PSEUDONYM), "collected_at"
        )
    )
    # The patient join key may be skewed, so join only these narrow rows. Panels are joined back on case_id.
    demographics = attach_demographics(cases, read_referenced_patients(mart, cases))
    case_filter = BatchKeyFilter(cases, "case_id")
    stored = mart.read_around(CASES, case_filter, "case_id").drop(
        _PSEUDONYM, "collected_at", "age_years", "sex"
    )
    return mart.merge(
        CASES, stored.hint("merge").join(demographics, "case_id"), run_time, case_filter
    )
