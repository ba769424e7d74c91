"""Build identity records and generate candidate pairs for record linkage."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from assaymart.functions.identity import normalize_name, modal_value, pseudonymize
from assaymart.functions.rules import order_identity
from assaymart.identity.linkage.fourth_field import SharedBlocks
from assaymart.mart.patients import is_identified
from assaymart.operators.grouping import regroup
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import null_safe_join
from assaymart.operators.similarity import find_similar_pairs
from assaymart.sources.scratch import materialize

IDENTITY_FIELDS = ("first", "last", "middle", "birth")
_SEPARATOR = ", '|', "


def record_id() -> Column:
    """Return an order's record ID: the hash of its identity key, falling back to its partial identity."""
    names = [
        normalize_name(col(name)) for name in ("firstname", "lastname", "middlename")
    ]
    partial_identity = to_json(array(*names, col("birthdate").cast("string")))
    return sha2(coalesce(order_identity(), partial_identity), 256)


def build_identity_records(
    orders: DataFrame, window: LoadWindow, salt: Column
) -> DataFrame:
    """Return one row per ``record_id`` with its identity fields, ``orders`` count and, for patients, ``pseudonym``.

    ``standing`` is a sort key that ranks records: patients first, then by descending order count.
    """
    aggregated = orders.groupBy("record_id").agg(
        F.min(struct("firstname", "lastname", "middlename", "birthdate")).alias(
            "typed"
        ),
        modal_value(nullif("sex", lit(0))).alias("sex"),
        count("*").alias("orders"),
        (count_if(is_identified(window)) > 0).alias("is_patient"),
    )
    return aggregated.select("*", "typed.*").select(
        "record_id",
        *(
            _normalize_name(f"{field}name").alias(field)
            for field in ("first", "last", "middle")
        ),
        col("birthdate").cast("string").alias("birth"),
        "sex",
        "orders",
        when(col("is_patient"), pseudonymize(order_identity(), salt)).alias(
            "pseudonym"
        ),
        expr("struct(NOT is_patient AS is_stray, -orders AS rarity, record_id)").alias(
            "standing"
        ),
    )


def generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Pair each materialized record (``own``) with every similar, higher-ranked patient (``other``).

    Similarity depends only on the two records. Allowing for swapped first and last names, they are similar if

    * three fields match exactly, regardless of the fourth (a missing middle name counts as a value); or
    * one has three or four unabbreviated fields, and the total edit distance over those is at most two; or
    * one has only two unabbreviated fields, and both match exactly.

    A patient matching on three fields is always paired if the fourth is close to that of ``own``. Other patients with
    the same shared fields, sex and initials all compare identically with ``own``, so the highest-ranked one represents
    them and the orders of the rest become its ``rival_orders``. Patients identical in every field and in sex are
    collapsed into the highest-ranked one.
    ``lookalikes`` counts the other patients who share all the values that the pair has in common.

    Links always point to a higher-ranked record, so they cannot form a cycle.
    """
    similar_keys = _find_similar_blocking_keys(records)
    columns = ("record_id", "standing", "orders", "view", "fields", "fourth", "kind")
    candidate_keys = materialize(
        _find_candidate_blocking_keys(records, similar_keys).select(
            *columns, "is_whole", "is_partial", "is_patient"
        )
    )
    patient_groups = materialize(
        candidate_keys.filter("is_patient")
        .groupBy("view", "is_whole", "kind")
        .agg(
            F.min("standing").alias("best"),
            F.sum("orders").alias("orders"),
            count("*").alias("patients"),
        )
        .select(
            "view",
            col("is_whole").alias("shows_all"),
            "best",
            expr("IF(is_whole, 0, orders + best.rarity) AS others"),
            F.sum("patients").over(Window.partitionBy("view")).alias("patients"),
        )
    )
    is_selective = _is_selective_key()
    matches = [
        null_safe_join(
            probe_keys.select("standing", "view", "is_whole"), target_groups, ["view"]
        ).selectExpr(
            "standing", "best", "patients", "IF(is_whole, others, NULL) AS rivals"
        )
        for probe_keys, target_groups in (
            (candidate_keys.filter(is_selective & ~col("is_partial")), patient_groups),
            (candidate_keys.filter(~is_selective), patient_groups.filter("shows_all")),
            (
                null_safe_join(candidate_keys, similar_keys, ["view"]).withColumn(
                    "view", col("near_view")
                ),
                patient_groups,
            ),
        )
    ]
    shared_blocks = SharedBlocks.of(candidate_keys)
    matched_pairs = materialize(
        reduce(DataFrame.union, matches)
        .union(shared_blocks.alike().selectExpr("standing", "best", "patients", "NULL"))
        .filter("best < standing")
        .groupBy(
            col("standing.record_id").alias("own_id"),
            col("best.record_id").alias("other_id"),
        )
        .agg(
            zeroifnull(F.min("rivals")).alias("rival_orders"),
            F.min("patients").alias("patients"),
        )
    )
    pairs = matched_pairs.unionByName(shared_blocks.stand_ins(matched_pairs))
    for side in ("own", "other"):
        details = records.select(
            col("record_id").alias(f"{side}_id"), struct("*").alias(side)
        )
        pairs = null_safe_join(pairs, details, [f"{side}_id"])
    return pairs.selectExpr(
        "own", "other", "rival_orders", "greatest(patients - 2, 0) AS lookalikes"
    )


def sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Sample unrelated pairs by hashing records into buckets of about two and taking one pair per bucket."""
    bucket = pmod(xxhash64("record_id"), lit(record_count // 2 + 1))
    record = struct(*records.columns)
    pairs = records.groupBy(bucket).agg(
        F.min(record).alias("own"), F.max(record).alias("other")
    )
    return pairs.filter("own.record_id != other.record_id").select("own", "other")


def count_shared_field_values(records: DataFrame) -> DataFrame:
    """Count the other records that share each of a record's ``IDENTITY_FIELDS`` values, keyed by ``standing``."""
    values = records.unpivot(
        "standing", list(IDENTITY_FIELDS), "field", "value"
    ).dropna()
    counts = values.groupBy("field", "value").agg((count("*") - 1).alias("others"))
    values_with_counts = null_safe_join(
        values, counts.hint("merge"), ["field", "value"]
    )
    return values_with_counts.groupBy("standing").agg(
        *(
            F.max(when(col("field") == field, col("others"))).alias(field)
            for field in IDENTITY_FIELDS
        )
    )


def _normalize_name(column: str) -> Column:
    """Lowercase a name and strip whitespace, periods, combining marks and the diaeresis on ё."""
    normalized = regexp_replace(
        translate(lower(column), "ё", "е"), r"[\p{M}\p{Z}\s.]", ""
    )
    return nullif(normalized, lit(""))


def _build_blocking_keys(records: DataFrame) -> DataFrame:
    """Return one blocking key (``view``) per combination of two or more ``fields`` present in a record.

    A key ``is_whole`` if it covers exactly the record's unabbreviated fields. A three-field key omits a ``fourth``
    field, and ``is_partial`` unless it includes all fields of the record's ``is_whole`` key.
    """
    key_exprs = [
        f"named_struct('fields', array{fields}, 'text', concat({_SEPARATOR.join(fields)}))"
        for size in (2, 3, 4)
        for fields in combinations(IDENTITY_FIELDS, size)
    ]
    unabbreviated_fields = array_compact(
        array(*(when(length(field) > 1, field) for field in IDENTITY_FIELDS))
    )
    spelled_out = col("spelled_out")
    covers_unabbreviated = (F.size(spelled_out) > 1) & (
        F.size(array_except(spelled_out, "fields")) == 0
    )
    omitted_value = coalesce(
        *(
            when(~array_contains("fields", field), col(field))
            for field in IDENTITY_FIELDS
        )
    )
    has_three_fields = F.size("fields") == 3
    initials = "left(first, 1), left(last, 1), left(middle, 1)"
    return (
        records.fillna("", ["middle"])
        .withColumn("spelled_out", unabbreviated_fields)
        .select("*", expr(f"inline(array({', '.join(key_exprs)}))"))
        .dropna(subset="text")
        .withColumns(
            {
                "view": xxhash64("fields", "text"),
                "is_whole": col("fields") == spelled_out,
                "is_partial": has_three_fields & ~covers_unabbreviated,
                "fourth": when(has_three_fields & (omitted_value != ""), omitted_value),
                "is_patient": isnotnull("pseudonym"),
                # A patient with identical first and last names is never compared with the names swapped.
                "kind": expr(f"array(string(sex), {initials}, string(first <=> last))"),
            }
        )
    )


def _build_blocking_keys_with_name_swap(records: DataFrame) -> DataFrame:
    """Build blocking keys for the original and swapped first and last names. Swapped keys never set ``is_patient``."""
    swapped = _build_blocking_keys(
        records.withColumns({"first": col("last"), "last": col("first")})
    )
    return _build_blocking_keys(records).union(
        swapped.withColumn("is_patient", lit(False))
    )


def _is_selective_key() -> Column:
    return col("is_whole") | (F.size("fields") > 2)


def _find_similar_blocking_keys(records: DataFrame) -> DataFrame:
    """Pair three- or four-field keys (``view``, ``near_view``) within edit distance two, if either ``is_whole``."""
    keys = _build_blocking_keys_with_name_swap(records).filter(F.size("fields") > 2)
    distinct_keys = keys.groupBy("view", xxhash64("fields").alias("block"), "text").agg(
        F.max("is_whole").alias("whole")
    )
    pairs = materialize(
        find_similar_pairs(
            materialize(distinct_keys), "view", "block", "text", wanted="whole"
        )
    )
    return (
        pairs.select("key_a", "key_b")
        .union(pairs.select("key_b", "key_a"))
        .toDF("view", "near_view")
    )


def _find_candidate_blocking_keys(
    records: DataFrame, similar_keys: DataFrame
) -> DataFrame:
    """Return the blocking keys that can produce a pair. Most cannot, and are pruned using only their hashes."""
    records = records.withColumn("tag", xxhash64("record_id"))
    keys = _build_blocking_keys_with_name_swap(records)
    key_flags = keys.groupBy("view").agg(
        ((count("*") > 1) & bool_or(_is_selective_key())).alias("is_shared")
    )
    candidate_keys = (
        key_flags.filter("is_shared").select("view").union(similar_keys.select("view"))
    )
    matched_keys = null_safe_join(
        keys.select("view", "tag"), candidate_keys.hint("merge"), ["view"], "left_semi"
    )
    keys_by_record = regroup(matched_keys, "tag").agg(
        collect_set("view").alias("meeting")
    )
    return _build_blocking_keys_with_name_swap(
        materialize(records.join(keys_by_record, "tag"))
    ).filter("array_contains(meeting, view)")
