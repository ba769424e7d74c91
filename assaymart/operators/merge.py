"""Idempotent merges with change detection.

A merge returns only the rows that need to be written, each tagged with its ``action``. Merging the same rows again
returns nothing, which makes retries, overlapping windows and replays safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct
from pyspark.sql.types import StructField

from assaymart.functions.documents import fingerprint, contains_map_type
from assaymart.functions.labels import first_matching_label
from assaymart.operators.joins import null_safe_join

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

_OLD_PREFIX = "_old_"
_IS_STORED = "_is_stored"


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Tag every row with the given change ``action``."""
    return df.withColumn(ACTION, lit(action))


def insert_if_absent(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not yet stored, tagged as inserts."""
    return with_action(incoming.join(stored, list(key), "left_anti"), INSERTED)


def with_deletions(changes: DataFrame, deleted_keys: DataFrame) -> DataFrame:
    """Append a key-only tombstone row to ``changes`` for each of ``deleted_keys``."""
    return changes.unionByName(
        with_action(deleted_keys, DELETED), allowMissingColumns=True
    )


def upsert_changed(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    mutable_cols: Sequence[str],
    version: Sequence[str] = (),
    broadcast: bool = False,
) -> DataFrame:
    """Return the incoming rows that are new or differ from their stored row in any of ``mutable_cols``.

    An updated row takes all mutable columns from ``incoming``, including nulls, and keeps its other stored values.
    If ``version`` columns are given, a stored row is replaced only by a higher version.

    Keys must be unique on both sides. Parts of a composite key may be null. Set ``broadcast`` only if ``stored`` is
    known to be small.
    """
    compared = [incoming.schema[name] for name in mutable_cols]
    fingerprints = {
        field.name: fingerprint([field])
        for field in compared
        if contains_map_type(field.dataType)
    }
    old = _prefix_stored_columns(
        stored.select(*incoming.columns).withColumns(fingerprints),
        key,
        "broadcast" if broadcast else "merge",
    )
    joined = (
        incoming.join(old, key[0], "left")
        if len(key) == 1
        else null_safe_join(incoming, old, key, "left")
    )
    should_update = is_changed(compared)
    if version:
        should_update &= _is_newer(version)
    select_exprs = (
        (
            name
            if name in (*key, *mutable_cols)
            else f"IF({_IS_STORED}, {_OLD_PREFIX}{name}, {name}) AS {name}"
        )
        for name in incoming.columns
    )
    action = f"IF({_IS_STORED}, '{UPDATED}', '{INSERTED}') AS {ACTION}"
    return joined.filter(isnull(_IS_STORED) | should_update).selectExpr(
        *select_exprs, action
    )


def upsert_newer_versions(
    stored: DataFrame, incoming: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are new or have a higher ``version``. Updates replace the entire stored row.

    Only the key and version columns of ``stored`` are read, so ``incoming`` need not have the other columns yet.
    """
    joined = incoming.join(
        _prefix_stored_columns(stored.select(key, *version), [key], "merge"),
        key,
        "left",
    )
    action = f"IF({_IS_STORED}, '{UPDATED}', '{INSERTED}') AS {ACTION}"
    return joined.filter(isnull(_IS_STORED) | _is_newer(version)).selectExpr(
        *incoming.columns, action
    )


def diff_tables(
    actual: DataFrame, expected: DataFrame, key: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Return the keys where two tables differ, with ``drift``: ``missing`` from ``actual``, ``extra`` or ``different``.

    Only the key and a fingerprint of each row are shuffled.
    """
    row_hash = fingerprint(
        expected.schema[name] for name in compared if name not in key
    )
    actual_hashes = actual.select(*key, row_hash.alias("_kept")).hint("merge")
    joined = expected.select(*key, row_hash.alias("_expected")).join(
        actual_hashes, list(key), "full"
    )
    drift = first_matching_label(
        missing=isnull("_kept"),
        extra=isnull("_expected"),
        different=expr("_kept != _expected"),
    )
    return joined.select(*key, drift.alias("drift")).dropna(subset="drift")


def is_changed(compared: Sequence[StructField]) -> Column:
    """Return whether any ``compared`` field differs between a row and the stored row joined to it.

    Stored fields that contain maps must already be fingerprinted. Nulls compare equal and map order is ignored.
    """
    conditions = [
        f"{field.name} <=> {_OLD_PREFIX}{field.name}"
        for field in compared
        if not contains_map_type(field.dataType)
    ]
    is_same = expr(" AND ".join(["true", *conditions]))
    for field in compared:
        if contains_map_type(field.dataType):
            is_same &= fingerprint([field]).eqNullSafe(col(_OLD_PREFIX + field.name))
    return ~is_same


def _is_newer(version: Sequence[str]) -> Column:
    return struct(*version) > struct(
        *(col(_OLD_PREFIX + name).alias(name) for name in version)
    )


def _prefix_stored_columns(
    stored: DataFrame, key: Sequence[str], join_hint: str
) -> DataFrame:
    columns = (
        name if name in key else f"{name} AS {_OLD_PREFIX}{name}"
        for name in stored.columns
    )
    # Stored rows take far more memory than their file size suggests, so Spark must not auto-broadcast them.
    return stored.selectExpr(*columns, f"true AS {_IS_STORED}").hint(join_hint)
