"""Field-level comparison of record pairs."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    datediff,
    floor,
    least,
    length,
    levenshtein,
    lit,
    size,
    sort_array,
    split,
    startswith,
    transform,
    unix_date,
    when,
    xxhash64,
    zip_with,
)


class Outcome(IntEnum):
    """Agreement level for one field of a record pair. A missing field is no evidence for or against a match."""

    SAME = 0
    CLOSE = 1
    INITIAL = 2
    DIFFERENT = 3
    MISSING = 4


_NEAR_DATE_MAX_DAYS = 31
_NAME_OUTCOMES = (Outcome.SAME, Outcome.CLOSE, Outcome.INITIAL, Outcome.DIFFERENT)
# Possible outcomes for each compared field when both values are non-null.
FIELD_OUTCOMES = {
    "first": _NAME_OUTCOMES,
    "last": _NAME_OUTCOMES,
    "middle": _NAME_OUTCOMES,
    "birth": (Outcome.SAME, Outcome.CLOSE, Outcome.DIFFERENT),
    "sex": (Outcome.SAME, Outcome.DIFFERENT),
    "name_order": (Outcome.SAME, Outcome.DIFFERENT),
}


def compare_records(a: Column, b: Column) -> Column:
    """Return the comparison vector of two record structs in ``FIELD_OUTCOMES`` order, realigning swapped names."""
    has_cross_match = (a["first"] == b["last"]) | (a["last"] == b["first"])
    is_swapped = (has_cross_match & (b["first"] != b["last"])).eqNullSafe(True)
    return array(
        _compare_names(a["first"], when(is_swapped, b["last"]).otherwise(b["first"])),
        _compare_names(a["last"], when(is_swapped, b["first"]).otherwise(b["last"])),
        _compare_names(a["middle"], b["middle"]),
        _classify_outcome(
            a["birth"],
            b["birth"],
            {Outcome.CLOSE: is_near_date(a["birth"], b["birth"])},
        ),
        _classify_outcome(a["sex"], b["sex"], {}),
        _classify_outcome(is_swapped, lit(False), {}),
    )


def _compare_names(a: Column, b: Column) -> Column:
    """Compare names. They are close if one is a prefix of the other or they are within one edit (two if long)."""
    min_length = least(length(a), length(b))
    is_prefix = startswith(a, b) | startswith(b, a)
    is_typo = levenshtein(a, b, 2).between(1, when(min_length > 5, 2).otherwise(1))
    return _classify_outcome(
        a,
        b,
        {
            Outcome.CLOSE: (min_length > 2) & (is_prefix | is_typo),
            Outcome.INITIAL: is_prefix,
        },
    )


def is_near_date(a: Column, b: Column) -> Column:
    """Return whether two dates are within a month, differ in only one component, or have month and day swapped."""
    parts_a = split(a, "-")
    parts_b = split(b, "-")
    mismatch_count = size(
        array_remove(zip_with(parts_a, parts_b, lambda x, y: x == y), True)
    )
    is_swapped = sort_array(parts_a) == sort_array(parts_b)
    return (
        (F.abs(datediff(a, b)) <= _NEAR_DATE_MAX_DAYS)
        | (mismatch_count == 1)
        | is_swapped
    )


def date_blocking_keys(date: Column) -> Column:
    """Return an array of blocking keys. Any two dates that satisfy :func:`is_near_date` share at least one."""
    parts = split(date, "-")
    bucket = floor(unix_date(date.cast("date")) / _NEAR_DATE_MAX_DAYS)
    leave_one_out_keys = transform(
        parts, lambda _, skip: xxhash64(skip, F.filter(parts, lambda _, i: i != skip))
    )
    return concat(
        array(bucket, bucket + 1, xxhash64(sort_array(parts))), leave_one_out_keys
    )


def _classify_outcome(
    a: Column, b: Column, fuzzy_conditions: dict[Outcome, Column]
) -> Column:
    outcome = when(a.isNull() | b.isNull(), Outcome.MISSING.value).when(
        a == b, Outcome.SAME.value
    )
    for level, condition in fuzzy_conditions.items():
        outcome = outcome.when(condition, level.value)
    return outcome.otherwise(Outcome.DIFFERENT.value)
