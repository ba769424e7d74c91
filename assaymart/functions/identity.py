"""Patient identity keys, hashes and pseudonyms."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    mode,
    sha2,
    substring,
    trim,
)

from assaymart.settings import PSEUDONYM_DIGITS, PSEUDONYM_PREFIX, REVIEW_THRESHOLD


def normalize_name(name: Column) -> Column:
    """Trim and lowercase a name. Accents, tabs and inner spaces are preserved."""
    return lower(trim(name))


def identity_key(
    first: Column, last: Column, middle: Column, birthdate: Column
) -> Column:
    """Build the key ``first|last|middle|yyyy-MM-dd`` with normalized names. Only the middle name is optional."""
    sep = lit("|")
    names = concat(
        trim(first), sep, trim(last), sep, trim(coalesce(middle, lit(""))), sep
    )
    return concat(lower(names), birthdate.cast("date").cast("string"))


def natural_key_hash(key: Column) -> Column:
    """Return the unsalted SHA-256 of an identity key, which is stable across salt rotations."""
    return sha2(key, 256)


def salted_hash(key: Column, salt: Column) -> Column:
    """Return the SHA-256 of an identity key with the salt appended, without a separator."""
    return sha2(concat(key, salt), 256)


def pseudonymize(key: Column, salt: Column, digits: int = PSEUDONYM_DIGITS) -> Column:
    """Derive a pseudonym from an identity key. The hash is truncated, so collisions are possible."""
    return concat(lit(PSEUDONYM_PREFIX), substring(salted_hash(key, salt), 1, digits))


def modal_value(value: Column) -> Column:
    """Aggregate to the most frequent non-null value, breaking ties by the smallest value."""
    return mode(value, deterministic=True)


def review_flag(order_count: Column, threshold: int = REVIEW_THRESHOLD) -> Column:
    """Flag order counts above ``threshold``, which may indicate that several people share one identity."""
    return order_count > threshold
