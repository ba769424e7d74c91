"""Exact arithmetic on measured values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, try_mod, when

VALUE_TYPE = "decimal(18,6)"
PERCENT_TYPE = "decimal(25,1)"

# A plain number is an optional minus sign, ASCII digits and an optional fraction, with no surrounding characters.
_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Matches plain numbers that fit VALUE_TYPE without rounding.
_IN_RANGE_NUMBER_PATTERN = r"\A-?0*[0-9]{1,12}(\.[0-9]{1,6}0*)?\z"


def percent_change(current: Column, previous: Column) -> Column:
    """Compute ``(current - previous) / previous * 100`` to one decimal place, or null if ``previous`` is 0.

    Ties round away from zero. Decimal division already rounds, so rounding its result could cause a double-rounding
    error. Subtracting the remainder first makes the division exact.
    """
    change = current - previous
    dividend = F.abs(change) * 2000 + F.abs(previous)
    divisor = F.abs(previous) * 2
    magnitude = try_divide(dividend - try_mod(dividend, divisor), divisor * 10).cast(
        PERCENT_TYPE
    )
    return when((change < 0) == (previous < 0), magnitude).otherwise(-magnitude)


def is_plain_number(text: Column) -> Column:
    """Return whether the whole string is a plain number. False for ``1e3``, ``+1``, ``.5``, whitespace and null."""
    return coalesce(text.rlike(_PLAIN_NUMBER_PATTERN), lit(False))


def parse_value(text: Column) -> Column:
    """Parse a plain number as ``VALUE_TYPE``. Return null for other strings, on overflow or on precision loss."""
    return when(text.rlike(_IN_RANGE_NUMBER_PATTERN), text.try_cast(VALUE_TYPE))


def precise_mean(value: Column) -> Column:
    """Aggregate to the mean as a double, using an exact sum so the result is independent of row order."""
    return try_divide(F.sum(value).cast("double"), count(value))
