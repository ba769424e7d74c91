"""Arithmetic on wall-clock times (``timestamp_ntz``).

``date_trunc`` and ``timestamp_diff`` convert through the session time zone and shift timestamps that fall into a
daylight-saving gap, so the functions here avoid them.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    when,
    year,
)

from assaymart.settings import MAX_AGE

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``, truncated toward zero."""
    return call_function("div", end - start, lit(unit))


def hour_start(moment: Column) -> Column:
    """Round ``moment`` down to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def hour_ceiling(moment: Column) -> Column:
    """Round ``moment`` up to the hour, leaving exact hours unchanged."""
    return hour_start(moment + lit(HOUR - timedelta.resolution))


def month_start(moment: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment.cast("date"), "month")


def age_years(birthdate: Column, moment: Column) -> Column:
    """Return completed calendar years from midnight on ``birthdate`` to ``moment``, truncated toward zero.

    In non-leap years a 29 February birthday falls on 1 March. A birth date less than a year in the future gives 0.
    """
    day = moment.cast("date")
    day_fraction = when(moment > day.cast("timestamp_ntz"), 0.5).otherwise(0.0)
    return ((_yyyymmdd(day) + day_fraction - _yyyymmdd(birthdate)) / 10_000).cast("int")


def plausible_age(birthdate: Column, moment: Column, oldest: int = MAX_AGE) -> Column:
    """Return :func:`age_years`, or null if it is negative or greater than ``oldest``."""
    age = age_years(birthdate, moment)
    return when(age.between(0, oldest), age)


def _yyyymmdd(day: Column) -> Column:
    return year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)
