"""Business rules for laboratory source rows: soft deletes, effective timestamps and abnormal flags."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from assaymart.functions.identity import identity_key
from assaymart.functions.reuse import built_once
from assaymart.functions.times import plausible_age
from assaymart.operators.incremental import LoadWindow

FLAG_LOW = "L"
FLAG_HIGH = "H"


@built_once
def live_strict() -> Column:
    """Return the soft-delete filter for orders and order lines: ``deleted`` must be false, not null."""
    return ~col("deleted")


@built_once
def live_lenient() -> Column:
    """Return the soft-delete filter for measurements: ``deleted`` may be false or null."""
    return col("deleted").isNull() | ~col("deleted")


@built_once
def ready_time() -> Column:
    """Return when an order line's results became available: validation time, falling back to completion time."""
    return coalesce("techvalidated_at", "completiontimestamp")


@built_once
def is_ready_in(window: LoadWindow) -> Column:
    """Return whether an order line's ready time is within the load window."""
    return window.contains(ready_time())


@built_once
def collection_time() -> Column:
    """Return when an order's sample was collected: registration time, falling back to order creation time."""
    return coalesce("registrationtimestamp", "creationtimestamp")


@built_once
def has_identity() -> Column:
    """Return whether an order has a non-null first name, last name and birth date. Empty names are accepted."""
    return (
        col("firstname").isNotNull()
        & col("lastname").isNotNull()
        & col("birthdate").isNotNull()
    )


@built_once
def order_identity() -> Column:
    """Return an order's identity key, or null if a required identity field is null."""
    return identity_key(
        col("firstname"), col("lastname"), col("middlename"), col("birthdate")
    )


@built_once
def age_at_collection() -> Column:
    """Return the patient's age in completed years at ``collected_at``, or null if it is implausible."""
    return plausible_age(col("birthdate"), col("collected_at"))


def abnormal_flag(less: Column, more: Column) -> Column:
    """Return ``L``, ``H`` or null, in that precedence. Source flags are trusted; the value is not range-checked."""
    return when(less, FLAG_LOW).when(more, FLAG_HIGH)


def finding(parameter: Column, flag: Column) -> Column:
    """Format a flagged result as a string such as ``HGB:L``. Return null if there is no flag."""
    return concat(parameter, lit(":"), flag)
