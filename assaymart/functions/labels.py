"""Conditional row labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )
