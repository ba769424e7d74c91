"""Dictionary encoding of frequent values to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from assaymart.sources.scratch import materialize

_MAX_ENTRIES = 20_000


class DictionaryEncoder:
    """Losslessly encode the most frequent rows of ``sample_df`` as integers. Other values pass through unencoded."""

    def __init__(self, sample_df: DataFrame, name: str):
        self._columns = sample_df.columns
        self._code = f"_{name}_code"
        self._uncoded = f"_{name}_uncoded"
        counts = sample_df.groupBy(struct(*self._columns).alias("_entry")).count()
        most_frequent = counts.orderBy(desc("count")).limit(_MAX_ENTRIES)
        # Materialize the dictionary so that the generated ids stay stable.
        self._entries = materialize(
            most_frequent.select(
                "_entry", monotonically_increasing_id().alias(self._code)
            )
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the dictionary's columns in ``df`` with a code."""
        values = struct(*self._columns)
        joined = df.join(broadcast(self._entries), values == col("_entry"), "left")
        return joined.withColumn(self._uncoded, when(isnull(self._code), values)).drop(
            *self._columns, "_entry"
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original columns of an encoded DataFrame."""
        joined = df.join(broadcast(self._entries), self._code, "left")
        values = coalesce("_entry", self._uncoded)
        decoded = joined.withColumns({name: values[name] for name in self._columns})
        return decoded.drop(self._code, self._uncoded, "_entry")
