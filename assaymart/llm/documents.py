"""Corpus conventions and helpers shared by the operators.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
* Ids may be null or duplicated. Rows that share an id are distinguished by ``version``, a hash of the text.
* Other columns may have any name. Operators that return the corpus pass them through, except that an output column
  overwrites an input column of the same name.
* An empty corpus produces an empty result with the usual schema.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["doc_id", "version"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``version`` and ``text``, replacing null text with an empty string."""
    return docs.select(*_key_columns(), null_to_empty("text").alias("text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct, keyed by ``doc_id`` and ``version``, to avoid column name collisions."""
    return docs.select(*_key_columns(), struct("*").alias("doc"))


def unpack_documents(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``doc`` struct and add ``results``, overwriting columns of the same name."""
    temp_col = f"_{uuid4().hex}"
    unpacked = df.select(
        "doc.*",
        struct(*(value.alias(name) for name, value in results.items())).alias(temp_col),
    )
    return unpacked.withColumns({name: col(temp_col)[name] for name in results}).drop(
        temp_col
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], keys_df: DataFrame
) -> DataFrame:
    """Keep one row of ``df`` per key, skipping its shuffle if the narrow projection ``keys_df`` has no duplicate keys."""
    has_duplicates = not keys_df.groupBy(*keys).count().filter("count > 1").isEmpty()
    return df.dropDuplicates(list(keys)) if has_duplicates else df


def document_sort_key() -> Column:
    """Return a non-null sort key that orders rows by ``doc_id`` (nulls last), then by ``version``."""
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "version")


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(null_to_empty("text")).alias("version"),
    ]
