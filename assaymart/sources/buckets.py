"""Parquet datasets bucketed by an id column, so that aggregations and joins on it avoid a shuffle.

Spark reads bucketing metadata from its catalog. Each directory is registered as an external table for the duration of
a single write or lookup; dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from assaymart.sources.files import Folder


def write_buckets(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int,
    sort_columns: Sequence[str],
    **options,
) -> None:
    """Write a new bucketed dataset. Partition ``df`` by ``key`` first: a task writes one file per bucket it holds."""
    writer = df.write.bucketBy(buckets, key).sortBy(
        *dict.fromkeys((key, *sort_columns))
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=Folder(df.sparkSession, path).full_path,
            **options,
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_buckets`, using one task per bucket when that avoids a shuffle."""
    with _temporary_table(spark) as table_name:
        location = (
            Folder(spark, path).full_path.replace("\\", "\\\\").replace("'", "\\'")
        )
        storage_clause = (
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"assaymart_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
