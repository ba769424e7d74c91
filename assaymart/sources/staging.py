"""Validate, stage and profile source tables before loading."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, trim
from pyspark.sql.types import DataType, DecimalType, IntegralType

from assaymart.functions.rules import ready_time
from assaymart.session import run_concurrently
from assaymart.sources import schemas
from assaymart.sources.files import persist_table
from assaymart.sources.lab import LOAD_DATE, LabSource, table_file

_INTEGERS_BY_WIDTH = ("tinyint", "smallint", "int", "bigint")


class InvalidSourceError(ValueError):
    """Raised when a source table has a missing column, an incompatible type, or a null or duplicate id."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types. Only lossless widening is allowed."""
    expected_types = schemas.columns_of(table)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for name, expected in expected_types.items():
        if name not in actual_types:
            raise InvalidSourceError(f"{table} has no column {name}")
        if actual_types[name].simpleString() != expected and not _can_widen(
            actual_types[name], DataType.fromDDL(expected)
        ):
            raise InvalidSourceError(
                f"{table}.{name} is {actual_types[name].simpleString()}, which does not fit {expected}"
            )
    return df.select(
        *(
            col(name).cast(expected).alias(name)
            for name, expected in expected_types.items()
        )
    )


def require_unique_ids(tables: Mapping[str, DataFrame]) -> None:
    """Raise if any table with an ``id`` column contains a null or duplicate id."""
    id_dfs = [
        df.select(lit(table).alias("table"), "id")
        for table, df in tables.items()
        if "id" in df.columns
    ]
    violations_df = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("table", "id")
        .count()
        .filter("id IS NULL OR count > 1")
    )
    if violation := violations_df.first():
        reason = (
            "a null id"
            if violation["id"] is None
            else f"the id {violation['id']} {violation['count']} times"
        )
        raise InvalidSourceError(f"{violation['table']} holds {reason}")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write tables using the source directory layout and read them back."""
    written_dfs = run_concurrently(
        spark,
        lambda table: persist_table(tables[table], f"{folder}/{table_file(table)}"),
        tables,
    )
    return dict(zip(tables, written_dfs))


def stage_sources(
    spark: SparkSession, source_dir: str, staging_dir: str, by_date: bool = False
) -> LabSource:
    """Validate the source tables and copy them to ``staging_dir``. Nothing is written unless every table passes.

    With ``by_date``, the layout is optimized for hourly runs: orders and order lines are partitioned by load date,
    and measurements are sorted by order line.
    """

    def read_source_table(table: str) -> DataFrame:
        return conform_to_schema(
            spark.read.parquet(f"{source_dir}/{table_file(table)}"), table
        )

    tables = dict(
        zip(
            schemas.COLUMNS, run_concurrently(spark, read_source_table, schemas.COLUMNS)
        )
    )
    require_unique_ids(tables)
    if by_date:
        for table, load_time in (
            (schemas.ORDERS, col("creationtimestamp")),
            (schemas.LINES, ready_time()),
        ):
            dated_df = (
                tables.pop(table)
                .withColumn(LOAD_DATE, load_time.cast("date"))
                .hint("rebalance", LOAD_DATE)
            )
            writer = dated_df.sortWithinPartitions(LOAD_DATE, "id").write.partitionBy(
                LOAD_DATE
            )
            writer.parquet(f"{staging_dir}/{table_file(table)}")
        tables[schemas.MEASUREMENTS] = tables[schemas.MEASUREMENTS].orderBy(
            "measureorderline_id", "id"
        )
    write_tables(spark, tables, staging_dir)
    return LabSource.from_folder(spark, staging_dir)


def profile_columns(source: LabSource) -> DataFrame:
    """Return row, null and blank-string (empty or spaces only) counts for every column of every table."""
    return reduce(
        DataFrame.union,
        (_profile_table(source.table(table), table) for table in schemas.COLUMNS),
    )


def _profile_table(df: DataFrame, table: str) -> DataFrame:
    column_stats = [
        struct(
            lit(table).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_if(trim(name) == "" if data_type == "string" else lit(False)).alias(
                "blank_count"
            ),
        )
        for name, data_type in schemas.columns_of(table).items()
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def _can_widen(source: DataType, target: DataType) -> bool:
    if isinstance(source, IntegralType) and isinstance(target, IntegralType):
        return _INTEGERS_BY_WIDTH.index(
            source.simpleString()
        ) <= _INTEGERS_BY_WIDTH.index(target.simpleString())
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return False
