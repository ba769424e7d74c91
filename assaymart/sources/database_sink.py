"""JDBC sink that upserts rows into a relational database supporting standard ``MERGE``."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    java_method,
    lit,
    monotonically_increasing_id,
    to_json,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from assaymart.functions.documents import JSON_OPTIONS
from assaymart.sources.database import Database
from assaymart.sources.schemas import to_ddl

_TIME_TYPES = {"date": "DATE", "timestamp_ntz": "TIMESTAMP"}


def upsert_rows(
    rows: DataFrame, database: Database, name: str, key: Sequence[str]
) -> None:
    """Upsert rows with unique keys into the table ``name``, creating it if it does not exist.

    Executors write to a staging table in parallel, then a single ``MERGE`` applies the changes atomically.
    Nested columns are stored as JSON strings.
    """
    column_types = {field.name: _column_type(field, database) for field in rows.schema}
    with _open_statement(rows.sparkSession, database) as statement:
        if not _table_exists(statement, name):
            statement.execute(
                f"CREATE TABLE {name} ({to_ddl(column_types)}, PRIMARY KEY ({', '.join(key)}))"
            )
        with _staging_table(rows, database, statement, name, key) as staging:
            statement.execute(_merge(database, staging, name, column_types, key))


def delete_missing_keys(keys_df: DataFrame, database: Database, name: str) -> None:
    """Delete rows whose key is not in ``keys_df`` from the table ``name``, using a single statement."""
    key_match = " AND ".join(
        f"wanted.{column} = {name}.{column}" for column in keys_df.columns
    )
    with (
        _open_statement(keys_df.sparkSession, database) as statement,
        _staging_table(keys_df, database, statement, name, keys_df.columns) as staging,
    ):
        statement.execute(
            f"DELETE FROM {name} WHERE NOT EXISTS (SELECT 1 FROM {staging} wanted WHERE {key_match})"
        )


@contextmanager
def _staging_table(
    rows: DataFrame,
    database: Database,
    statement: JavaObject,
    name: str,
    key: Sequence[str],
) -> Iterator[str]:
    """Load ``rows`` into a deduplicated staging table alongside ``name``, yield its name, and drop it on exit."""
    staging = f"{name}_{uuid4().hex[:12]}"
    staging_df = rows.select(*map(_to_portable_column, rows.schema))
    column_types = {field.name: _column_type(field, database) for field in rows.schema}
    # Spark can only bind a null string to the database's native long text type.
    column_types |= {
        c: _long_text_type(database)
        for c, dtype in staging_df.dtypes
        if dtype == "string" and c not in key
    }
    options = {
        "numPartitions": str(database.connections),
        "batchsize": "10000",
        **database.properties,
    }
    statement.execute(
        f"CREATE TABLE {staging} (arrival VARCHAR(64), {to_ddl(column_types)})"
    )
    try:
        staging_df.select(_write_sequence_id(), "*").write.jdbc(
            database.url, staging, "append", options
        )
        _deduplicate_staging(statement, staging, key)
        yield staging
    finally:
        statement.execute(f"DROP TABLE {staging}")


def _write_sequence_id() -> Column:
    """Return an id that sorts in row order and is unique to each write attempt.

    Parallel writers would contend for an identity column, and Spark's ``uuid`` returns the same values on task retry.
    """
    random_uuid = java_method(lit("java.util.UUID"), lit("randomUUID"))
    return format_string("%019d%s", monotonically_increasing_id(), random_uuid).alias(
        "arrival"
    )


def _deduplicate_staging(
    statement: JavaObject, staging: str, key: Sequence[str]
) -> None:
    """Remove duplicate staged rows, which occur when a task fails just after committing and is retried."""
    key_match = " AND ".join(f"earlier.{column} = {staging}.{column}" for column in key)
    statement.execute(
        f"CREATE INDEX by_key_{uuid4().hex[:12]} ON {staging} ({', '.join(key)})"
    )
    statement.execute(
        f"DELETE FROM {staging} WHERE arrival > (SELECT MIN(earlier.arrival) FROM {staging} earlier WHERE {key_match})"
    )


def _merge(
    database: Database,
    staging: str,
    name: str,
    column_types: Mapping[str, str],
    key: Sequence[str],
) -> str:
    def cast_column(column: str, sql_type: str) -> str:
        # Derby's date and timestamp casts use the JVM time zone; its DATE() and TIMESTAMP() functions do not.
        if database.is_derby and sql_type in _TIME_TYPES.values():
            return f"{sql_type}(CAST(fresh.{column} AS VARCHAR(32)))"
        return f"CAST(fresh.{column} AS {sql_type})"

    value_exprs = {
        column: cast_column(column, sql_type)
        for column, sql_type in column_types.items()
    }
    assignments = ", ".join(
        f"{column} = {value_exprs[column]}"
        for column in value_exprs
        if column not in key
    )
    clauses = [
        f"MERGE INTO {name} kept USING {staging} fresh",
        f"ON {' AND '.join(f'kept.{column} = fresh.{column}' for column in key)}",
        f"WHEN MATCHED THEN UPDATE SET {assignments}" if assignments else "",
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(value_exprs)}) VALUES ({', '.join(value_exprs.values())})",
    ]
    return " ".join(clauses)


def _column_type(field: StructField, database: Database) -> str:
    if not isinstance(field.dataType, AtomicType):
        return _long_text_type(database)
    if isinstance(field.dataType, StringType):
        return "VARCHAR(32672)" if database.is_derby else "TEXT"
    return _TIME_TYPES.get(
        field.dataType.simpleString(), field.dataType.simpleString().upper()
    )


def _long_text_type(database: Database) -> str:
    return "CLOB" if database.is_derby else "TEXT"


def _to_portable_column(field: StructField) -> Column:
    """Serialize nested types as JSON, and cast dates and timestamps to strings to avoid time zone conversion."""
    if not isinstance(field.dataType, AtomicType):
        return to_json(field.name, JSON_OPTIONS).alias(field.name)
    return col(field.name).cast(
        "string" if field.dataType.simpleString() in _TIME_TYPES else field.dataType
    )


def _table_exists(statement: JavaObject, name: str) -> bool:
    try:
        statement.executeQuery(f"SELECT 1 FROM {name} WHERE 1 = 0").close()
    except Py4JJavaError:
        return False
    return True


@contextmanager
def _open_statement(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    for option, value in database.properties.items():
        properties.setProperty(option, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield connection.createStatement()
    finally:
        connection.close()
