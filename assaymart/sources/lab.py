"""Storage-independent access to the laboratory's operational tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, raise_error

from assaymart.operators.incremental import LoadWindow
from assaymart.sources import schemas
from assaymart.sources.files import Folder
from assaymart.sources.snapshot import rows_as_of

BROADCAST_LOOKUP_BYTES = 4 * 2**20
# Optional partition column: the creation date for orders and the ready date for order lines.
LOAD_DATE = "load_date"
_MISSING_SALT_MESSAGE = (
    f"{schemas.SALTS} holds no salt, so patients cannot be pseudonymised"
)


class MissingSaltError(RuntimeError):
    """Raised when the source has no salt for generating pseudonyms."""


class TableSubset(Enum):
    """The subset of a large table needed to process one load window."""

    NEW_ORDERS = (schemas.ORDERS, True)
    READY_LINES = (schemas.LINES, True)
    ORDERS_OF_LINES = (schemas.ORDERS, False)
    MEASUREMENTS_OF_LINES = (schemas.MEASUREMENTS, False)

    def __init__(self, table: str, by_own_time: bool):
        self.table = table
        self.by_own_time = by_own_time


class LabSource:
    """Provides the operational tables by name, opening each lazily on first access.

    ``part`` returns at least the rows of a :class:`TableSubset`, pruning as many others as the source allows.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        read_subset: Callable[[TableSubset, LoadWindow], DataFrame] | None = None,
    ):
        self.table = cache(read_table)
        self.part = read_subset or (lambda subset, _window: self.table(subset.table))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> LabSource:
        """Create a source from ``<table>.parquet`` files or directories, with partition pruning on ``load_date``."""
        read_table = cache(lambda table: read_source(spark, folder, table))

        def read_subset(subset: TableSubset, window: LoadWindow) -> DataFrame:
            df = read_table(subset.table)
            if subset.by_own_time and LOAD_DATE in df.columns:
                df = df.filter(
                    col(LOAD_DATE).between(window.start.date(), window.end.date())
                )
            return df.drop(LOAD_DATE)

        return cls(lambda table: read_table(table).drop(LOAD_DATE), read_subset)

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS)

    @property
    def lines(self) -> DataFrame:
        return self.table(schemas.LINES)

    @property
    def measurements(self) -> DataFrame:
        return self.table(schemas.MEASUREMENTS)

    def audit_trail(self, table: str) -> DataFrame:
        """Return the prior row versions of a table."""
        return self.table(table + schemas.AUDIT_SUFFIX)

    def as_of(self, snapshot_time: datetime) -> LabSource:
        """Return a point-in-time view of the source as of ``snapshot_time``."""

        def read_table(table: str) -> DataFrame:
            if table not in schemas.AUDITED_TABLES:
                return self.table(table)
            return rows_as_of(self.table(table), self.audit_trail(table), snapshot_time)

        return LabSource(read_table)

    def replacing(self, tables: Mapping[str, DataFrame]) -> LabSource:
        """Return a source with the given tables overridden, for example by a streaming micro-batch."""

        def read_table(table: str) -> DataFrame:
            return tables[table] if table in tables else self.table(table)

        def read_subset(subset: TableSubset, window: LoadWindow) -> DataFrame:
            is_replaced = subset.table in tables or (
                schemas.LINES in tables and not subset.by_own_time
            )
            return (
                read_table(subset.table) if is_replaced else self.part(subset, window)
            )

        return LabSource(read_table, read_subset)

    def salt(self) -> Column:
        """Return the minimum salt as a scalar subquery, which keeps the secret out of query plans and event logs."""
        salts = self.table(schemas.SALTS).coalesce(1)
        return salts.select(
            coalesce(F.min("salt_value"), raise_error(_MISSING_SALT_MESSAGE))
        ).scalar()

    def require_salt(self) -> None:
        """Fail fast with :class:`MissingSaltError` if the source has no salt."""
        if self.table(schemas.SALTS).dropna().isEmpty():
            raise MissingSaltError(_MISSING_SALT_MESSAGE)


def table_file(table: str) -> str:
    """Return a table's file name within a source directory."""
    return f"{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table with its declared schema, adding a broadcast hint for lookup tables that are small on disk."""
    df = spark.read.schema(schemas.to_ddl(schemas.columns_of(table))).parquet(
        f"{folder}/{table_file(table)}"
    )
    if (
        table in schemas.LOOKUP_TABLES
        and Folder(spark, folder).size_of(table_file(table)) <= BROADCAST_LOOKUP_BYTES
    ):
        return broadcast(df)
    return df
