"""Append-only, merge-on-read Parquet storage for the mart.

Each run writes only inserted or changed rows to a new directory, so its cost scales with the size of the change rather
than the table. Nothing is overwritten. A read returns the latest version of each key across the directories listed in
the load log. Deletes are stored as key-only tombstones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from assaymart.functions.times import timestamp_literal
from assaymart.mart.log import Load, LoadLog
from assaymart.mart.tables import UPDATED_AT, Table
from assaymart.operators.grouping import estimate_group_sizes
from assaymart.operators.incremental import LoadWindow
from assaymart.operators.joins import BatchKeyFilter, drop_superseded
from assaymart.operators.merge import (
    ACTION,
    DELETED,
    INSERTED,
    UPDATED,
    diff_tables,
    upsert_changed,
    with_action,
    with_deletions,
)
from assaymart.sources.buckets import read_buckets, write_buckets
from assaymart.sources.files import coalesce_if_small
from assaymart.sources.schemas import to_ddl
from assaymart.sources.scratch import materialize

SMALL_TABLE_SETTING = "spark.assaymart.mart.smallTableRows"
_SMALL_TABLE_ROWS = 100_000
_LOAD_NUMBER = "load_number"


class Mart:
    """Reader and writer for the tables and load log under one root path."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.log = LoadLog(spark, f"{self.location}/etl_load_log")

    def read(self, table: Table) -> DataFrame:
        """Return the current snapshot of a table."""
        return self._current(table, self.log.loads_of(table.target))

    def read_touched(
        self, table: Table, key_filter: BatchKeyFilter, key: str
    ) -> DataFrame:
        """Return the current rows whose ``key`` matches ``key_filter``, filtering directly after the scan."""
        return self._current(
            table,
            self.log.loads_of(table.target),
            lambda df: key_filter.rows_of(df, key),
        )

    def read_around(
        self, table: Table, key_filter: BatchKeyFilter, key: str
    ) -> DataFrame:
        """Return a superset of the current rows matching ``key_filter``, for a join that drops the extra rows."""
        if not (key_filter.is_listed or self.is_large(table)):
            return self.read(table)
        return self._current(
            table,
            self.log.loads_of(table.target),
            lambda df: key_filter.rows_near(df, key),
        )

    def buckets_of(self, table: Table) -> int:
        """Return the bucket count of the table's initial load, or 0 if it is not bucketed."""
        return next((load.buckets for load in self.log.loads_of(table.target)), 0)

    def read_bucketed(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Split a bucketed table's current rows into those read with one task per bucket and the remainder.

        The remainder holds rows from later loads and rows with hot keys that would make a bucket too large for a task.
        """
        initial_load, *later_loads = loads = self.log.loads_of(table.target)
        key = table.bucketed_by
        base_df = self._scan(table, [initial_load])
        hot_keys = (
            []
            if table.key == (key,)
            else list(estimate_group_sizes(base_df, key).hot(initial_load.buckets))
        )
        is_hot_key = col(key).isin(hot_keys) if hot_keys else lit(False)
        bucketed_df = read_buckets(
            self.spark,
            f"{self.location}/{initial_load.folder}",
            base_df.schema.toDDL(),
            key,
            initial_load.buckets,
        )
        return (
            self._current(table, loads, lambda _: bucketed_df.filter(~is_hot_key)),
            self._current(
                table,
                loads,
                lambda _: base_df.filter(is_hot_key).union(
                    self._scan(table, later_loads)
                ),
            ),
        )

    def read_load(self, table: Table, load: Load) -> DataFrame:
        """Return the rows of a single load, whether or not it is committed."""
        return self._current(table, [load])

    def keys_of(self, table: Table, load: Load) -> DataFrame:
        """Return the keys that a load inserts, updates or deletes."""
        return self._scan(table, [load]).select(*table.key)

    def preview(self, *pending_loads: Load) -> Mart:
        """Return a view of the mart that includes uncommitted loads, for jobs that commit several tables at once."""
        staged_mart = copy(self)
        staged_mart.log = copy(self.log)
        staged_mart.log.loads = [*self.log.loads, *pending_loads]
        return staged_mart

    def changed_since(
        self, table: Table, window: LoadWindow, unseen_by: str | None = None
    ) -> DataFrame:
        """Return current rows with ``updated_at`` in the window, skipping any the ``unseen_by`` target has consumed."""
        return self._current(table, self._recent(table, window, unseen_by)).filter(
            window.contains(col(UPDATED_AT))
        )

    def inserted_since(
        self, table: Table, window: LoadWindow, unseen_by: str | None = None
    ) -> DataFrame:
        """Like :meth:`changed_since`, but return only inserted rows, with their original values."""
        changes = self._scan(table, self._recent(table, window, unseen_by))
        return changes.filter(
            (col(ACTION) == INSERTED) & window.contains(col(UPDATED_AT))
        )

    def versions(self, table: Table) -> DataFrame:
        """Return all stored row versions, including superseded ones not yet removed by compaction."""
        return self._scan(table, self.log.loads_of(table.target))

    def is_empty(self, table: Table) -> bool:
        """Return whether the table is empty, using only the load log."""
        return self.log.stored_rows(table.target) == 0

    def is_large(self, table: Table) -> bool:
        """Return whether the table is large enough that filtering by batch keys is cheaper than joining all of it."""
        small_table_rows = int(
            self.spark.conf.get(SMALL_TABLE_SETTING, str(_SMALL_TABLE_ROWS))
        )
        return self.log.stored_rows(table.target) > small_table_rows

    def is_all_changed(
        self, table: Table, window: LoadWindow, unseen_by: str | None = None
    ) -> bool:
        """Return whether the log guarantees :meth:`changed_since` covers the whole table, as on an initial load."""
        recent_loads = self._recent(table, window, unseen_by)
        covered_loads = [
            load
            for load in recent_loads
            if load.run_time <= window.end and not load.rewritten
        ]
        return covered_loads == self.log.loads_of(table.target)

    def merge(
        self,
        table: Table,
        incoming: DataFrame,
        run_time: datetime,
        key_filter: BatchKeyFilter | None = None,
        version_cols: Sequence[str] = (),
        buckets: int = 0,
    ) -> Load:
        """Upsert new and changed rows. They are not visible to readers until the load is committed.

        ``key_filter`` must cover the first key column of ``incoming``. Pass it when the caller can compute it more
        cheaply. If the input is already partitioned into ``buckets`` by the table's bucket column, an initial load
        preserves that layout.
        """
        incoming = incoming.select(*table.columns)
        if self.is_empty(table):
            return self.write(table, with_action(incoming, INSERTED), run_time, buckets)
        key_filter = key_filter or BatchKeyFilter(incoming, table.key[0])
        existing = self.read_around(table, key_filter, table.key[0])
        use_broadcast = key_filter.is_listed and len(table.key) == 1
        return self.write(
            table,
            upsert_changed(
                existing,
                incoming,
                table.key,
                table.mutable,
                version_cols,
                use_broadcast,
            ),
            run_time,
        )

    def merge_wide(
        self,
        table: Table,
        narrow_df: DataFrame,
        widen: Callable[[DataFrame], DataFrame],
        run_time: datetime,
    ) -> Load:
        """Like :meth:`merge`, but for wide rows that ``widen`` derives from a materialized ``narrow_df``.

        Each wide row must come from one narrow row with the same single-column key. Row hashes identify new and changed
        rows, and only those are rebuilt, so unchanged wide rows are never shuffled.
        """

        def build_wide_rows(df: DataFrame) -> DataFrame:
            return widen(df).select(*table.columns)

        (key,) = table.key
        key_filter = BatchKeyFilter(narrow_df, key)
        existing = self.read_around(table, key_filter, key)
        if key_filter.is_listed:
            return self.merge(table, build_wide_rows(narrow_df), run_time, key_filter)
        if existing.isEmpty():
            return self.write(
                table, with_action(build_wide_rows(narrow_df), INSERTED), run_time
            )
        diff = materialize(
            diff_tables(
                existing, build_wide_rows(narrow_df), table.key, table.mutable
            ).filter("drift != 'extra'")
        )
        new_keys, changed_keys = (
            BatchKeyFilter(diff.filter(col("drift") == status), key)
            for status in ("missing", "different")
        )
        inserts, changed_rows = (
            build_wide_rows(keys.rows_of(narrow_df, key))
            for keys in (new_keys, changed_keys)
        )
        stale_rows = self.read_around(table, changed_keys, key)
        updates = upsert_changed(
            stale_rows,
            changed_rows,
            table.key,
            table.mutable,
            broadcast=changed_keys.is_listed,
        )
        return self.write(
            table, with_action(inserts, INSERTED).unionByName(updates), run_time
        )

    def delete(self, table: Table, keys: DataFrame, run_time: datetime) -> Load:
        """Write tombstones for existing rows. ``keys`` must not contain duplicates."""
        empty_df = self._scan(table, [])
        return self.write(
            table, with_deletions(empty_df, keys.select(*table.key)), run_time
        )

    def write(
        self, table: Table, changes: DataFrame, run_time: datetime, buckets: int = 0
    ) -> Load:
        """Write rows that already have an ``action`` column, setting ``updated_at`` to the run time."""
        last_run_time = max(
            (load.run_time for load in self.log.loads_of(table.target)),
            default=run_time,
        )
        if run_time < last_run_time:
            raise ValueError(
                f"{table.name} was last changed at {last_run_time}, after the run time {run_time}"
            )
        return self._write(
            table,
            changes.withColumn(UPDATED_AT, timestamp_literal(run_time)),
            run_time,
            buckets,
        )

    def rewrite(
        self, table: Table, df: DataFrame, run_time: datetime, buckets: int = 0
    ) -> Load:
        """Rewrite the whole table, preserving each row's ``updated_at``, which must not be after ``run_time``."""
        return replace(
            self._write(table, with_action(df, INSERTED), run_time, buckets),
            rewritten=True,
        )

    def fold(self, table: Table, loads: Sequence[Load]) -> Load:
        """Compact a table's most recent ``loads`` into a single replacement load, sorted by key."""
        key_window = Window.partitionBy(*table.key)
        is_new = col("first_action") == INSERTED
        is_deleted = col(ACTION) == DELETED
        compacted = (
            self._scan(table, loads)
            .repartitionByRange(*table.key)
            .withColumn(
                "is_newest", col(_LOAD_NUMBER) == F.max(_LOAD_NUMBER).over(key_window)
            )
            .withColumn("first_action", min_by(ACTION, _LOAD_NUMBER).over(key_window))
            .filter(col("is_newest") & ~(is_new & is_deleted))
            .withColumn(
                ACTION,
                when(is_new, INSERTED).when(is_deleted, DELETED).otherwise(UPDATED),
            )
        )
        return replace(
            self._write(table, compacted, loads[-1].run_time), rewritten=True
        )

    def _write(
        self, table: Table, df: DataFrame, run_time: datetime, buckets: int = 0
    ) -> Load:
        load_number = self.log.last_number + 1
        folder = f"{table.name}/{run_time:%Y%m%dT%H%M%S}-{uuid4().hex}"
        load = Load(table.target, folder, load_number, run_time, buckets=buckets)
        path = f"{self.location}/{folder}"
        output_df = df.selectExpr(
            *table.columns, UPDATED_AT, ACTION, f"{load_number} AS {_LOAD_NUMBER}"
        )
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": True for name in table.looked_up_by
        }
        options = {
            **bloom_options,
            "parquet.bloom.filter.adaptive.enabled": True,
            "compression": "zstd",
        }
        if buckets:
            write_buckets(
                output_df, path, table.bucketed_by, buckets, table.key, **options
            )
        else:
            sorted_df = (
                output_df.sortWithinPartitions(*table.sorted_by)
                if table.sorted_by
                else output_df
            )
            sorted_df.write.options(**options).parquet(path)
        # Count rows from the written files. An Observation would avoid this scan, but its metrics can be lost on a busy
        # cluster, and in Spark 4.1 it leaves the session unable to run MLlib classifiers.
        count_exprs = (
            f"count_if({ACTION} = '{action}') AS {action}"
            for action in (INSERTED, UPDATED, DELETED)
        )
        written_df = coalesce_if_small(self._scan(table, [load]), path)
        return replace(
            load, **written_df.selectExpr(*count_exprs).collect()[0].asDict()
        )

    def _recent(
        self, table: Table, window: LoadWindow, unseen_by: str | None
    ) -> list[Load]:
        return [
            load
            for load in self.log.loads_of(table.target, unseen_by)
            if load.run_time > window.start
        ]

    def _current(
        self,
        table: Table,
        loads: Sequence[Load],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest version of each key across ``loads``, excluding deleted keys.

        Updates and deletes are rare and their counts are known from the log, so the table is not shuffled.
        """
        df = prefilter(self._scan(table, loads))
        if any(load.deleted for load in loads):
            df = df.filter(col(ACTION) != DELETED)
        change_loads = [load for load in loads[1:] if load.updated or load.deleted]
        if change_loads:
            changes = self._scan(table, change_loads).filter(col(ACTION) != INSERTED)
            change_count = sum(load.updated + load.deleted for load in change_loads)
            df = drop_superseded(df, changes, table.key, _LOAD_NUMBER, change_count)
        return df.select(*table.columns, UPDATED_AT)

    def _scan(self, table: Table, loads: Sequence[Load]) -> DataFrame:
        schema = {
            **table.columns,
            UPDATED_AT: "timestamp_ntz",
            ACTION: "string",
            _LOAD_NUMBER: "int",
        }
        if not loads:
            return self.spark.range(0).selectExpr(
                *(f"CAST(NULL AS {dtype}) {name}" for name, dtype in schema.items())
            )
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *(f"{self.location}/{load.folder}" for load in loads)
        )
