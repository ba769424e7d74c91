"""Publish cases and their histories as yearly tables and as JSON documents."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from assaymart.functions.documents import (
    DELTAS_TYPE,
    HISTORY_TYPE,
    JSON_OPTIONS,
    PANEL_TYPE,
)
from assaymart.mart.log import Load, Watermark
from assaymart.mart.store import Mart
from assaymart.mart.tables import CASES, HISTORIES, UPDATED_AT, Table
from assaymart.operators.joins import BatchKeyFilter
from assaymart.session import run_concurrently
from assaymart.sources.schemas import to_ddl

YEAR = "collection_year"
_UNDATED = "undated"
# A year that exceeds both this case count and this share of the mart's cases justifies a separate table scan.
_LARGE_YEAR_CASES = 1_000
_LARGE_YEAR_SHARE = 0.05

_DOCUMENT_COLUMNS = {
    "case_id": "bigint",
    "indices_json": PANEL_TYPE,
    "historical_results": HISTORY_TYPE,
    "delta_check": DELTAS_TYPE,
}


def cases_with_history(mart: Mart) -> DataFrame:
    """Left-join stored cases to their histories, with ``case_updated_at`` and ``history_updated_at`` columns."""
    cases = mart.read(CASES).withColumnRenamed(UPDATED_AT, "case_updated_at")
    histories = mart.read(HISTORIES).withColumnRenamed(UPDATED_AT, "history_updated_at")
    return cases.join(histories.hint("merge"), "case_id", "left")


def yearly_table(table: Table, year: int | None) -> Table:
    """Return the published table definition for a collection year, for ``Mart.read``. Use ``None`` for undated rows."""
    return replace(
        table,
        name=f"{table.name}_{_year_label(year)}",
        columns={**table.columns, YEAR: "int"},
    )


def publish_years(
    mart: Mart, run_time: datetime, years: Sequence[int | None] | None = None
) -> None:
    """Publish cases and histories as one table per collection year, or republish only the given ``years``.

    The new tables replace the old ones in one commit, leaving other years untouched. Each large year is filtered from
    the stored files and written without a shuffle. The small years are shuffled together.
    """
    with mart.log.exclusive():
        cases = mart.read(CASES).withColumn(YEAR, F.year("collected_at"))
        cases = cases.withColumn(
            "edition", coalesce(col(YEAR).cast("string"), lit(_UNDATED))
        )
        outdated = [
            load
            for table in (CASES, HISTORIES)
            for load in _published_loads(mart, table)
        ]
        if years is not None:
            year_labels = [_year_label(year) for year in years]
            cases = cases.filter(col("edition").isin(year_labels))
            outdated = [
                load
                for load in outdated
                if load.target.rpartition("_")[2] in year_labels
            ]
        case_counts = dict(cases.groupBy(YEAR).count().collect())
        threshold = max(
            _LARGE_YEAR_CASES, _LARGE_YEAR_SHARE * mart.log.stored_rows(CASES.target)
        )
        large_years = [year for year, count in case_counts.items() if count > threshold]
        jobs = [
            (*item, _year_label(year))
            for year in large_years
            for item in _build_large_year_tables(mart, cases, year).items()
        ]
        if len(large_years) < len(case_counts):
            small_year_cases = cases.filter(
                ~col("edition").isin([_year_label(year) for year in large_years])
            )
            jobs += _build_small_year_tables(mart, small_year_cases).items()
        loads_per_job = run_concurrently(
            mart.spark, lambda job: _write_years(mart, run_time, *job), jobs
        )
        loads = [load for job_loads in loads_per_job for load in job_loads]
        mart.log.commit(
            loads,
            {load.target: Watermark(run_time, run_time) for load in loads},
            replacing=outdated,
        )


def read_published(mart: Mart, table: Table) -> DataFrame:
    """Read all published years of the cases or histories table."""
    folders = [
        f"{mart.location}/{load.folder}" for load in _published_loads(mart, table)
    ]
    return mart.spark.read.schema(to_ddl(yearly_table(table, None).columns)).parquet(
        *folders
    )


def export_documents(
    cases: DataFrame, folder: str, compression: str | None = None
) -> None:
    """Write cases with their history as UTF-8 JSON Lines, preserving nulls, numeric precision and microseconds.

    Every entry repeats its field names, so a ``compression`` codec such as ``gzip`` greatly reduces the output size.
    """
    cases.select(*_DOCUMENT_COLUMNS).write.options(**JSON_OPTIONS).json(
        folder, compression=compression
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported documents, failing on any malformed record."""
    return (
        spark.read.schema(to_ddl(_DOCUMENT_COLUMNS))
        .options(**JSON_OPTIONS, mode="FAILFAST")
        .json(folder)
    )


def _build_large_year_tables(
    mart: Mart, cases: DataFrame, year: int | None
) -> dict[Table, DataFrame]:
    cases = cases.filter(col("edition") == _year_label(year)).drop("edition")
    histories = mart.read_touched(
        HISTORIES, BatchKeyFilter(cases, "case_id", listed=0), "case_id"
    )
    return {CASES: cases, HISTORIES: histories.withColumn(YEAR, lit(year).cast("int"))}


def _build_small_year_tables(mart: Mart, cases: DataFrame) -> dict[Table, DataFrame]:
    histories = mart.read_touched(
        HISTORIES, BatchKeyFilter(cases, "case_id"), "case_id"
    )
    return {
        CASES: cases,
        HISTORIES: histories.join(
            cases.select("case_id", YEAR, "edition").hint("merge"), "case_id"
        ),
    }


def _write_years(
    mart: Mart,
    run_time: datetime,
    table: Table,
    df: DataFrame,
    edition: str | None = None,
) -> list[Load]:
    """Write ``df`` partitioned by its ``edition`` column, or to a single partition if ``edition`` is given."""
    folder = f"published/{table.name}/{run_time:%Y%m%dT%H%M%S}-{uuid4().hex}"
    path = f"{mart.location}/{folder}"
    if edition:
        df.write.parquet(f"{path}/edition={edition}", compression="zstd")
    else:
        # Range partitioning writes a very small year to one file and spreads a larger one across many tasks.
        df.repartitionByRange("edition", "case_id").write.partitionBy(
            "edition"
        ).parquet(path, compression="zstd")
    row_counts = (
        mart.spark.read.schema(f"{YEAR} int").parquet(path).groupBy(YEAR).count()
    )
    base_load = Load(
        table.target, folder, mart.log.last_number + 1, run_time, rewritten=True
    )
    return [
        replace(
            base_load,
            target=yearly_table(table, year).target,
            folder=f"{folder}/edition={_year_label(year)}",
            inserted=n,
        )
        for year, n in row_counts.collect()
    ]


def _published_loads(mart: Mart, table: Table) -> list[Load]:
    return [
        load
        for load in mart.log.loads
        if load.folder.startswith(f"published/{table.name}/")
    ]


def _year_label(year: int | None) -> str:
    return _UNDATED if year is None else str(year)
