"""Helpers for building, reading and comparing small test tables."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assaymart.definitions import get_sql_definition


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows_of(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last. Float values do not affect the sort order."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()

    def sort_key(row: tuple) -> list:
        return [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in data.columns)), key=sort_key)


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = df.selectExpr(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            )
            assert a == b or is_close, f"{actual_row} is not {expected_row}"


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(query, folder: str) -> pd.DataFrame:
    """Run a query's SQL definition in DuckDB, returning nulls as None and preserving decimal precision."""
    result = run_sql(get_sql_definition(query), folder)
    return pd.DataFrame(result.to_pydict(), dtype=object)


def assert_meets_definition(query, spark: SparkSession, folder: str) -> None:
    result_df = query(spark, folder)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    )
    actual = result_df.toArrow()
    expected = run_sql(get_sql_definition(query), folder)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(rows_of(actual), rows_of(expected))


def area_under_roc(is_positive: pd.Series, score: pd.Series) -> float:
    ranks = score.rank().to_numpy()[np.asarray(is_positive, dtype=bool)]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(score) - len(ranks))


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def make_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield Spark metrics, populated on exit: the number of ``jobs`` and rows ``read``, ``shuffled`` and ``written``."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    scheduler = context.dagScheduler()
    status_store = context.statusStore()
    marker_stage_id = scheduler.nextStageId()
    spark.range(1, numPartitions=1).collect()
    first_job_id = scheduler.nextJobId()
    first_stage_id = scheduler.nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    stages = []
    for stage_id in range(first_stage_id, scheduler.nextStageId()):
        try:
            stages.append(status_store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if error.java_exception.getMessage() != f"No stage with id {stage_id}":
                raise
    # Spark evicts skipped stages first, then the oldest, so the metrics are complete if the marker stage is retained.
    assert status_store.lastStageAttempt(marker_stage_id).status().name() == "COMPLETE"
    metrics.jobs = scheduler.nextJobId() - first_job_id
    metrics.read = sum(stage.inputRecords() for stage in stages)
    metrics.shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.shuffled_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.written = sum(stage.outputRecords() for stage in stages)
