"""Tests for reading and staging source tables, and for managing scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, sha2

from assaymart.sources import lab as lab_module
from assaymart.sources import schemas
from assaymart.sources.lab import LabSource
from assaymart.sources.scratch import materialize, scratch_scope, shared_folder
from assaymart.sources.staging import (
    InvalidSourceError,
    conform_to_schema,
    profile_columns,
    stage_sources,
)
from tests.support.labs import SALT, day
from tests.support.tables import get_executed_plan, rows_of, make_session, table


def test_conform_to_schema_widens_narrower_types(spark):
    assert conform_to_schema(
        table(spark, "NAME string, id int, extra int", []), schemas.UNITS
    ).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]


@pytest.mark.parametrize(
    ("schema", "problem"),
    [("id bigint", "no column name"), ("id double, name string", "fit")],
)
def test_conform_to_schema_rejects_missing_column_or_lossy_cast(spark, schema, problem):
    with pytest.raises(InvalidSourceError, match=problem):
        conform_to_schema(table(spark, schema, []), schemas.UNITS)


@pytest.mark.parametrize(
    ("second_id", "problem"), [(1, "the id 1 2 times"), (None, "a null id")]
)
def test_staging_writes_nothing_on_null_or_duplicate_id(
    spark, lab, tmp_path, second_id, problem
):
    lab.order(1, day(1))
    lab.order(second_id, day(1))
    with pytest.raises(InvalidSourceError, match=problem):
        stage_sources(spark, lab.write(tmp_path / "source"), str(tmp_path / "staged"))
    assert not (tmp_path / "staged").exists()


def test_empty_table_profile_has_zero_counts(spark, lab):
    profile_df = profile_columns(lab.source(spark)).filter(
        col("table_name") == schemas.ORDERS
    )
    assert (
        rows_of(profile_df, "row_count", "null_count", "blank_count")
        == [(0, 0, 0)] * 10
    )


def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, unruly_dir, monkeypatch
):
    def get_join_plan() -> str:
        source = LabSource.from_folder(
            make_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
            unruly_dir,
        )
        return get_executed_plan(source.lines.join(source.table(schemas.ASSAYS), "id"))

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(lab_module, "BROADCAST_LOOKUP_BYTES", 10)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_salt_is_not_exposed_in_query_plan(spark, unruly_dir):
    salted_df = spark.range(1).select(
        sha2(LabSource.from_folder(spark, unruly_dir).salt(), 256)
    )
    assert SALT not in get_executed_plan(salted_df)


def test_materialize_writes_to_checkpoint_directory(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert Path(shared_folder(spark)).name in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert not Path(urlparse(inner_file).path).exists()
    assert outer_df.count() == 3
