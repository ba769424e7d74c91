"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from assaymart.sources.files import Folder, coalesce_if_small, persist_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, valid until its :func:`scratch_scope` or application ends."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up a block's intermediate results on exit, so they do not accumulate in long-running jobs."""
    with Folder(spark, _application_folder(spark)).temporary("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assaymart-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    The result is written as Parquet to the shared directory, so it survives executor loss, later reads benefit from
    column pruning, and Spark has size statistics for join planning.
    """
    return persist_table(df, scratch_path(df.sparkSession, "rows"))


def materialize_batch(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for incremental batches, which are often too small to justify a shuffle."""
    path = scratch_path(df.sparkSession, "batch")
    return coalesce_if_small(persist_table(df, path, compression="zstd"), path)


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = Folder(
            spark, shared_folder(spark)
        ).make_temporary("assaymart")
    return _application_folders[app_id]
