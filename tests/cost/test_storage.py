"""Compression of the mart's Parquet files."""

from pathlib import Path

import pyarrow.parquet as pq

from assaymart.mart.tables import Table
from tests.support.labs import day


def test_loads_are_compressed_with_zstandard(spark, mart):
    load = mart.merge(
        Table("number", ("id",), {"id": "bigint"}),
        spark.range(100, numPartitions=1),
        day(1),
    )
    (file,) = Path(mart.location, load.folder).glob("part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
