"""Tests for the intermediate files written for incremental batches."""

from urllib.parse import urlparse

import pyarrow.parquet as pq

from assaymart.sources.scratch import materialize_batch


def test_batches_are_compressed_with_zstandard(spark):
    (file_uri,) = materialize_batch(spark.range(100, numPartitions=1)).inputFiles()
    assert (
        pq.read_metadata(urlparse(file_uri).path).row_group(0).column(0).compression
        == "ZSTD"
    )
