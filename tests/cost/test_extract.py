"""Tests for listing a skewed extract in which most measurements belong to one control order line."""

from pyspark.sql.functions import spark_partition_id

from assaymart.operators.incremental import FIRST_LOAD
from assaymart.sources.extract import list_extract
from tests.support.labs import HGB, day


def test_list_extract_distributes_skewed_line_across_partitions(shuffling, lab):
    lab.case(0, day(1), 100)
    for measurement_id in range(1, 4_000):
        lab.measurement(measurement_id, 0, HGB, 100)
    extract_df = list_extract(lab.source(shuffling), FIRST_LOAD)
    partition_sizes = [
        size for _, size in extract_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_002 and max(partition_sizes) < 1_200
