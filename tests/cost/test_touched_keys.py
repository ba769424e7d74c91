"""Shuffle cost of filtering by a key set too large to broadcast as individual keys."""

from assaymart.operators.joins import BatchKeyFilter
from tests.support.tables import measured, rows_of


def test_filtering_by_scattered_keys_avoids_full_shuffle(spark):
    key_filter = BatchKeyFilter(spark.range(-9_000, 9_000, 3), "id", limit=500)
    with measured(spark) as cost:
        assert rows_of(key_filter.rows_of(spark.range(-10_000, 10_000), "id")) == list(
            zip(range(-9_000, 9_000, 3))
        )
    assert cost.shuffled < 1_000
