"""Point-in-time snapshot reads and the bitmap anti join."""

from assaymart.operators.joins import bitmap_anti_join
from assaymart.sources.snapshot import rows_as_of
from tests.support.labs import day
from tests.support.tables import measured, rows_of, table


def test_unchanged_row_ids_are_not_shuffled_individually(shuffling):
    def committed_at_sql(days: str) -> str:
        return f"TIMESTAMP_NTZ '{day(0)}' + INTERVAL 1 DAY * {days} AS committed_at"

    current = shuffling.range(20_000).selectExpr(
        "id", committed_at_sql("IF(id % 2000 = 0, 9, 2)")
    )
    audit = shuffling.range(0, 20_000, 1_000).selectExpr("id", committed_at_sql("1"))
    with measured(shuffling) as cost:
        rows = rows_of(rows_as_of(current, audit, day(5)), "id", "from_audit")
    assert rows == [(row_id, row_id % 2_000 == 0) for row_id in range(20_000)]
    assert cost.shuffled < 1_000


def test_bitmap_anti_join_handles_word_boundaries_and_bigint_limits(spark):
    present = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    absent = [1 - 2**63, -64, 1, 64, 64, 2**63 - 2, None]
    left_df, right_df = (
        table(spark, "id bigint", zip(ids))
        for ids in (present + absent, [*present, 0, None])
    )
    assert rows_of(bitmap_anti_join(left_df, right_df, "id")) == list(zip(absent))
