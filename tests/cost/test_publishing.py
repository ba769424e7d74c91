"""Shuffle cost of publishing large and small year partitions."""

from assaymart.mart.tables import CASES, HISTORIES
from assaymart.plans.publishing import YEAR, publish_years, read_published, yearly_table
from tests.support.labs import day
from tests.support.marts import commit_rows
from tests.support.tables import measured, rows_of


def test_only_small_year_partitions_are_shuffled(spark, mart):
    collected_at_sql = (
        "CASE WHEN id < 10 THEN '1997-01-01' WHEN id % 2 = 0 THEN '2026-01-01' END"
    )
    commit_rows(
        mart, CASES, range(3_000), 1, case_id="id", collected_at=collected_at_sql
    )
    commit_rows(mart, HISTORIES, range(3_000), 1, case_id="id")
    with measured(spark) as cost:
        publish_years(mart, day(2))
    expected = [
        (case, 1997 if case < 10 else None if case % 2 else 2026)
        for case in range(3_000)
    ]
    for table in (CASES, HISTORIES):
        assert rows_of(read_published(mart, table), "case_id", YEAR) == expected
        assert (
            rows_of(mart.read(yearly_table(table, None)), "case_id", YEAR)
            == expected[11::2]
        )
    assert cost.shuffled < 200
