"""Partition sizes when building histories. Panels are synthetic."""

from collections import Counter

from assaymart.functions.documents import PANEL_TYPE
from assaymart.mart.history import with_history
from tests.support.marts import MINUTELY_TIMESTAMP_SQL
from tests.support.tables import rows_of, make_session


def test_history_count_per_task_is_bounded(spark):
    conf = {
        "spark.assaymart.shuffle.taskRows": "1200",
        "spark.assaymart.series.longRows": "3",
    }
    case_count = 400 * spark.sparkContext.defaultParallelism
    cases = (
        make_session(spark, conf)
        .range(case_count)
        .selectExpr(
            "id AS case_id",
            "string(IF(id < 800, 0, id div 4)) AS patient_pseudo_id",
            f"{MINUTELY_TIMESTAMP_SQL} AS collected_at",
            f"CAST(map('HGB', struct(id, '', '', '', array(0, 3), '')) AS {PANEL_TYPE}) AS indices_json",
        )
    )
    prior_values_sql = (
        "transform(historical_results, item -> bigint(item.indices['HGB'].value))"
    )
    rows = rows_of(
        with_history(cases).selectExpr(
            "case_id", prior_values_sql, "spark_partition_id()"
        )
    )
    starts = [
        max(case - 5, 0) if case < 800 else case - case % 4
        for case in range(case_count)
    ]
    assert [row[1] for row in rows] == [
        list(range(start, case))[::-1] or None for case, start in enumerate(starts)
    ]
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 300
