"""Partition sizes when fitting trends."""

from collections import Counter

from assaymart.clinical.courses import trends
from assaymart.mart.results import first_load_results
from tests.support.labs import day
from tests.support.tables import rows_of, make_session


def test_series_count_per_task_is_bounded(spark, lab, tmp_path):
    patient_count = 40 * spark.sparkContext.defaultParallelism
    for case_id in range(3 * patient_count):
        lab.case(
            case_id,
            day(case_id % 3),
            100 + 2 * (case_id % 3),
            lastname=f"Name{case_id // 3}",
        )
    results = first_load_results(
        make_session(spark, {"spark.assaymart.shuffle.taskRows": "30"}),
        lab.write(tmp_path),
    )
    rows = rows_of(
        trends(results).selectExpr("round(slope_per_day, 6)", "spark_partition_id()")
    )
    assert [slope for slope, _ in rows] == [2] * patient_count
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 30
