"""Cost tests for salt rotation in a bucketed mart. Patient data and both salts are synthetic."""

from functools import partial
from hashlib import sha256

from pyspark.sql.functions import lit

from assaymart.functions.identity import pseudonymize
from assaymart.mart import patients
from assaymart.mart.store import Mart
from assaymart.mart.tables import MART_TABLES, MEASUREMENTS
from assaymart.operators.grouping import TASK_ROWS_SETTING
from assaymart.operators.merge import UPDATED, with_action
from assaymart.plans.queries import rotate_salt
from assaymart.plans.refresh import refresh
from assaymart.plans.rotation import repseudonymize
from assaymart.sources.lab import LabSource
from tests.support.labs import WBC, day
from tests.support.tables import (
    assert_meets_definition,
    collect_as_dict,
    measured,
    rows_of,
    make_session,
)

LARGE_TABLE_SETTINGS = {
    TASK_ROWS_SETTING: "300",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NEW_SALT = "another-salt"
NAMES = ("anna", "boris", None)


def test_repseudonymize_does_not_shuffle_measurements(
    spark, lab, tmp_path, monkeypatch
):
    monkeypatch.setattr(patients, "pseudonymize", partial(pseudonymize, digits=0))
    session = make_session(spark, LARGE_TABLE_SETTINGS)
    line_by_measurement = {i: min(i // 40, 60) for i in range(3_600)}
    for line_id in range(61):
        lab.order(line_id, day(1), firstname=NAMES[line_id % 3])
        lab.line(line_id, line_id, day(1))
    for i, line_id in line_by_measurement.items():
        lab.measurement(i, line_id, WBC, i)
    source = LabSource.from_folder(session, lab.write(tmp_path / "lab"))
    old_mart, new_mart = (
        Mart(session, str(tmp_path / name)) for name in ("old", "new")
    )
    refresh(source, old_mart, day(2), MART_TABLES[:3])
    corrected_df = (
        old_mart.read(MEASUREMENTS)
        .filter("measurecontext_id IN (41, 3000)")
        .withColumn("flag", lit("L"))
    )
    old_mart.log.commit(
        [old_mart.write(MEASUREMENTS, with_action(corrected_df, UPDATED), day(3))]
    )

    with measured(session) as metrics:
        repseudonymize(old_mart, new_mart, source.orders, lit(NEW_SALT))

    def compute_pseudonym(name: str | None) -> str | None:
        return (
            name
            and "p_"
            + sha256(f"{name}|petrov|ilyich|1990-06-15{NEW_SALT}".encode()).hexdigest()[
                :12
            ]
        )

    expected = {
        i: compute_pseudonym(NAMES[line_id % 3])
        for i, line_id in line_by_measurement.items()
    }
    assert (
        collect_as_dict(
            new_mart.read(MEASUREMENTS), "measurecontext_id", "patient_pseudo_id"
        )
        == expected
    )
    before, after = (
        rows_of(mart.read(MEASUREMENTS).drop("patient_pseudo_id"))
        for mart in (old_mart, new_mart)
    )
    assert before == after and metrics.shuffled < len(line_by_measurement) / 5


def test_bucketed_salt_rotation_matches_reference(spark, unruly_dir):
    assert_meets_definition(
        rotate_salt, make_session(spark, LARGE_TABLE_SETTINGS), unruly_dir
    )
