"""End-to-end CLI tests, from the initial load to reports on the persisted mart."""

import pytest

from assaymart.cli import main
from assaymart.clinical.queries import latest_value, prior_cases
from assaymart.definitions import get_sql_definition
from assaymart.quality.queries import incomplete_panels, repeated_parameters
from assaymart.sources.schemas import MEASUREMENTS
from tests.support.labs import day
from tests.support.tables import assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def location(spark, unruly_dir, tmp_path_factory) -> str:
    location = str(tmp_path_factory.mktemp("mart"))
    main(
        [
            "refresh",
            "--source",
            unruly_dir,
            "--mart",
            location,
            "--run-time",
            "2026-04-01",
        ]
    )
    return location


def test_status_shows_watermarks(location, capsys):
    main(["status", "--mart", location])
    line = next(
        line
        for line in capsys.readouterr().out.splitlines()
        if "mart.fact_patient_history " in line
    )
    assert "2026-04-01 00:00:00" in line and "2026-03-31 00:00:00" in line


@pytest.mark.parametrize(
    "query", [latest_value, prior_cases, incomplete_panels, repeated_parameters]
)
def test_report_on_persisted_mart_matches_sql_definition(
    spark, location, unruly_dir, tmp_path, query
):
    main(
        [
            "report",
            query.__name__,
            "--mart",
            location,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    expected = run_sql(get_sql_definition(query), unruly_dir)
    assert_same_rows(
        rows_of(spark.read.parquet(str(tmp_path / "report"))), rows_of(expected)
    )


def test_export_does_not_overwrite_existing_output(location, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["export", "--mart", location, "--output", str(tmp_path)])
    assert (tmp_path / "precious").exists()


def test_status_fails_when_mart_does_not_exist(spark, tmp_path):
    with pytest.raises(SystemExit, match="there is no mart"):
        main(["status", "--mart", str(tmp_path)])


@pytest.mark.parametrize(
    ("command", "part", "column", "expected"),
    [
        ("stage --folder", "lab_orders.parquet", "id", [1, 2]),
        (
            "extract --since 2026-03-05 --run-time 2026-03-09 --source",
            "lab_orderline.parquet",
            "id",
            [2],
        ),
        ("snapshot --run-time 2026-03-02 --folder", "lab_orders.parquet", "id", [1]),
        (
            "quarantine --run-time 2026-03-09 --source",
            "orders",
            "reason",
            ["no_firstname"],
        ),
        (
            "quarantine --run-time 2026-03-02 --source",
            "measurements",
            "reason",
            ["deleted", "outside_window"],
        ),
        ("versions --source", "", "change_kind", ["delete", "insert", "insert"]),
    ],
)
def test_source_commands_write_expected_output(
    spark, lab, tmp_path, command, part, column, expected
):
    lab.case(1, day(1), 100)
    lab.case(2, day(8), 100, firstname=None)
    lab.edit(MEASUREMENTS, 1, deleted=True)
    main(
        [
            *command.split(),
            lab.write(tmp_path / "source"),
            "--output",
            str(tmp_path / "output"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "output" / part)), column) == list(
        zip(expected)
    )
