import os
from pathlib import Path

import pytest

from assaymart.mart.store import SMALL_TABLE_SETTING, Mart
from assaymart.operators.series import LONG_SERIES_SETTING
from assaymart.session import build_session
from tests.support.labs import LabBuilder, make_edge_case_lab
from tests.support.tables import rows_of, make_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny stages, which are fastest with the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to catch expressions that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory) -> str:
    return make_edge_case_lab(seed=1).write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that forces large-table code paths on tiny data: series splitting and key-pruned merges."""
    return make_session(spark, {LONG_SERIES_SETTING: "3", SMALL_TABLE_SETTING: "0"})


@pytest.fixture
def lab() -> LabBuilder:
    return LabBuilder()


@pytest.fixture
def mart(spark, tmp_path) -> Mart:
    return Mart(spark, str(tmp_path / "mart"))


@pytest.fixture
def ask(spark, lab, tmp_path):
    """Return a helper that runs a predefined query on ``lab``, selects SQL expressions and collects sorted rows."""

    def run_query(query, *expressions: str) -> list[tuple]:
        return rows_of(
            query(spark, lab.write(tmp_path / "lab")).selectExpr(*expressions)
        )

    return run_query
