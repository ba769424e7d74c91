import pytest

from tests.support.tables import make_session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Return a session with auto-broadcast and AQE disabled, so small tables shuffle unless explicitly broadcast."""
    return make_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
