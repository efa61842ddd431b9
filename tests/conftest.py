import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from shelfcast.sinks.catalog import Database
from tests.support.landing import write_landing
from tests.support.odd_tables import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "test")


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("odd"), **odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(odd_tables(), [])
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case landing directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
