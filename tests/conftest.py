import os

import pytest

from tests.helpers import write_tables
from tickloom.jobs.workspace import Workspace
from tickloom.session import build_session
from tickloom.sources.schemas import TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Use a large, fractional-hour UTC offset so that code relying on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    return build_session("local[*]", settings)


def _test_data_path(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _test_data_path("sf0.001")


@pytest.fixture(scope="session")
def empty_data_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, [])
    )


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "workspace"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(key, value):
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
