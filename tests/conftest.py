import os

import pytest

from evenkeel.runtime import build_session
from tests.damage import write_corrupted_tables, write_empty_tables
from tests.helpers import session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:+AlwaysPreTouch",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_bands(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large inputs do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def damaged_dir(tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("damaged"))
    write_corrupted_tables(tiny_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_tables(tiny_dir, output_dir)
    return output_dir
