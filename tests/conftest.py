"""Shared fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os

import pytest
from pyspark.sql import SparkSession

from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Results must not depend on the session time zone, so test with one far from UTC.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        # Disable AQE coalescing so small shuffles span multiple partitions, as large ones would.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    """Return the path of a sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("hostile"), made_up.generate_adversarial_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
