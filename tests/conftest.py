"""Fixtures for the shared Spark session and common test datasets."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_datasets
from tests.helpers import get_shared_data_dir, write_datasets
from tripmetrics.operators import lookup
from tripmetrics.session import SESSION_SETTINGS

TEST_SESSION_SETTINGS = SESSION_SETTINGS | {
    "spark.sql.shuffle.partitions": "8",
    "spark.default.parallelism": "8",
    # The test data spans a DST transition in this zone, so any job that depends on the session time zone fails.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # The remaining settings only speed up the many small test queries.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TEST_SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable auto-broadcast and lower the hot key threshold to force the join path for large, skewed tables."""
    monkeypatch.setattr(lookup, "HOT_MIN_ROWS", 30)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small shuffles still run as multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_datasets()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shared", "awkward", "empty"])
def any_data(request) -> str:
    return (
        get_shared_data_dir("sf0.01")
        if request.param == "shared"
        else request.getfixturevalue(request.param)
    )


@pytest.fixture
def inbox(tmp_path) -> str:
    """Return a per-test input directory path."""
    return str(tmp_path / "in")


@pytest.fixture
def out(tmp_path) -> str:
    """Return a per-test directory path for job output."""
    return str(tmp_path / "out")
