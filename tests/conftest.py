"""Shared fixtures for the Spark session and raw table directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import generate_edge_case_tables
from tests.support.rows import write_tables
from tests.support.sessions import session_settings
from weirworks.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{temp_dir}/shared",
        "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = start_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with auto-broadcast joins and partition coalescing disabled to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield spark


def data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a dataset large enough to evaluate estimates and models."""
    return data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)
