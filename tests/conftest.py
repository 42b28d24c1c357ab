"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lotledger.operators.skew import ROWS_PER_TASK_OPTION
from lotledger.session import build_session
from tests.messy_data import write_messy_copy
from tests.support import session_options

# Disable auto-broadcast and use tiny tasks so small inputs exercise the large-data code paths.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_TASK_OPTION: "20",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "2m",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_data(data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    messy_dir = tmp_path_factory.mktemp("messy")
    write_messy_copy(data, str(messy_dir))
    return str(messy_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with session_options(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
