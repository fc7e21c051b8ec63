import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from labtrail.operators.groups import SKEW_THRESHOLD_SETTING
from labtrail.session import build_session
from tests import odd_tables
from tests.support import settings


def sample_folder(name: str) -> str:
    """Return the path of a sample data folder under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            # A small young generation keeps the many tiny jobs from paging in the whole heap.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m",
            # Use a time zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def cohort_folder(tmp_path_factory) -> str:
    """Write edge-case tables with enough students to train a model."""
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("cohort"), rows=10_000)


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("odd"), rows=600)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return odd_tables.write_data_folder(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def heavy(spark) -> Iterator[None]:
    """Treat groups of over 12 rows as skewed, and stop AQE from coalescing their segments."""
    overrides = {
        SKEW_THRESHOLD_SETTING: "12",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["whole", "split"])
def either_way(request) -> None:
    """Run a test both with and without splitting skewed groups."""
    if request.param == "split":
        request.getfixturevalue("heavy")


@pytest.fixture(params=["small", "odd", "empty"])
def any_folder(request) -> str:
    """Parametrize over the sample, edge-case (with skewed groups split) and empty data folders."""
    if request.param == "odd":
        request.getfixturevalue("heavy")
    return request.getfixturevalue(f"{request.param}_folder")
