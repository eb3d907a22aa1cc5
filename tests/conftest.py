"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from reeltide.session import build_session, settings
from tests.odd_tables import write_edge_case_tables
from tests.support import FORCE_SPLIT_CONF


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run whole-table tests on this folder of TEST_DATA_DIR, or on the 'built' odd rows",
    )
    parser.addoption(
        "--split-everything",
        action="store_true",
        help="take the plans meant for huge inputs",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            # The tests are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "3",
            # Use a zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            **(
                FORCE_SPLIT_CONF
                if request.config.getoption("--split-everything")
                else {}
            ),
        }
    )


@pytest.fixture
def split_everything(spark) -> Iterator[None]:
    with settings(spark, FORCE_SPLIT_CONF):
        yield


@pytest.fixture(scope="session")
def built_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Directory of typical sample tables, large enough for training."""
    return _folder(request, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(request) -> str:
    """Directory of small edge-case tables with nulls, duplicates, ties and malformed values."""
    return _folder(request, "built")


def _folder(request, default: str) -> str:
    dataset_name = request.config.getoption("--tables") or default
    if dataset_name == "built":
        return request.getfixturevalue("built_dir")
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset_name)
