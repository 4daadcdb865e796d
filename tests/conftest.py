"""Fixtures shared by all tests."""

import os
import time
from pathlib import Path

import pytest

from seatkeeper import session
from tests.rows import Site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected timestamps to the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_session = session.build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def site(spark, tmp_path) -> Site:
    """Provide empty input tables for a test to populate."""
    return Site(spark, tmp_path)
