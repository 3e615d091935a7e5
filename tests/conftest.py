from __future__ import annotations

import os
from pathlib import Path

import pytest

from foldwise.runtime import ROWS_PER_TASK_SETTING, build_session
from tests.support.rough_data import write_dirty_copy

SMALL_ROWS_PER_TASK = 40
MAX_TASK_ATTEMPTS = 2


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check every job on this folder of tables instead of the usual ones",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC session time zone to check that local timestamps are handled correctly.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session(f"local[*,{MAX_TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with a low rows-per-task limit, so that small tables exercise the large-table query plans."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, SMALL_ROWS_PER_TASK)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["roomy", "tight"])
def any_spark(request, spark, tight_spark):
    """Run a test with both the default and the low-limit session to cover both kinds of query plan."""
    return spark if request.param == "roomy" else tight_spark


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_dir, dirty_dir)
    return str(dirty_dir)
