import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from marquee.session import start_session
from marquee.sinks.table import Warehouse

pytest.register_assert_rewrite("tests.support")

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    max_examples=6,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # A zone with DST, far from the cinemas, exposes any session time zone dependency.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _sample_data_dir("sf0.1")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
