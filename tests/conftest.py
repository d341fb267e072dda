import os
from pathlib import Path

import pytest

from ledgerloom.session import build_session
from tests.support import write_extract


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a large UTC offset, neither of which may affect results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks once to mirror task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_extract(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def state_dir(tmp_path) -> str:
    return str(tmp_path / "state")


@pytest.fixture
def extract(tmp_path_factory):
    """Return a factory that writes an extract from rows keyed by table name; all other tables are empty."""
    return lambda **tables: write_extract(tmp_path_factory.mktemp("extract"), tables)
