import os
import uuid
from pathlib import Path

import pytest

from churnlake.plans.lake import Lake
from churnlake.session import start_session
from tests import odd_data
from tests.support import TEST_SPARK_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        "tests",
        {
            **TEST_SPARK_CONFIG,
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            # Use a zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(
        spark, f"Test_{uuid.uuid4().hex[:12]}", "tester", str(tmp_path / "base")
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data folder with realistic volume and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a small data folder in which nearly every row is an edge case."""
    return odd_data.write_data_dir(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data folder with empty tables."""
    return odd_data.write_data_dir(tmp_path_factory.mktemp("empty"), {})
