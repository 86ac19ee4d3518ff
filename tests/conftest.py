import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tillcast.plans.inputs import read_archived_sales
from tillcast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in an unusual time zone to expose time-zone-dependent behavior.

    Failed tasks are retried once to mimic a cluster.
    """
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", **settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_sales(spark, sample_dir):
    return read_archived_sales(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables, each split into files that all span the full date range."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, files=3)
    return str(data_dir)


@pytest.fixture(scope="session")
def usable_awkward_sales(spark, awkward_dir):
    return read_archived_sales(spark, awkward_dir)
