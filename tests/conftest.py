"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from quayside.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving time to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry a failed task once, to mirror task retries on a cluster.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def smallest_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, tmp_path_factory):
    """Return the directory of the standard tables, or of a copy with edge-case values injected."""
    standard_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    if request.param != "awkward":
        return str(standard_dir)
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(standard_dir, edge_case_dir)
    return str(edge_case_dir)
