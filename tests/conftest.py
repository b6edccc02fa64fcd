"""Shared fixtures for the Spark session and the test data directories."""

import os

import pyarrow.parquet as pq
import pytest

from commentlens.session import get_session
from commentlens.sources.dataset import SCHEMAS, table_path
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Allow two attempts per task to simulate a cluster that replaces lost executors.
            "spark.master": "local[4, 2]",
            # The tests run thousands of short jobs, which the optimising JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
            # Use a large UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(tiny_dir, name)).empty_table(),
            table_path(target_dir, name),
        )
    return target_dir


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and AQE partition coalescing so small tables get large-table query plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["sample", "awkward_at_scale"])
def data_dir(request):
    """Run a test on the regular sample, and on the skewed edge-case dataset with large-table query plans."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("at_scale")
    return request.getfixturevalue("awkward_dir")
