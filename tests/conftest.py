"""Shared fixtures for the Spark session and input data directories."""

import os
import uuid

import pytest

from advertmart.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import read_rows, settings, write_tables

# Datasets to test every query on: directories in TEST_DATA_DIR, or "mixed", "awkward" or "empty".
SAMPLES = os.environ.get("TEST_SAMPLES", "mixed").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with DST, which must not affect wall-clock results."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/London",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a generated dataset large enough to train models on."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory):
    """Write the smallest generated dataset plus the edge-case rows and return its path."""
    generated_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    tables = {
        name: read_rows(generated_dir, name) + rows
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def mount(spark, tmp_path):
    """Yield a ViewFs URI for ``tmp_path`` that only resolves with the session's Hadoop config."""
    mount_id = uuid.uuid4().hex
    with settings(
        spark, {f"fs.viewfs.mounttable.m{mount_id}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://m{mount_id}/data"


@pytest.fixture(params=SAMPLES)
def data_dir(request):
    """Return the input directory for each dataset in ``SAMPLES``."""
    if request.param in ("mixed", "awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"
