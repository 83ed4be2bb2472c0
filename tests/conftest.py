"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session(
        "local[4]",
        "shoplens-tests",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="shoplens-test-")
