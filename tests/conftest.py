"""Shared fixtures: one local Spark session and the dataset folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
dataset folders; it must be set for the dataset tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from textcite.session import build_session


def data_dir() -> str:
    found = os.environ.get("TEST_DATA_DIR")
    if not found:
        pytest.skip("TEST_DATA_DIR is not set")
    return found


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="textcite-test-")
    session = build_session(
        "local[*]",
        8,
        app_name="textcite-tests",
        extra_conf={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    # use the cluster's checkpoint folder; only a session without one gets a scratch folder
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="textcite-out-")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_dir(), "sf0.001")
