"""Shared fixtures: one local Spark session and the test-data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tidings.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="tidings-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.sql.adaptive.coalescePartitions.parallelismFirst": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    # Jobs write to spark.checkpoint.dir; give the tests one only when unset.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
