"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets is named by the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tavola.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tavola-test-")
    session = build_session("local[4]", "tavola-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": scratch,
                                  "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return os.path.join(data_root(), "odd")
