"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the table sets (sf0.001, sf0.01, sf0.1 and the small ``odd`` set) comes from
the TEST_DATA_DIR environment variable; there is no default.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from rentwatch.config import local_session


def data_root() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="rentwatch-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rentwatch-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = root / "odd"
    if not odd.exists():
        odd = root.parent / "odd"
    return str(odd)


@pytest.fixture()
def scratch() -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="rentwatch-test-")
