"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and ``odd``, a small
copy with NULLs, repeated rows and repeated keys) comes from the environment
variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def spark():
    from ragloom.session import local_session
    session = local_session(cores=8, shuffle_partitions=8, app="ragloom-tests")
    yield session
