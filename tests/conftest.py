"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os

import pytest

from ordermill.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8, app="ordermill-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")
