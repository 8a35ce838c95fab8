"""Shared fixtures: one local Spark session and the folders of the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from wardflow.session import build_session


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="wardflow-tests", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="wardflow-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return data_folder("sf0.01")
