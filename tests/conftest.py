"""Shared fixtures: one local Spark session and the test-data folders.

The folder that holds sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from dinewise.session import build_session, ensure_checkpoint_dir


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[8]",
        shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="dinewise-test-wh-")},
    )
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="dinewise-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="dinewise-test-")
