"""Shared fixtures: one local Spark session and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickstream.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tickstream-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8"},
                            checkpoint_dir=tempfile.mkdtemp(prefix="tickstream-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")
