"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="eventide-tests-")
    s = build_session("local[8]", shuffle_partitions=8, extra={"spark.checkpoint.dir": work})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")
