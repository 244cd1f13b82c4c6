"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import sys
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Spark's Python workers
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from orbitguard.session import build_session

    session = build_session(master="local[4]", shuffle_partitions=8, app="orbitguard-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
