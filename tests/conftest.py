"""Shared fixtures: one local Spark session and the test table folders.

Table folders come from ``TEST_DATA_DIR``, the folder holding ``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd`` (small tables with nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from ridewx.session import build_session
    ckpt = tempfile.mkdtemp(prefix="ridewx-test-ckpt-")
    session = build_session("local[4]", app_name="ridewx-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt,
                                        "spark.sql.session.timeZone": "UTC"})
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="ridewx-test-out-")
