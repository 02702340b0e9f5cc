"""Shared fixtures: one local Spark session and the test data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the environment
variable ``TEST_DATA_DIR``; there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stockcover.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stockcover-tests-")
    extra = {"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")}
    session = build_session("local[8]", app_name="stockcover-tests", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for outputs of one test."""
    return str(tmp_path)
