"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [ROOT, os.environ.get("PYTHONPATH", "")] if p)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import get_session

    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = get_session("local[8]", app_name="ledgerline-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{run_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{run_dir}/warehouse",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
