"""Shared Spark session and test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/{name}"


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import build_session

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="ledgerline-tests",
        **{"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": work, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(Path(data_dir("sf0.001")).parent / "odd")
