"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


@pytest.fixture(scope="session")
def spark():
    from shoplens.session import build_session

    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"),
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_store(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
