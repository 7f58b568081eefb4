"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with nulls, repeated rows and repeated
keys).  Scratch output goes to pytest's own temporary folders.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from ledgerlens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        "ledgerlens-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


def table_dirs(data_dir: str) -> list[str]:
    """The smallest scale and, when present, the folder of odd rows."""
    dirs = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs
