"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])


def data_dir(name: str) -> str:
    """A folder of input tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd).

    The odd tables (nulls, repeated rows and keys) may be absent; tests on
    them are then skipped.
    """
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if name == "odd" and not os.path.isdir(path):
        pytest.skip(f"no odd tables in {root}")
    return path


@pytest.fixture(scope="session")
def spark():
    from tidemirror.session import build_session
    derby_home = tempfile.mkdtemp(prefix="tidemirror-derby-")
    s = build_session("local[4]", shuffle_partitions=4,
                      spark__driver__extraJavaOptions=f"-Dderby.system.home={derby_home}")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemirror-test-"))
    yield s
    s.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tidemirror-case-")
