"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path[:0] = [ROOT, os.path.dirname(os.path.abspath(__file__))]

from junta.session import local_session  # the library must be importable from the repository root


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """The small tables with NULLs, repeated rows and repeated keys."""
    d = os.path.join(data_root, "odd")
    if not os.path.isdir(d):
        pytest.skip("no odd tables beside the scale folders")
    return d


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, 4, app="junta-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="junta-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="junta-test-")
