"""Shared fixtures: a local SparkSession and the test dataset folders.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tracklake-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tracklake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def dataset(name: str) -> str:
    path = data_dir() / name
    if not path.exists():
        pytest.skip(f"dataset {name} not found under TEST_DATA_DIR")
    return str(path)


@pytest.fixture(scope="session", params=["sf0.001", "sf0.01", "odd"])
def root(request) -> str:
    if request.param == "odd":
        path = data_dir().parent / "odd" if not (data_dir() / "odd").exists() else data_dir() / "odd"
        if not path.exists():
            pytest.skip("odd dataset not available")
        return str(path)
    return dataset(request.param)


@pytest.fixture
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
