"""Shared fixtures: one local session and the folders of landed test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent))


REPO_ROOT = str(Path(__file__).resolve().parent.parent)


@pytest.fixture(scope="session")
def spark():
    # Python workers (data sources) import the package from the repository.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in (REPO_ROOT, f"{REPO_ROOT}/tests", os.environ.get("PYTHONPATH", "")) if p
    )
    session = (
        SparkSession.builder.master("local[8]")
        .appName("worksight-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    jdir = session.sparkContext._jsc.sc().getCheckpointDir()
    if not session.conf.get("spark.checkpoint.dir", None) and jdir.isEmpty():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="worksight-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="worksight-test-")
