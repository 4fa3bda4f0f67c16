"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.session import build_session
from tessera.sources.store import OUTPUT_ROOT_KEY


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8"}
    s = build_session("local[8]", "tessera-tests", **conf)
    s.conf.set(OUTPUT_ROOT_KEY, tempfile.mkdtemp(prefix="tessera-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def scratch(spark, tmp_path):
    """A fresh output folder for jobs that write tables, so tests never share state."""
    old = spark.conf.get(OUTPUT_ROOT_KEY)
    spark.conf.set(OUTPUT_ROOT_KEY, str(tmp_path))
    yield str(tmp_path)
    spark.conf.set(OUTPUT_ROOT_KEY, old)
