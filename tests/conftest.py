"""Shared fixtures: the Spark session, test datasets and task limit overrides."""

from __future__ import annotations

import os

import pytest

from ampyard.session import LIMIT_PREFIX, session_builder
from ampyard.sources import storage
from tests.support import awkward
from tests.support.rows import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward,sf0.01",
        help="Comma-separated data sets to check the jobs on: 'awkward' or folders of TEST_DATA_DIR.",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("ampyard-tests")
        # Retry failed tasks, as a cluster would.
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        # A UTC+05:45 offset exposes any result that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    )


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that writes the given tables to a new directory. Omitted tables are written empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def limits(settings):
    """Lower task limits for one test, so small inputs exercise the code paths for heavily skewed keys."""
    return lambda **overrides: settings(
        {LIMIT_PREFIX + name: value for name, value in overrides.items()}
    )


@pytest.fixture
def scratch_tables(monkeypatch, tmp_path_factory):
    """Isolate the shared directory for one test and return a function that lists the scratch data left in it."""
    shared_dir = tmp_path_factory.mktemp("shared")
    monkeypatch.setattr(storage, "shared_folder", lambda spark: str(shared_dir))
    return lambda: list((shared_dir / "ampyard").iterdir())
