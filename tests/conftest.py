"""Shared pytest fixtures for the Spark session and test data directories."""

import logging
import os
import sys
from contextlib import contextmanager
from pathlib import Path

import pytest

from aeromargin import build_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.builders import write_tables

# Tests on tiny inputs finish too quickly to benefit from the optimising JIT or a concurrent GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Without its native library, Hadoop spawns a process for every local file it creates.
JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux")


def data_folder(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the small dataset with edge-case rows appended."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), base_dir=small_dir, **EDGE_CASE_ROWS
    )


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, "aeromargin")
    return caplog


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides one Spark config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf
