"""Shared test fixtures, including the Spark session and the sample data directory."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from sunsieve.session import build_session

# PySpark converts collected timestamps to the process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        # Short jobs gain nothing from the optimising JIT compiler, and start faster without it.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # A large UTC offset with DST verifies that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        # On local disk, these two settings avoid most small-file I/O in streaming checkpoints.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing."
            "FileSystemBasedCheckpointFileManager"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def setting(spark, request):
    """Return a function that sets a Spark config value and unsets it on teardown."""

    def set_conf(key: str, value) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def side_by_side(subtests):
    """Return a function that checks several cases concurrently and reports each as a subtest.

    Jobs on small inputs spend most of their time on query planning, which uses one core per job.
    """

    def run_concurrently(check, cases) -> None:
        with ThreadPoolExecutor(max_workers=7) as pool:
            futures = {case: pool.submit(check, case) for case in cases}
        for case, future in futures.items():
            with subtests.test(str(case)):
                future.result()

    return run_concurrently
