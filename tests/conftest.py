"""Shared pytest fixtures for Spark sessions, sample tables and concurrent test execution."""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import SparkSession

from forecourt.operators.skew import BROADCAST_CUTS_SETTING, CHUNK_ROWS_SETTING
from tests.support import sample_tables

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a zone far from UTC with daylight saving time to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sessions(spark) -> dict[str, SparkSession]:
    """Return Spark sessions that simulate different input sizes.

    `as_small` is the default session. In `as_large`, a few rows are enough to make a hot key. In `as_huge`, the
    hot keys' split points also exceed the broadcast limit.
    """
    large_session = spark.newSession()
    huge_session = spark.newSession()
    for session in (large_session, huge_session):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(CHUNK_ROWS_SETTING, "4")
    huge_session.conf.set(BROADCAST_CUTS_SETTING, "8")
    return {"as_small": spark, "as_large": large_session, "as_huge": huge_session}


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a folder of realistic input tables."""
    return sample_tables("sf0.01")


@pytest.fixture(scope="module", autouse=True)
def start_concurrent_tests(request, tmp_path_factory):
    """Run the module's tests marked `concurrent` in a thread pool, since one small Spark job leaves most cores idle.

    These tests may use parametrized arguments, `tmp_path`, and module- or session-scoped fixtures.
    """

    def resolve_argument(test: pytest.Function, name: str) -> object:
        params = test.callspec.params if hasattr(test, "callspec") else {}
        if name in params:
            return params[name]
        return (
            tmp_path_factory.mktemp("test")
            if name == "tmp_path"
            else request.getfixturevalue(name)
        )

    concurrent_tests = (
        test for test in request.session.items if test.get_closest_marker("concurrent")
    )
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    for test in (test for test in concurrent_tests if test.module is request.module):
        with suppress(pytest.skip.Exception):
            kwargs = {
                name: resolve_argument(test, name)
                for name in inspect.signature(test.function).parameters
            }
            test.stash[_OUTCOME_KEY] = pool.submit(test.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Wait for the result of a test already submitted to the thread pool instead of running it again."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
