"""Spark session helpers for tests."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.plans import sizing
from millrace.session import start_session

_MAX_CONCURRENT_CASES = 6


def start(checkpoint_dir: Path) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Tests run each plan once on a few rows, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(checkpoint_dir),
    }
    spark = start_session("tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def create_stress_session(spark: SparkSession) -> SparkSession:
    """Create a session with lookup broadcasts disabled, a hot-key threshold of 30 rows and a time zone with DST."""
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/New_York",
        sizing.SMALL_LOOKUP_BYTES_SETTING: 0,
        sizing.MIN_TASK_ROWS_SETTING: 30,
        sizing.MAX_TASK_ROWS_SETTING: 30,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[tuple, Future]]:
    """Submit ``run_case`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Spark is mostly idle on small tables, so this makes a test module several times faster. Yields a dict with one
    future per test, keyed by the test's parameter values sorted by parameter name.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    param_sets = [
        item.callspec.params
        for item in tests
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
        yield {
            tuple(params[name] for name in sorted(params)): pool.submit(
                run_case, **params
            )
            for params in param_sets
        }
        pool.shutdown(cancel_futures=True)
