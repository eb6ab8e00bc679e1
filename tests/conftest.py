"""Shared fixtures for Spark sessions, test datasets and end-to-end job runs."""

from __future__ import annotations

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelrisk import build_session
from panelrisk.operators.skew import BROADCAST_MAX_ROWS, HEAVY_KEY_MIN_ROWS
from panelrisk.plans.catalog import Job
from panelrisk.session import JVM_OPTIONS
from tests import odd_tables
from tests.support import Run, data_folder

_MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        # On tables this small the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -XX:TieredStopAtLevel=1",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session whose low thresholds force customers, ranges and lookup joins to be split on small tables."""
    session = spark.newSession()
    session.conf.set(HEAVY_KEY_MIN_ROWS, 5)
    session.conf.set(BROADCAST_MAX_ROWS, 5)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to the directories of the sample, edge-case and empty tables."""
    tables = odd_tables.build()
    empty_tables = {name: table.slice(0, 0) for name, table in tables.items()}
    return {
        "small": data_folder("sf0.001"),
        "medium": data_folder("sf0.01"),
        "odd": odd_tables.write(tables, tmp_path_factory.mktemp("odd")),
        "empty": odd_tables.write(empty_tables, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def known_runs() -> dict[tuple, Future]:
    """Cache submitted jobs so that tests with the same job, dataset and options share one run."""
    return {}


@pytest.fixture(scope="module")
def started_runs(
    request, spark, strained, folders, known_runs, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the jobs for the module's selected tests concurrently, since one small job leaves most cores idle."""

    def run_job(output_path: Path, job_func: Job, dataset_name: str, **options) -> Run:
        if "output_dir" in inspect.signature(job_func).parameters:
            options["output_dir"] = str(output_path)
        result_df = job_func(
            strained if dataset_name == "odd" else spark,
            folders[dataset_name],
            **options,
        )
        return Run(folders[dataset_name], result_df.toArrow(), output_path)

    def get_or_submit_job(mark: pytest.Mark) -> Future:
        key = (*mark.args, *mark.kwargs.items())
        if key not in known_runs or known_runs[key].cancelled():
            known_runs[key] = pool.submit(
                run_job, tmp_path_factory.mktemp("output"), *mark.args, **mark.kwargs
            )
        return known_runs[key]

    tests = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield {
            test.nodeid: get_or_submit_job(mark)
            for test in tests
            if (mark := test.get_closest_marker("job"))
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    """Return the result of the job in the test's ``job`` marker. The ``odd`` dataset uses the ``strained`` session."""
    return started_runs[request.node.nodeid].result()
