"""Utilities for Spark session setup, checkpointing to shared storage and concurrent job submission."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelrisk.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
_PROJECT_CONF_PREFIX = "spark.panelrisk."

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up the checkpoints of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Codegen produces many large classes for tables with a thousand columns; cache them across jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reading a row accesses every column in the batch, so the batch should fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "500",
}
# Batch jobs benefit more from throughput than from short GC pauses, and wide rows touch many memory pages.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)
# Applied only when this process launches the JVM. Under spark-submit it is already running with its own options.
_DRIVER_JVM_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
}
# Tasks should be large enough to amortise start-up overhead (about a second for a wide table) and small
# enough to fit in memory.
_MIN_VALUES_PER_TASK = 2_000_000
_MAX_VALUES_PER_TASK = 25_000_000
_MAX_TASKS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for wide tables. The library also works with any other session."""
    jvm_conf = {} if "PYSPARK_GATEWAY_PORT" in os.environ else _DRIVER_JVM_SETTINGS
    builder = SparkSession.builder.appName("panelrisk").config(
        map={**_DEFAULT_SETTINGS, **jvm_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None)
        or sc.getCheckpointDir()
        or _create_work_folder(spark)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_work_folder(spark: SparkSession) -> str:
    """Create a temporary folder in the session's warehouse directory for the lifetime of the application."""
    candidate_dirs = [
        files.qualify_path(spark, spark.conf.get("spark.sql.warehouse.dir"))
    ]
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # Local mode runs in a single JVM, so fall back to its temp directory if the warehouse is not writable.
        candidate_dirs.append(SparkFiles.getRootDirectory())
    elif candidate_dirs[0].startswith("file:"):
        candidate_dirs = []
    for base_dir in candidate_dirs:
        if files.create_temp_folder(
            spark, folder := f"{base_dir}/panelrisk-{uuid.uuid4().hex}"
        ):
            return folder
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder on storage that all executors share."
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's output folder, defaulting to a new path under the shared folder.

    An explicit ``output_dir`` must be empty or already belong to this job.
    """
    if not output_dir:
        return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    files.claim_folder(spark, output_dir, job_name)
    return output_dir.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_with_settings(
    df: DataFrame, settings: Mapping[str, object]
) -> DataFrame:
    """Checkpoint a DataFrame with the given runtime config overrides."""
    spark = df.sparkSession
    get_shared_folder(spark)
    return bind_to_session(
        bind_to_session(df, clone_session(spark, settings)).checkpoint(), spark
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone the session with runtime config overrides, isolating them from concurrent jobs."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if key.startswith(_PROJECT_CONF_PREFIX) or new_session.conf.isModifiable(key):
            new_session.conf.set(key, str(value))
    return new_session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session. File scans keep the settings they were created with."""
    df.createGlobalTempView(view_name := f"moved_{uuid.uuid4().hex}")
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def tasks_for(spark: SparkSession, num_values: int, cores: int | None = None) -> int:
    """Estimate the task count for a table with ``num_values`` values (rows times columns).

    ``cores`` defaults to the session's default parallelism. Spark sizes partitions by compressed bytes, which is a
    poor estimate when rows later expand 100x.
    """
    parallel_tasks = min(
        math.ceil(num_values / _MIN_VALUES_PER_TASK),
        cores or spark.sparkContext.defaultParallelism,
    )
    return max(
        2, parallel_tasks, min(math.ceil(num_values / _MAX_VALUES_PER_TASK), _MAX_TASKS)
    )


def estimate_job_parallelism(materialised_df: DataFrame, most: int = 4) -> int:
    """Estimate how many concurrent jobs over a materialised DataFrame saturate the cores, capped at ``most``.

    Running more jobs would only hold more copies of the data.
    """
    cores = materialised_df.sparkSession.sparkContext.defaultParallelism
    return min(
        most, math.ceil(2 * cores / max(materialised_df.rdd.getNumPartitions(), 1))
    )


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool to run independent Spark jobs. Return results in input order."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        # Wrap once per item: with a single wrapper, threads would share and overwrite the same job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent callables concurrently and return their results in input order."""
    return parallel_map(spark, lambda func: func(), funcs)
