"""Small-file I/O and completion markers for any file system that Spark can write to."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip files whose name starts with an underscore.
FINISHED_MARKER = "_FINISHED"
OWNER_MARKER = "_OUTPUT_OF"
BACKUP_DIR = "_earlier"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` from the JVM, since PySpark does not wrap them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_temp_folder(spark: SparkSession, path: str) -> bool:
    """Create a new folder that is deleted on application exit, and return whether this succeeded."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        not fs.exists(hadoop_path)
        and fs.mkdirs(hadoop_path)
        and fs.deleteOnExit(hadoop_path)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, new_path)[1]
    ):
        raise OSError(f"{path} could not be renamed to {new_path}")


def back_up_existing_path(spark: SparkSession, path: str) -> None:
    """Move any existing file or folder at ``path`` to ``_earlier/<time>-<id>/<name>`` under the same parent.

    This frees the path for new output without losing data if the write fails or the path is wrong.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        parent = fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")
        backup_folder = f"{parent}/{BACKUP_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        fs.mkdirs(_resolve_hadoop_path(spark, backup_folder)[1])
        rename(spark, path, f"{backup_folder}/{hadoop_path.getName()}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    back_up_existing_path(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write settings or a short report as a single JSON file."""
    write_bytes(spark, path, json.dumps(document, indent=indent).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, owner: str) -> None:
    """Write an ownership marker to a new or empty folder.

    A non-empty folder without this owner's marker is rejected, so a rerun only overwrites its own output.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    marker = f"{folder}/{OWNER_MARKER}_{owner}"
    if exists(spark, marker):
        return
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(
            f"{folder} holds files that this job did not write; choose a new or empty folder."
        )
    write_json(spark, marker, {})


def signature(spark: SparkSession, input_paths: Iterable[str], *settings: Any) -> str:
    """Return a hash of the settings and each input's path, size, file count and modification time."""
    components: list[Any] = [repr(setting) for setting in settings]
    for path in input_paths:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
        components.append(
            [path, summary.getLength(), summary.getFileCount(), modified_at]
        )
    return hashlib.sha256(json.dumps(components).encode()).hexdigest()


def is_finished(spark: SparkSession, folder: str, input_signature: str) -> bool:
    """Return whether the folder has a completion marker for this input signature."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}_{input_signature}")


def produce_once(
    spark: SparkSession,
    folder: str,
    input_signature: str,
    write_output: Callable[[], Any],
) -> None:
    """Call ``write_output``, which must replace the folder, unless a previous run completed with the same inputs.

    The completion marker is written last and stored inside the folder, so incomplete output is never marked finished.
    """
    if not is_finished(spark, folder, input_signature):
        write_output()
        write_json(spark, f"{folder}/{FINISHED_MARKER}_{input_signature}", {})
