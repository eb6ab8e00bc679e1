"""Helpers for streaming Parquet tables and writing streams with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panelrisk.session import materialise
from panelrisk.sources import files
from panelrisk.sources.tables import write_parquet

_REPLAY_FILES_PER_BATCH = 4
# Cap the micro-batch size to limit work lost on interruption. A large backlog may take more batches than requested.
_MAX_FILES_PER_BATCH = 5_000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    output_dir: str,
    batches: int = 3,
) -> DataFrame:
    """Stream a Parquet directory, splitting the existing files into roughly ``batches`` micro-batches.

    Files that arrive later are picked up by the next run. The file source cannot split one file across batches,
    so a single-file table is first repartitioned into several files under ``<output_dir>/replay``.
    """
    source_df = spark.read.schema(schema).parquet(path)
    if not files.is_folder(spark, path):
        source_signature = files.signature(spark, [path])
        replay_dir = f"{output_dir}/replay"
        if files.exists(spark, f"{output_dir}/checkpoints") and not files.is_finished(
            spark, replay_dir, source_signature
        ):
            raise ValueError(
                f"{path} has changed since it was streamed into {output_dir}; choose a new output folder."
            )
        repartitioned_df = source_df.repartition(batches * _REPLAY_FILES_PER_BATCH)
        files.produce_once(
            spark,
            replay_dir,
            source_signature,
            lambda: write_parquet(repartitioned_df, replay_dir),
        )
        path = replay_dir
        source_df = spark.read.schema(schema).parquet(replay_dir)
    files_per_batch = min(
        max(1, math.ceil(len(source_df.inputFiles()) / batches)), _MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _run_available_now(
    writers: Mapping[str, DataStreamWriter], output_dir: str
) -> None:
    """Process all available data, checkpointing progress so that the next run or a restart can resume."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{output_dir}/checkpoints/{name}"
            )
            queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def append_streams(
    streams: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Append each stream to the Parquet table ``<output_dir>/<name>``, and return the tables.

    Writes are exactly-once: Spark's file sink commits each batch to a log, and readers see only committed files.
    """
    paths = {name: f"{output_dir}/{name}" for name in streams}
    writers = {
        name: streams[name].writeStream.format("parquet").option("path", path)
        for name, path in paths.items()
    }
    _run_available_now(writers, output_dir)
    return {
        name: df.sparkSession.read.schema(df.schema).parquet(paths[name])
        for name, df in streams.items()
    }


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass each micro-batch and its ID to ``write_batch``, which must skip batch IDs it has already written."""
    _run_available_now(
        {name: stream_df.writeStream.foreachBatch(write_batch)}, output_dir
    )


def for_each_update(
    aggregate_df: DataFrame,
    output_dir: str,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    """Like ``for_each_batch``, but pass only the updated rows of a streaming aggregation.

    Each batch is materialised first, since evaluating it updates Spark's state store and must happen exactly once.
    """
    update_writer = aggregate_df.writeStream.outputMode("update")
    writer = update_writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(materialise(batch_df), batch_id)
    )
    _run_available_now({name: writer}, output_dir)
