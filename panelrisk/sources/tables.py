"""Parquet I/O, and readers for the jobs' named input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from panelrisk.schema import CUSTOMER, TARGET
from panelrisk.session import parallel_map, tasks_for
from panelrisk.sources import files

DATASETS = ("train", "test")
# Wider tables are feature tables, which are filtered only by key, so other column statistics would just slow writes.
_MAX_SEARCHABLE_COLUMNS = 500
_KEY_STATISTICS_OPTIONS = {
    "parquet.size.statistics.enabled": False,
    "parquet.column.statistics.enabled": False,
    f"parquet.column.statistics.enabled#{CUSTOMER}": True,
}
# Rows are written one at a time, and hundreds of column dictionaries do not fit in the CPU cache. Delta encoding
# compresses integers nearly as well as dictionary encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.writer.version": "v2",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single Parquet file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(
    spark: SparkSession, *paths: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Read one or more Parquet files or folders and union them by column name."""
    table = union_all(spark.read.parquet(path) for path in paths)
    return table if columns is None else table.select(*columns)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def read_statements(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> DataFrame:
    return read_table(spark, data_dir, f"{dataset}_statements")


def read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, keeping only customers with a target of 0 or 1."""
    return (
        read_table(spark, data_dir, "train_labels")
        .select(CUSTOMER, TARGET)
        .where(col(TARGET).isin(0, 1))
    )


def read_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer IDs that a submission must include."""
    return read_table(spark, data_dir, "submission_template").select(CUSTOMER)


def write_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Replace the Parquet table at ``path``, backing up the previous one; see :func:`files.back_up_existing_path`."""
    options = (
        _KEY_STATISTICS_OPTIONS if len(table.columns) > _MAX_SEARCHABLE_COLUMNS else {}
    )
    if (
        sum(isinstance(field.dataType, LongType) for field in table.schema)
        > _MAX_SEARCHABLE_COLUMNS
    ):
        options = options | _DELTA_ENCODING_OPTIONS
    files.back_up_existing_path(table.sparkSession, path)
    table.write.options(**options).partitionBy(*partition_by).parquet(path)


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` and return a DataFrame that reads it back."""
    write_parquet(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def check_schema(
    table: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Select the expected columns, failing fast if any is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in table.schema}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}, but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "absent"
        )
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise ValueError(
            f"{table_name} does not have the expected schema: {'; '.join(mismatches)}"
        )
    return table.selectExpr(*(f"`{name}`" for name in expected_schema.names))


def spread(df: DataFrame, values_per_row: int | None = None) -> DataFrame:
    """Repartition a scan that has too few input splits, ahead of expensive per-row processing.

    An input whose files or row groups already keep most cores busy is returned without a shuffle.
    ``values_per_row`` estimates the per-row cost of raw text input; it defaults to the number of columns.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= parallelism:
        return df
    partition_ids_df = df.select(spark_partition_id().alias("split"))
    row_count, partition_count = partition_ids_df.agg(
        count("*"), approx_count_distinct("split")
    ).first()
    target_partitions = tasks_for(
        spark, row_count * (values_per_row or len(df.columns))
    )
    return (
        df
        if 2 * partition_count > min(target_partitions, parallelism)
        else df.repartition(target_partitions)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(
    dfs_by_label: Mapping[object, DataFrame], tag_column: str = "dataset"
) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(tag_column), "*")
        for label, df in dfs_by_label.items()
    )


def union_per_dataset(
    spark: SparkSession, process_dataset: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``process_dataset`` for train and test in parallel, and union the results with a ``dataset`` column."""
    return tagged_union(
        dict(zip(DATASETS, parallel_map(spark, process_dataset, DATASETS)))
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as a list of trials. Arrow avoids starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
