"""CSV I/O: lossless export, typed or raw import, and prediction files."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    element_at,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from panelrisk.functions import sql
from panelrisk.functions.numbers import as_column
from panelrisk.functions.text import parse_number
from panelrisk.operators.ordering import with_position
from panelrisk.operators.skew import join_lookup
from panelrisk.schema import CUSTOMER, MODEL, PREDICTION
from panelrisk.session import parallel_map, materialise
from panelrisk.sources.files import back_up_existing_path
from panelrisk.sources.tables import create_small_dataframe, union_all

# Name of the customer key column in prediction file headers.
FILE_KEY = "customer_ID"
# Header names that other tools use for a leading row index column.
INDEX_HEADERS = ("", "Unnamed: 0")

# Number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33
# Cap the number of fields per part file, because compressed files and files with quoted line breaks are not splittable.
MAX_FIELDS_PER_PART = 10_000_000
# Use RFC 4180 quoting and disable trimming so that strings round-trip unchanged.
_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
# Values repeat across rows, but a wide row exceeds gzip's window size. This codec ships with Spark and, unlike
# Hadoop's zstd codec, needs no native library.
_ZSTD_CODEC = "io.airlift.compress.zstd.ZstdCodec"


def write_csv(
    table: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    single_file: bool = False,
    compress: bool = False,
) -> None:
    """Replace a folder of CSV part files, each with a header. Nulls and empty strings are written as empty fields.

    ``single_file`` coalesces to one partition; use it only for reports that are known to be small.
    ``compress`` writes the parts as ``.csv.zst`` files.
    """
    back_up_existing_path(table.sparkSession, path)
    writer = (table.coalesce(1) if single_file else table).write.partitionBy(
        *partition_by
    )
    if not single_file:
        writer = writer.option(
            "maxRecordsPerFile", max(MAX_FIELDS_PER_PART // len(table.columns), 1)
        )
    codec = _ZSTD_CODEC if compress else None
    writer.options(**_DIALECT).csv(
        path, compression=codec, header=True, emptyValue="", lineSep="\n"
    )


def write_unquoted_files(df: DataFrame, file_names_df: DataFrame, path: str) -> None:
    """Replace a folder of CSV part files partitioned by ``file_name``, writing fields verbatim without quoting.

    Each name in ``file_names_df`` that has no rows gets a header-only part file.
    """
    options = {
        **_DIALECT,
        "quote": "",
        "escape": "",
        "comment": "\0",
        "emptyValue": "",
        "lineSep": "\n",
    }
    back_up_existing_path(df.sparkSession, path)
    df.write.partitionBy("file_name").options(**options).csv(path, header=True)
    header = [
        name if name == "file_name" else lit(name).alias(name) for name in df.columns
    ]
    header_only_df = file_names_df.join(
        df.select("file_name").distinct(), "file_name", "left_anti"
    ).select(header)
    header_only_df.write.mode("append").partitionBy("file_name").options(**options).csv(
        path
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    header: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV files with one record per line; large files are split across tasks.

    With a schema, any value that does not match it fails the job. Without one, every column is a string unless
    ``infer_types`` enables schema inference, which costs an extra pass over the data.
    """
    return spark.read.options(**_DIALECT).csv(
        path, schema, header=header, inferSchema=infer_types, mode="FAILFAST"
    )


class CsvFileSet(NamedTuple):
    """CSV files grouped by header line. Files are identified by URI, as in ``_metadata.file_path``."""

    spark: SparkSession
    path: str | list[str]
    by_header: dict[str, list[str]]
    without_data: list[str]
    has_line_breaks: bool

    @classmethod
    def inspect(cls, spark: SparkSession, path: str | list[str]) -> CsvFileSet:
        """Scan the files as text. Collects one row per file to the driver, like Spark's own file listing."""
        text_df = spark.read.text(path, recursiveFileLookup=True)
        line_order = when(
            col("_metadata.file_block_start") == 0, monotonically_increasing_id()
        )
        quote_count = octet_length("value") - octet_length(
            replace("value", lit('"'), lit(""))
        )
        lines_df = text_df.select(
            "_metadata.file_path", "value", line_order.alias("place")
        )
        # Including collect_set makes Spark use hash aggregation; a string aggregate alone would force a sort.
        agg_exprs = (
            min_by("value", "place"),
            count_if(col("value") != ""),
            collect_set(quote_count % 2),
        )
        file_stats = sorted(lines_df.groupBy("file_path").agg(*agg_exprs).collect())
        by_header = defaultdict(list)
        for file, header, _, _ in file_stats:
            by_header[header].append(file)
        with_data = {
            _normalise_uri(file)
            for file, _, non_empty_count, _ in file_stats
            if non_empty_count > 1
        }
        without_data = sorted(
            set(map(_normalise_uri, text_df.inputFiles())) - with_data
        )
        return cls(
            spark,
            path,
            dict(by_header),
            without_data,
            any(1 in parities for *_, parities in file_stats),
        )

    def lines(self, header: str) -> DataFrame:
        """Return ``file_name`` and ``line_text`` for every non-header line in the files with this header."""
        text_df = self._only(
            self.spark.read.text(self.path, recursiveFileLookup=True), header
        )
        file_name = path_part("_metadata.file_path").alias("file_name")
        return text_df.filter(col("value") != header).select(
            file_name, col("value").alias("line_text")
        )

    def records(
        self, header: str, schema: StructType, mode: str = "FAILFAST"
    ) -> DataFrame:
        """Parse the files with this header, applying the types in ``schema`` to the matching columns."""
        fields = [
            (
                schema[name]
                if name in schema.names
                else StructField(f"_unused_{index}", StringType())
            )
            for index, name in enumerate(parse_header_names(header))
        ]
        reader = self.spark.read.options(
            **_DIALECT, header=True, mode=mode, recursiveFileLookup=True
        )
        return self._only(
            reader.csv(self.path, StructType(fields), multiLine=self.has_line_breaks),
            header,
        )

    def _only(self, df: DataFrame, header: str) -> DataFrame:
        """Filter to the files with this header. Spark prunes its file list by path, so other files are not opened."""
        path_filter = expr(
            f"_metadata.file_path IN ({', '.join(map(sql.string, self.by_header[header]))})"
        )
        return df if len(self.by_header) == 1 else df.filter(path_filter)


def _normalise_uri(uri: str) -> str:
    return re.sub("^([a-z]+):///", r"\1:/", uri)


def parse_header_names(header: str) -> list[str]:
    return [name.lower() for name in next(csv.reader([header]))]


def path_part(uri: str, index: int = -1) -> Column:
    """Extract and decode a URI path segment: the file name by default, or the parent folder name at index -2."""
    encoded_segment = element_at(split(uri, "/"), index)
    return url_decode(replace(encoded_segment, lit("+"), lit("%2B")))


def read_by_header(
    spark: SparkSession, path: str, schema: StructType, order_column: str | None = None
) -> DataFrame:
    """Read the columns in ``schema``, matching each file's header by name, case-insensitively. Drop other columns.

    If any file lacks ``order_column``, it is generated as a unique ID that increases across the files in name order.
    """
    file_set = CsvFileSet.inspect(spark, path)
    if not file_set.by_header:
        raise ValueError(f"There is no CSV header at {path}")
    has_order_column = all(
        order_column in parse_header_names(header) for header in file_set.by_header
    )
    required_columns = [
        name for name in schema.names if has_order_column or name != order_column
    ]
    file_split = struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "_split"
    )
    row_index = (monotonically_increasing_id() % (1 << _ROW_BITS)).alias("_row")

    def read_header_group(header: str) -> DataFrame:
        if missing_columns := [
            name for name in required_columns if name not in parse_header_names(header)
        ]:
            raise ValueError(
                f"{file_set.by_header[header][0]} lacks the columns {missing_columns}"
            )
        return file_set.records(header, schema).select(
            *map(sql.quote, required_columns), file_split, row_index
        )

    df = union_all(map(read_header_group, file_set.by_header))
    if required_columns != schema.names:
        df = _with_file_order(df, order_column)
    return df.selectExpr(*map(sql.quote, schema.names))


def _with_file_order(df: DataFrame, order_column: str) -> DataFrame:
    """Add a row ID in file order. Only the file splits are sorted, since rows within a split are already ordered."""
    splits_df = with_position(df.select("_split").distinct(), ["_split"])
    offsets_df = materialise(
        splits_df.select(
            "_split", shiftleft(col("position") - 1, _ROW_BITS).alias("_start")
        )
    )
    return join_lookup(df, offsets_df, ["_split"]).withColumn(
        order_column, col("_start") + col("_row")
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, including multiline strings. Each part file is read by a single task."""
    return spark.read.options(**_DIALECT).csv(
        path, schema, header=True, multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def write_submission(
    scores_df: DataFrame, path: str, prediction: Column | str = PREDICTION
) -> None:
    """Write predictions with the header ``customer_ID,prediction`` and no index column."""
    write_csv(
        scores_df.select(
            col(CUSTOMER).alias(FILE_KEY), as_column(prediction).alias(PREDICTION)
        ),
        path,
    )


def write_submissions(df: DataFrame, folder: str, columns: Sequence[str]) -> DataFrame:
    """Write each column as a submission named after it. Materialise the DataFrame once and return it."""
    df = materialise(df)
    parallel_map(
        df.sparkSession,
        lambda name: write_submission(df, f"{folder}/{name}", name),
        columns,
    )
    return df


def read_prediction_files(
    spark: SparkSession, path: str | list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``(file_path, customer_id, prediction)`` rows from files of any layout, and a reason per skipped file.

    Predictions that are not finite numbers become null.
    """
    file_set = CsvFileSet.inspect(spark, path)
    raw_schema = StructType().add(CUSTOMER, "string").add(PREDICTION, "string")
    dfs = [
        create_small_dataframe(
            spark, [], f"file_path STRING, {CUSTOMER} STRING, {PREDICTION} DOUBLE"
        )
    ]
    skipped_files = dict.fromkeys(file_set.without_data, "no_data_rows")
    for header, uris in file_set.by_header.items():
        if all(
            parse_header_names(header).count(column) == 1 for column in raw_schema.names
        ):
            raw_df = file_set.records(header, raw_schema, "PERMISSIVE")
            dfs.append(
                raw_df.select(
                    "_metadata.file_path",
                    CUSTOMER,
                    parse_number(PREDICTION).alias(PREDICTION),
                )
            )
        else:
            skipped_files |= dict.fromkeys(uris, "missing_columns")
    return union_all(dfs), skipped_files


def read_predictions(
    spark: SparkSession, path: str | list[str], model_from: str = "file"
) -> DataFrame:
    """Read submission files as ``(customer_id, model, prediction)``, failing if a file lacks a required column.

    ``model_from`` takes the model name from the ``'file'``, or from the ``'folder'`` for output written as part files.
    """
    if model_from not in ("file", "folder"):
        raise ValueError(f"model_from must be 'file' or 'folder', not {model_from!r}")
    df, skipped_files = read_prediction_files(spark, path)
    if invalid_files := [
        file for file, reason in skipped_files.items() if reason == "missing_columns"
    ]:
        raise ValueError(
            f"{invalid_files[0]} does not have the columns {FILE_KEY} and {PREDICTION}"
        )
    model_name = path_part("file_path", -1 if model_from == "file" else -2)
    return df.select(
        CUSTOMER, regexp_replace(model_name, r"\.csv$", "").alias(MODEL), PREDICTION
    )
