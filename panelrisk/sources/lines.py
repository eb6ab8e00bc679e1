"""Parse and validate raw CSV lines stored as ``(line_id, file_name, line_no, line_text)``.

Input files are unquoted and contain some malformed lines. Parsing raw lines instead of using the
CSV reader lets each invalid line be quarantined unchanged, with its line number and rejection reason.
Statement lines can also be parsed from a stream or directly from their files.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    size,
    split,
    substring_index,
    when,
)

from panelrisk.functions import sql
from panelrisk.functions.text import (
    INTEGER_PATTERN,
    MISSING_NUMBER_TOKENS,
    NUMBER_PATTERN,
    full_match,
    parse_date,
    parse_number,
)
from panelrisk.operators.skew import join_lookup
from panelrisk.schema import CUSTOMER, PREDICTION, STATEMENTS, PanelSpec
from panelrisk.sources.csv import INDEX_HEADERS, CsvFileSet
from panelrisk.sources.tables import create_small_dataframe, union_all

HEADER_LINE = 1
_LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
_ANY_FIELD = "[^,]*+"
# Only a long exponent or a very long run of digits can overflow a double.
_MAY_OVERFLOW = r"[eE]\+?[0-9]{3,}+(?:,|\z)|[0-9]{200}"


class ParseResult(NamedTuple):
    """Valid and quarantined rows. Every non-header line appears in exactly one of the two DataFrames."""

    valid: DataFrame
    quarantined: DataFrame


def _split_fields() -> Column:
    return split("line_text", ",", -1)


def _field_count() -> Column:
    return (
        octet_length("line_text")
        - octet_length(replace("line_text", lit(","), lit("")))
        + 1
    )


def _has_bad_number(spec: PanelSpec) -> Column:
    """Flag lines with a malformed or overflowing number. One regex match per line is far cheaper than one per field."""
    number_regex = f"(?:NaN|{NUMBER_PATTERN})?+"
    patterns = [
        _ANY_FIELD,
        _ANY_FIELD,
        *(
            _ANY_FIELD if name in spec.codes else number_regex
            for name in spec.value_columns
        ),
    ]
    text_indices = [
        0,
        1,
        *(
            index
            for index, name in enumerate(spec.value_columns, 2)
            if name in spec.codes
        ),
    ]
    overflowing_fields = F.filter(
        _split_fields(),
        lambda field, index: ~index.isin(text_indices)
        & (F.abs(field.try_cast("double")) == float("inf")),
    )
    has_overflow = col("line_text").rlike(_MAY_OVERFLOW) & (
        size(overflowing_fields) > 0
    )
    return ~full_match("line_text", ",".join(patterns)) | has_overflow


def _has_unknown_code(spec: PanelSpec) -> Column:
    code_patterns = {
        name: "|".join(re.escape(code or "") for code in codes)
        for name, codes in spec.codes.items()
    }
    patterns = (
        f"(?:{code_patterns[name]})" if name in code_patterns else _ANY_FIELD
        for name in spec.value_columns
    )
    return ~full_match("line_text", ",".join([_ANY_FIELD, _ANY_FIELD, *patterns]))


def _statement_rejection_reason(spec: PanelSpec) -> Column:
    date_field = substring_index(substring_index("line_text", ",", 2), ",", -1)
    return (
        when(_field_count() != 2 + len(spec.value_columns), "wrong_field_count")
        .when(col("line_text").startswith(","), "empty_key")
        .when(parse_date(date_field).isNull(), "bad_date")
        .when(_has_bad_number(spec), "bad_number")
    )


def _cast_statement_fields(
    valid_df: DataFrame, spec: PanelSpec, passthrough_column: str
) -> DataFrame:
    def build_cast_expr(index: int, name: str) -> str:
        field = f"fields[{index}]"
        value = (
            field if name in spec.codes else sql.present(f"try_cast({field} AS DOUBLE)")
        )
        return f"IF({field} = '', NULL, {value}) AS {sql.quote(name)}"

    return valid_df.select(
        passthrough_column, _split_fields().alias("fields")
    ).selectExpr(
        passthrough_column,
        f"fields[0] AS {sql.quote(spec.entity)}",
        f"try_cast(fields[1] AS DATE) AS {sql.quote(spec.time)}",
        *(
            build_cast_expr(index, name)
            for index, name in enumerate(spec.value_columns, 2)
        ),
    )


def parse_statement_lines(
    lines_df: DataFrame, spec: PanelSpec = STATEMENTS, known_codes_only: bool = False
) -> ParseResult:
    """Parse lines that contain a key, a date and the panel's value columns, and quarantine the rest.

    Valid rows have ``line_id`` and the typed fields; empty fields and numeric 'NaN' become null. With
    ``known_codes_only``, a categorical value that is not in ``spec.codes`` also makes a line invalid.
    """
    reason = _statement_rejection_reason(spec)
    if known_codes_only:
        reason = reason.when(_has_unknown_code(spec), "unknown_code")
    checked_df = lines_df.filter(col("line_no") != HEADER_LINE).select(
        *_LINE_COLUMNS, reason.alias("reason")
    )
    is_valid = col("reason").isNull()
    return ParseResult(
        _cast_statement_fields(checked_df.filter(is_valid), spec, "line_id"),
        checked_df.filter(~is_valid),
    )


def read_statement_files(
    spark: SparkSession, path: str, spec: PanelSpec = STATEMENTS
) -> ParseResult:
    """Parse statement files as text, matching columns by each file's header regardless of order or case.

    Valid rows have ``file_name`` and the typed fields. The quarantine has ``file_name``, ``line_text`` and ``reason``
    for every invalid line, and for any header that does not list exactly the panel's columns.
    """
    file_set = CsvFileSet.inspect(spark, path)
    columns = [spec.entity, spec.time, *spec.value_columns]
    dfs = [
        create_small_dataframe(
            spark, [], "file_name STRING, line_text STRING, delivered STRING"
        )
    ]
    bad_headers = []
    for header, uris in file_set.by_header.items():
        header_names = header.lower().split(",")
        if sorted(header_names) != sorted(columns):
            bad_headers += [
                (unquote(uri.rpartition("/")[2]), header, "bad_header") for uri in uris
            ]
            continue
        lines_df = file_set.lines(header).withColumn("delivered", col("line_text"))
        if header_names != columns:
            reordered_line = expr(
                f"concat_ws(',', {', '.join(f'fields[{header_names.index(name)}]' for name in columns)})"
            )
            is_complete = size("fields") == len(columns)
            lines_df = lines_df.withColumn("fields", _split_fields())
            lines_df = lines_df.withColumn(
                "line_text",
                when(is_complete, reordered_line).otherwise(col("delivered")),
            )
        dfs.append(lines_df.drop("fields"))
    checked_df = union_all(dfs).withColumn("reason", _statement_rejection_reason(spec))
    bad_lines_df = checked_df.filter(col("reason").isNotNull()).select(
        "file_name", "delivered", "reason"
    )
    bad_headers_df = create_small_dataframe(
        spark, bad_headers, "file_name STRING, line_text STRING, reason STRING"
    )
    valid_df = _cast_statement_fields(
        checked_df.filter(col("reason").isNull()), spec, "file_name"
    )
    return ParseResult(valid_df, bad_headers_df.union(bad_lines_df))


def parse_prediction_lines(lines_df: DataFrame) -> ParseResult:
    """Parse prediction file lines into ``(file_name, line_no, customer_id, prediction)``.

    If a file's header starts with an unnamed column, that column is treated as a row index and dropped.
    """
    has_index = substring_index("line_text", ",", 1).isin(*INDEX_HEADERS) & col(
        "line_text"
    ).contains(",")
    indexed_files_df = (
        lines_df.filter((col("line_no") == HEADER_LINE) & has_index)
        .select("file_name")
        .distinct()
    )
    offsets_df = indexed_files_df.withColumn("skipped", lit(1))
    data_lines_df = join_lookup(
        lines_df.filter(col("line_no") != HEADER_LINE),
        offsets_df,
        ["file_name"],
        "left",
    )
    field_offset = coalesce("skipped", lit(0))
    key = get(_split_fields(), field_offset)
    raw_prediction = get(_split_fields(), field_offset + 1)
    reason = (
        when(_field_count() - field_offset != 2, "wrong_field_count")
        .when(key == "", "empty_key")
        .when(
            ~raw_prediction.isin(*MISSING_NUMBER_TOKENS)
            & parse_number(raw_prediction).isNull(),
            "bad_number",
        )
    )
    valid_df = data_lines_df.filter(reason.isNull()).select(
        "file_name",
        "line_no",
        key.alias(CUSTOMER),
        parse_number(raw_prediction).alias(PREDICTION),
    )
    return ParseResult(
        valid_df,
        data_lines_df.filter(reason.isNotNull()).select(
            *_LINE_COLUMNS, reason.alias("reason")
        ),
    )


def infer_field_types(lines_df: DataFrame, field_count: int) -> DataFrame:
    """Count each field's values by type and infer a type that fits them all, using lines with ``field_count`` fields."""
    fields_df = lines_df.filter(
        (col("line_no") != HEADER_LINE) & (_field_count() == field_count)
    ).select(posexplode_outer(_split_fields()).alias("place", "text"))
    value_type = (
        when(col("text") == "", "empty")
        .when(full_match("text", INTEGER_PATTERN), "integer")
        .when(full_match("text", f"NaN|{NUMBER_PATTERN}"), "decimal")
        .when(parse_date("text").isNotNull(), "date")
        .otherwise("other")
    )
    all_positions_df = lines_df.sparkSession.range(field_count, numPartitions=1).select(
        col("id").cast("int").alias("place"), lit(None).cast("string").alias("kind")
    )
    type_names = ("empty", "integer", "decimal", "date", "other")
    counts_df = (
        fields_df.select("place", value_type.alias("kind"))
        .union(all_positions_df)
        .groupBy((col("place") + 1).alias("field_no"))
        .agg(
            *(
                count_if(col("kind") == name).alias(f"{name}_count")
                for name in type_names
            )
        )
    )
    integer_count, decimal_count, date_count, other_count = (
        col(f"{name}_count") for name in type_names[1:]
    )
    non_empty_count = integer_count + decimal_count + date_count + other_count
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(integer_count == non_empty_count, "bigint")
        .when(integer_count + decimal_count == non_empty_count, "double")
        .when(date_count == non_empty_count, "date")
        .otherwise("string")
    )
    return counts_df.withColumn("inferred_type", inferred_type)
