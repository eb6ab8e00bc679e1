"""Jobs that ingest, repair, denoise, filter and export source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode_outer, when
from pyspark.sql.types import StructType

from panelrisk.functions import dates
from panelrisk.operators import cleaning
from panelrisk.operators.profile import surrogate_keys
from panelrisk.operators.reshape import unpivot_by_column
from panelrisk.operators.skew import join_lookup
from panelrisk.plans.catalog import job
from panelrisk.schema import CUSTOMER, PREDICTION, STATEMENTS, TARGET
from panelrisk.session import parallel_map, resolve_output_folder
from panelrisk.sources.csv import (
    FILE_KEY,
    read_by_header,
    read_exported_csv,
    read_predictions,
    write_csv,
    write_unquoted_files,
)
from panelrisk.sources.lines import (
    infer_field_types,
    parse_prediction_lines,
    parse_statement_lines,
)
from panelrisk.sources.tables import (
    DATASETS,
    check_schema,
    union_per_dataset,
    read_statements,
    read_table,
    read_template,
    spread,
    table_path,
    union_all,
    write_table,
)

# Sparse-statement filter rules: the columns each rule checks and how many of them must be non-missing.
DROP_RULES = {
    "any": (("p_2", "p_3", "p_4"), {"how": "any"}),
    "all": (("d_64", "d_66"), {"how": "all"}),
    "threshold": (STATEMENTS.value_columns, {"threshold": 153}),
}
_CSV_TABLES = {
    "train_statements": STATEMENTS.schema(),
    "test_statements": STATEMENTS.schema(),
    "train_labels": StructType().add(CUSTOMER, "string").add(TARGET, "integer"),
    "submission_template": StructType()
    .add(CUSTOMER, "string")
    .add(PREDICTION, "double"),
}


def _read_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsing one field costs about as much as processing ten stored values.
    return spread(
        read_table(spark, data_dir, "statement_lines"),
        values_per_row=10 * len(STATEMENTS.value_columns),
    )


@job
def import_csv_table(
    spark: SparkSession, data_dir: str, table: str, source: str
) -> DataFrame:
    """Import well-formed CSV files as a table in the data directory for downstream jobs.

    ``table`` is train_statements, test_statements, train_labels, submission_template or model_predictions.
    For model_predictions, each file is one model. Statements are assigned a ``row_id`` in file order. A malformed
    value fails the job, and an existing table is never overwritten.
    """
    if table == "model_predictions":
        df = read_predictions(spark, source)
    elif table in _CSV_TABLES:
        df = read_by_header(spark, source, _CSV_TABLES[table], STATEMENTS.tiebreak)
    else:
        raise ValueError(
            f"Unknown table {table!r}; choose from {[*_CSV_TABLES, 'model_predictions']}"
        )
    df.write.parquet(table_path(data_dir, table))
    return read_table(spark, data_dir, table)


@job
def ingest_statement_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw statement CSV lines into a typed Parquet table and quarantine malformed lines.

    Writes ``statements`` and ``quarantine``; a rerun overwrites both. Returns the written values, one row per
    line and value column.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest")
    parsed = parse_statement_lines(_read_statement_lines(spark, data_dir))
    outputs = {
        f"{folder}/statements": parsed.valid,
        f"{folder}/quarantine": parsed.quarantined,
    }
    statements_df, _ = parallel_map(
        spark, lambda path: write_table(outputs[path], path), outputs
    )
    fields = {"number_value": ("{}", "double"), "text_value": ("{}", "string")}
    unpivoted_df = unpivot_by_column(
        statements_df,
        ["line_id", CUSTOMER, STATEMENTS.time],
        STATEMENTS.value_columns,
        fields,
    )
    return unpivoted_df.select(
        "line_id", "column_name", CUSTOMER, STATEMENTS.time, *fields
    )


@job
def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each field in the raw statement lines, with value counts per type."""
    return infer_field_types(
        _read_statement_lines(spark, data_dir), 2 + len(STATEMENTS.value_columns)
    )


@job
def denoise_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denoise the raw statements by encoding string categories and flooring numeric values to hundredths.

    Writes ``train`` and ``test``, plus ``<dataset>_unknown_codes`` for rows whose category was encoded as null.
    Returns each written row's keys, categories and measurement checksums.
    """
    folder = resolve_output_folder(spark, output_dir, "denoise")
    raw_dfs = {
        dataset: check_schema(
            read_statements(spark, data_dir, dataset),
            STATEMENTS.schema(),
            f"{dataset}_statements",
        )
        for dataset in DATASETS
    }

    def denoise_dataset(dataset: str) -> DataFrame:
        denoised_df = write_table(
            cleaning.denoise(spread(raw_dfs[dataset]), STATEMENTS),
            f"{folder}/{dataset}",
        )
        write_table(
            cleaning.find_unknown_codes(raw_dfs[dataset], STATEMENTS),
            f"{folder}/{dataset}_unknown_codes",
        )
        checksums_df = cleaning.measurement_checksums(
            denoised_df, STATEMENTS, [*STATEMENTS.keys, *STATEMENTS.categories]
        )
        return checksums_df.withColumns(
            {
                name: col(name).cast("int" if name in STATEMENTS.codes else "double")
                for name in STATEMENTS.categories
            }
        )

    return union_per_dataset(spark, denoise_dataset)


@job
def export_table_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the train statements as full-precision CSV for tools that only read text.

    Writes ``train_statements``. Returns the keys, categories and measurement checksums of each row read back.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'export')}/train_statements"
    statements_df = read_statements(spark, data_dir)
    write_csv(cleaning.nan_to_null(spread(statements_df)), path)
    exported_df = read_exported_csv(spark, path, statements_df.schema)
    return cleaning.measurement_checksums(
        exported_df, STATEMENTS, [*STATEMENTS.keys, *STATEMENTS.categories]
    )


@job
def strip_index_column(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove the extra row index column from exported prediction files.

    Writes each file as two-column CSV under ``repaired/file_name=<name>``, and malformed lines to ``quarantine``.
    A file with no valid lines is written with only a header. The source is not modified. Returns the valid lines.
    """
    folder = resolve_output_folder(spark, output_dir, "repair")
    lines_df = read_table(spark, data_dir, "submission_lines")
    parsed = parse_prediction_lines(lines_df)
    # A range-partitioned sort preserves line order across part files and lets a large file be split across tasks.
    sorted_df = parsed.valid.orderBy("file_name", "line_no")
    repaired_df = sorted_df.select(
        "file_name", col(CUSTOMER).alias(FILE_KEY), PREDICTION
    )
    write_unquoted_files(
        repaired_df, lines_df.select("file_name").distinct(), f"{folder}/repaired"
    )
    write_table(parsed.quarantined, f"{folder}/quarantine")
    return parsed.valid


@job
def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw string labels into numeric targets; unparseable and non-finite values become null."""
    labels_df = read_table(spark, data_dir, "raw_labels")
    return labels_df.select(
        CUSTOMER,
        col(TARGET).alias("raw_target"),
        cleaning.parse_label(TARGET).alias(TARGET),
    )


@job
def drop_sparse_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three missing-value rules in a single scan and list the train statements that pass each one."""
    statements_df = read_statements(spark, data_dir)
    rule_exprs = (
        when(cleaning.is_complete(statements_df, columns, **options), rule)
        for rule, (columns, options) in DROP_RULES.items()
    )
    evaluated_df = statements_df.select(
        array(*rule_exprs).alias("rules"),
        STATEMENTS.tiebreak,
        CUSTOMER,
        cleaning.present_count(statements_df, STATEMENTS.value_columns).alias(
            "present_count"
        ),
    )
    exploded_df = evaluated_df.select(
        explode_outer("rules").alias("drop_rule"), *evaluated_df.columns[1:]
    )
    return exploded_df.filter("drop_rule IS NOT NULL")


@job
def template_customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract payment and spend columns from the template customers' test statements, filling missing values with 0."""
    statements_df = read_statements(spark, data_dir, "test").select(
        *STATEMENTS.keys, *STATEMENTS.zero_filled
    )
    matched_df = join_lookup(
        statements_df, read_template(spark, data_dir), [CUSTOMER], "left_semi"
    )
    return cleaning.fill_constant(
        matched_df.select(*statements_df.columns), 0, STATEMENTS.zero_filled
    )


@job
def statement_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive year, month, day, weekday and year-month from every train statement's date."""
    date_col = STATEMENTS.time
    return read_statements(spark, data_dir).select(
        STATEMENTS.tiebreak,
        CUSTOMER,
        *dates.date_parts(date_col, "statement_"),
        dates.year_month(date_col).alias("year_month"),
    )


@job
def customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a hash key and a compact 64-bit key for every train and test customer, and flag 64-bit collisions."""
    customers_df = union_all(
        read_statements(spark, data_dir, dataset).select(CUSTOMER)
        for dataset in DATASETS
    )
    return surrogate_keys(customers_df, CUSTOMER)
