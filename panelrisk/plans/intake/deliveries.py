"""Jobs that read or write files outside the data directory: prediction folders, CSV deliveries and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.types import StructType

from panelrisk.functions import sql
from panelrisk.operators import cleaning
from panelrisk.operators.metrics import risk_metric
from panelrisk.operators.profile import column_checksums
from panelrisk.operators.reshape import unpack
from panelrisk.operators.summaries import latest_measurements
from panelrisk.plans.catalog import job
from panelrisk.plans.features.tables import extended_features
from panelrisk.plans.modelling.scoring import stored_network
from panelrisk.schema import (
    CUSTOMER,
    MEASUREMENTS,
    MODEL,
    PREDICTION,
    STATEMENTS,
    TARGET,
)
from panelrisk.session import parallel_map, materialise, resolve_output_folder
from panelrisk.sources import csv, files
from panelrisk.sources.lines import read_statement_files
from panelrisk.sources.tables import (
    DATASETS,
    read_parquet,
    read_statements,
    spread,
    tagged_union,
    write_parquet,
    write_table,
)

_RAW_LABEL_SCHEMA = StructType().add(CUSTOMER, "string").add(TARGET, "string")


@job
def import_prediction_folder(
    spark: SparkSession, data_dir: str, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load a folder of prediction CSV files into one table, resolving each file's columns by name.

    Writes ``predictions``, treating each file as one model, and ``unused_files.json``, which records why a file
    produced no rows. Predictions are not clipped, merged or dropped. Returns the written rows with their ``file_name``.
    """
    folder = resolve_output_folder(spark, output_dir, "import-predictions")
    raw_df, unused_files = csv.read_prediction_files(spark, source)
    files.write_json(spark, f"{folder}/unused_files.json", unused_files)
    predictions_df = raw_df.select(
        csv.path_part("file_path").alias(MODEL), CUSTOMER, PREDICTION
    )
    return write_table(predictions_df, f"{folder}/predictions").withColumnRenamed(
        MODEL, "file_name"
    )


def _validate_labels(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Return one binary target per customer, and write invalid or conflicting labels to ``label_problems``."""
    label = cleaning.parse_label(TARGET)
    labels_df = csv.read_by_header(spark, path, _RAW_LABEL_SCHEMA).select(
        CUSTOMER,
        col(TARGET).alias("raw_target"),
        when(label.isin(0, 1), label.try_cast("int")).alias(TARGET),
    )
    is_valid = col(CUSTOMER).isNotNull() & col(TARGET).isNotNull()
    bounds_df = (
        labels_df.filter(is_valid)
        .groupBy(CUSTOMER)
        .agg(F.min(TARGET).alias(TARGET), F.max(TARGET).alias("highest"))
    )
    bounds_df = materialise(bounds_df)
    is_consistent = col(TARGET) == col("highest")
    rejected_dfs = {
        "unusable": labels_df.filter(~is_valid).drop(TARGET),
        "conflicting": bounds_df.filter(~is_consistent).select(CUSTOMER),
    }
    write_parquet(tagged_union(rejected_dfs, "reason"), f"{folder}/label_problems")
    return bounds_df.filter(is_consistent).drop("highest")


@job
def backtest_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    statements: str,
    labels: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Score statement CSV files with the saved network and evaluate the scores against a CSV file of labels.

    Writes ``scores``, ``quarantine`` for malformed files and lines, and ``label_problems``. Statements with the same
    customer and date are deduplicated by taking the maximum of each measurement. Returns the scored customers, along
    with the risk score computed over the labelled ones.
    """
    folder = resolve_output_folder(spark, output_dir, "backtest")
    valid_df, quarantined_df = read_statement_files(spark, statements)
    write_parquet(quarantined_df, f"{folder}/quarantine")
    max_exprs = (
        expr(f"max({name}) AS {name}") for name in map(sql.quote, MEASUREMENTS)
    )
    daily_df = materialise(
        valid_df.groupBy(CUSTOMER, STATEMENTS.time).agg(
            count("*").alias("statements"), *max_exprs
        )
    )
    latest_df = latest_measurements(
        daily_df.withColumn(STATEMENTS.tiebreak, lit(0)), STATEMENTS
    )
    scores_df = write_table(
        daily_df.groupBy(CUSTOMER)
        .agg(
            F.sum("statements").alias("statements"),
            F.max(STATEMENTS.time).alias("last_statement"),
        )
        .join(
            latest_df.select(
                CUSTOMER,
                stored_network(spark, data_dir).score(latest_df).alias("score"),
            ),
            CUSTOMER,
        )
        .join(_validate_labels(spark, labels, folder), CUSTOMER, "left"),
        f"{folder}/scores",
    )
    # Round the scores so the ranking does not depend on floating-point summation order.
    labelled_df = scores_df.filter(col(TARGET).isNotNull()).select(
        CUSTOMER, TARGET, F.round("score", 12).alias(PREDICTION)
    )
    return scores_df.withColumn(
        "risk_score", lit(risk_metric(labelled_df).first()["risk_score"]).cast("double")
    )


def _write_model_inputs(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, list[str]]:
    def write_input(name: str) -> str:
        if name in DATASETS:
            df = cleaning.denoise(
                spread(read_statements(spark, data_dir, name)), STATEMENTS
            )
        else:
            df = unpack(extended_features(spark, data_dir))
        write_parquet(df, f"{folder}/{name}")
        return f"{folder}/{name}"

    *statement_paths, features_path = parallel_map(
        spark, write_input, [*DATASETS, "extended_train"]
    )
    return {"statements": statement_paths, "features": [features_path]}


@job
def export_parquet_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folders: Sequence[str] = (),
    compress_above: int = 50_000_000,
) -> DataFrame:
    """Union Parquet folders of any flat schema by column name and export the result as CSV.

    Writes ``table``. If ``folders`` is empty, the denoised statements and the extended training set are first written
    under ``stored``, then exported as ``statements`` and ``features``. Returns column checksums of the data read back.
    CSV is several times larger than Parquet, so part files are compressed as ``.csv.zst`` when the exports contain
    more than ``compress_above`` values in total.
    """
    folder = resolve_output_folder(spark, output_dir, "export-folders")
    exports = (
        {"table": folders}
        if folders
        else _write_model_inputs(spark, data_dir, f"{folder}/stored")
    )
    export_dfs = {name: read_parquet(spark, *paths) for name, paths in exports.items()}
    value_count = sum(
        parallel_map(
            spark, lambda df: df.count() * len(df.columns), export_dfs.values()
        )
    )

    def export_table(name: str) -> DataFrame:
        df = export_dfs[name]
        csv.write_csv(
            cleaning.nan_to_null(df),
            f"{folder}/{name}",
            compress=value_count > compress_above,
        )
        return column_checksums(
            csv.read_exported_csv(spark, f"{folder}/{name}", df.schema)
        )

    return tagged_union(
        dict(zip(exports, parallel_map(spark, export_table, exports))), "export_name"
    )
