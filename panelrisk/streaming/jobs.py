"""Jobs that read a table as a stream and incrementally update an output table.

Each job processes all available input and returns the output table. Rerunning with the same ``output_dir``,
after an interruption or after more files have landed, neither loses nor duplicates input. Results do not
depend on arrival order or on ``batches``, the number of micro-batches used to process the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, lit

from panelrisk.functions.dates import month_start, year_month
from panelrisk.functions.numbers import exceeds_threshold
from panelrisk.operators.cleaning import denoise
from panelrisk.operators.ensemble import (
    ModelScores,
    prediction_ranges,
    merge_prediction_ranges,
)
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    VALUE_COL,
    column_name,
    melt,
    pack,
    to_cells,
)
from panelrisk.plans.catalog import job
from panelrisk.plans.modelling.scoring import stored_network
from panelrisk.schema import (
    CUSTOMER,
    LINE_SCHEMA,
    MEASUREMENTS,
    MODEL,
    PREDICTION_SCHEMA,
    STATEMENTS,
    TARGET,
)
from panelrisk.session import materialise, resolve_output_folder
from panelrisk.sources.keyed import BucketedTable
from panelrisk.sources.lines import parse_statement_lines
from panelrisk.sources.tables import read_template, table_path
from panelrisk.streaming.runner import (
    append_streams,
    for_each_batch,
    for_each_update,
    read_parquet_stream,
)
from panelrisk.streaming.running_statistics import upsert_batch, unpivot_statistics


def _statements(
    spark: SparkSession, data_dir: str, dataset: str, folder: str, batches: int
) -> DataFrame:
    return read_parquet_stream(
        spark,
        table_path(data_dir, f"{dataset}_statements"),
        STATEMENTS.schema(),
        folder,
        batches,
    )


def _tally_votes(scores: ModelScores, customers_df: DataFrame) -> DataFrame:
    """Return each customer's vote counts and consensus label, with the model count used to derive the label."""
    model_count = lit(scores.model_count).alias("model_count")
    return scores.consensus(customers_df).select(
        CUSTOMER, "scored_models", "default_count", TARGET, model_count
    )


@job
def stream_denoise_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Validate and denoise incoming statement CSV lines with exactly-once semantics.

    Appends to ``statements`` and ``quarantine``. Returns one row per valid line and value column.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-denoise")
    lines_df = read_parquet_stream(
        spark, table_path(data_dir, "statement_lines"), LINE_SCHEMA, folder, batches
    )
    parsed = parse_statement_lines(lines_df, known_codes_only=True)
    outputs = append_streams(
        {
            "statements": denoise(parsed.valid, STATEMENTS),
            "quarantine": parsed.quarantined,
        },
        folder,
    )
    melted_df = melt(
        outputs["statements"],
        STATEMENTS.value_columns,
        ["line_id", CUSTOMER, STATEMENTS.time],
    )
    return melted_df.select(
        "line_id",
        column_name(STATEMENTS.value_columns),
        CUSTOMER,
        STATEMENTS.time,
        col(VALUE_COL).alias("denoised_value"),
    )


@job
def stream_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update each customer's running statistics from incoming train statements, including late-arriving data.

    Upserts the changed customers into ``features`` after each batch. Returns one row per customer and measurement.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-features")
    spec = STATEMENTS.only(MEASUREMENTS)
    features_table = BucketedTable(spark, f"{folder}/features", [CUSTOMER])
    statements_df = _statements(spark, data_dir, "train", folder, batches)
    for_each_batch(
        statements_df,
        folder,
        "features",
        lambda df, batch_id: upsert_batch(features_table, df, spec, batch_id),
    )
    return unpivot_statistics(features_table.read(), spec)


@job
def stream_monthly_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Track the row count, null count, mean, min and max per measurement and month as test statements arrive.

    Upserts into ``profile``. There is no watermark, so late rows are never dropped; state grows only with each new month.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-profile")
    statements_df = pack(
        _statements(spark, data_dir, "test", folder, batches),
        MEASUREMENTS,
        [STATEMENTS.time],
    )
    stats_df = (
        to_cells(statements_df, [month_start(STATEMENTS.time).alias("month")])
        .groupBy("month", COLUMN_NO_COL)
        .agg(
            count("*").alias("statements"),
            count_if(isnull(VALUE_COL)).alias("missing_count"),
            avg(VALUE_COL).alias("mean_value"),
            F.min(VALUE_COL).alias("min_value"),
            F.max(VALUE_COL).alias("max_value"),
        )
    )
    profile_df = stats_df.select(
        year_month("month").alias("year_month"),
        column_name(MEASUREMENTS),
        *stats_df.columns[2:],
    )
    profile_table = BucketedTable(
        spark, f"{folder}/profile", ["year_month", "column_name"], buckets=1
    )
    for_each_update(
        profile_df,
        folder,
        "profile",
        lambda df, batch_id: profile_table.upsert(df, version=batch_id),
    )
    return profile_table.read()


@job
def stream_consensus_votes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Update votes and pseudo-labels as predictions arrive; a later conflicting prediction retracts a vote.

    Stores each model's prediction ranges in ``ranges``, the model names in ``models``, and the result in ``votes``.
    A batch recomputes only its own customers, unless it adds a new model, which changes every customer's vote share.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-votes")
    template_df = read_template(spark, data_dir)
    ranges_table = BucketedTable(spark, f"{folder}/ranges", [CUSTOMER, MODEL])
    models_table = BucketedTable(spark, f"{folder}/models", [MODEL], buckets=1)
    votes_table = BucketedTable(spark, f"{folder}/votes", [CUSTOMER])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialise(prediction_ranges(batch_df))
        merged_df = (
            updates_df
            if ranges_table.version < 0
            else merge_prediction_ranges(updates_df, ranges_table.read(near=updates_df))
        )
        ranges_table.upsert(merged_df, version=batch_id)
        models_table.upsert(updates_df.select(MODEL).distinct(), version=batch_id)
        model_count = models_table.read().count()
        previous_row = (
            votes_table.read(near=updates_df).select("model_count").first()
            if votes_table.version >= 0
            else None
        )
        if previous_row and previous_row["model_count"] == model_count:
            affected_df = template_df.join(updates_df, CUSTOMER, "left_semi")
            scores = ModelScores.from_ranges(
                ranges_table.read(near=updates_df), model_count
            )
            votes_table.upsert(
                _tally_votes(scores.among(affected_df), affected_df), version=batch_id
            )
        else:
            votes_table.replace(
                _tally_votes(
                    ModelScores.from_ranges(ranges_table.read(), model_count),
                    template_df,
                ),
                version=batch_id,
            )

    predictions_df = read_parquet_stream(
        spark,
        table_path(data_dir, "model_predictions"),
        PREDICTION_SCHEMA,
        folder,
        batches,
    )
    for_each_batch(predictions_df, folder, "votes", process_batch)
    return votes_table.read().drop("model_count")


@job
def stream_network_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Score each incoming test statement with the saved network, and flag scores above 0.5 as at risk.

    Appends to ``scores``.
    """
    folder = resolve_output_folder(spark, output_dir, "stream-scores")
    features_df = pack(
        _statements(spark, data_dir, "test", folder, batches),
        MEASUREMENTS,
        STATEMENTS.keys,
    )
    scores_df = features_df.select(
        *STATEMENTS.keys,
        stored_network(spark, data_dir).score(features_df).alias("score"),
    )
    return append_streams(
        {"scores": scores_df.withColumn("at_risk", exceeds_threshold("score"))}, folder
    )["scores"]
