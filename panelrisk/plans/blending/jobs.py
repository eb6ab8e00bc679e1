"""Jobs that audit and blend prediction files, derive consensus labels and list at-risk customers."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    max_by,
    min_by,
    struct,
    when,
)

from panelrisk.functions.numbers import (
    clip,
    exceeds_threshold,
    nan_to_null,
    fraction_of_count,
)
from panelrisk.operators import ensemble
from panelrisk.operators.ensemble import PAIR_WEIGHTS, ModelScores, align_to_customers
from panelrisk.operators.ordering import with_position
from panelrisk.operators.skew import join_lookup
from panelrisk.plans.catalog import job
from panelrisk.schema import CUSTOMER, MODEL, PREDICTION, SENTINEL, STATEMENTS, TARGET
from panelrisk.session import materialise, resolve_output_folder
from panelrisk.sources import files
from panelrisk.sources.csv import (
    FILE_KEY,
    write_csv,
    write_submission,
    write_submissions,
)
from panelrisk.sources.lines import parse_prediction_lines
from panelrisk.sources.tables import (
    read_statements,
    read_table,
    read_template,
    write_table,
)

log = logging.getLogger(__name__)


def _read_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def _load_scores_and_report_conflicts(
    spark: SparkSession, data_dir: str, folder: str
) -> ModelScores:
    ranges_df = materialise(
        ensemble.prediction_ranges(_read_model_predictions(spark, data_dir))
    )
    write_csv(ensemble.conflicts(ranges_df), f"{folder}/conflicts")
    return ModelScores.from_ranges(ranges_df)


@job
def prediction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit prediction files against the template for missing, unknown or duplicate IDs, conflicts and out-of-range values."""
    return ensemble.audit_predictions(
        _read_model_predictions(spark, data_dir), read_template(spark, data_dir)
    )


@job
def mean_ensemble_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average all prediction files into one submission; customers missing from any model get no prediction.

    Writes ``submission``, and ``conflicts`` for customers with differing predictions within one file.
    """
    folder = resolve_output_folder(spark, output_dir, "mean-ensemble")
    blended_df = _load_scores_and_report_conflicts(spark, data_dir, folder).blend(
        prediction=ensemble.mean_score()
    )
    submission_df = materialise(
        align_to_customers(read_template(spark, data_dir), blended_df)
    )
    write_submission(submission_df, f"{folder}/submission")
    return submission_df


@job
def rank_ensemble_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend prediction files on different scales by averaging each customer's percentile over all models.

    Writes ``submission`` and ``conflicts``.
    """
    folder = resolve_output_folder(spark, output_dir, "rank-ensemble")
    template_df = read_template(spark, data_dir)
    ranked_scores = (
        _load_scores_and_report_conflicts(spark, data_dir, folder)
        .among(template_df)
        .ranked()
    )
    submission_df = materialise(
        align_to_customers(
            template_df, ranked_scores.blend(prediction=ensemble.mean_percentile())
        )
    )
    write_submission(submission_df, f"{folder}/submission")
    return submission_df


@job
def clipped_pair_blends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Sequence[str] = ("half_1", "half_2"),
    weights: Sequence[float] = PAIR_WEIGHTS,
) -> DataFrame:
    """Clip two fold models' predictions to [0, 1] and compute their mean, rank and weighted blends.

    Writes the submissions ``mean_blend``, ``rank_blend`` and ``weighted_blend``. Each blend is computed independently.
    """
    folder = resolve_output_folder(spark, output_dir, "pair-blends")
    template_df = read_template(spark, data_dir)
    model_scores = ModelScores.from_predictions(
        _read_model_predictions(spark, data_dir).filter(col(MODEL).isin(*models))
    )
    blends = {
        "mean_blend": ensemble.mean_score(),
        "rank_blend": ensemble.mean_percentile(),
        "weighted_blend": ensemble.weighted_score(
            dict(zip(models, weights, strict=True))
        ),
    }
    blended_df = (
        ModelScores(model_scores.scores, len(models))
        .among(template_df)
        .clipped()
        .ranked()
        .blend(**blends)
    )
    return write_submissions(
        align_to_customers(template_df, blended_df), folder, list(blends)
    )


@job
def blend_exported_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Blend raw prediction exports by mean and by rank, handling extra row indices and malformed lines.

    Each file with a valid line counts as one model. Writes the submissions ``mean_blend`` and ``rank_blend``,
    invalid lines to ``quarantine``, and the names of files with no valid lines to ``unused_files``.
    """
    folder = resolve_output_folder(spark, output_dir, "file-blends")
    template_df = read_template(spark, data_dir)
    lines_df = read_table(spark, data_dir, "submission_lines")
    parsed = parse_prediction_lines(lines_df)
    write_table(parsed.quarantined, f"{folder}/quarantine")
    all_files_df, valid_files_df = (
        df.select("file_name").distinct() for df in (lines_df, parsed.valid)
    )
    if unused_count := write_table(
        all_files_df.subtract(valid_files_df), f"{folder}/unused_files"
    ).count():
        log.warning(
            "%d files have no valid line and are left out of the blends.", unused_count
        )
    ranked_scores = (
        ModelScores.from_predictions(parsed.valid.withColumnRenamed("file_name", MODEL))
        .among(template_df)
        .ranked()
    )
    blends = {
        "mean_blend": ensemble.mean_score(),
        "rank_blend": ensemble.mean_percentile(),
    }
    return write_submissions(
        align_to_customers(template_df, ranked_scores.blend(**blends)),
        folder,
        list(blends),
    )


@job
def consensus_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    agreement: float = 0.9,
) -> DataFrame:
    """Assign pseudo-labels to template customers by model vote where consensus exceeds ``agreement`` (default 90%).

    Writes ``votes`` and ``pseudo_labels`` as CSV, and the customer count per label to ``label_counts.json``.
    A target of -127 means that no label was assigned.
    """
    folder = resolve_output_folder(spark, output_dir, "consensus")
    model_scores = ModelScores.from_predictions(
        _read_model_predictions(spark, data_dir)
    )
    votes_df = model_scores.consensus(read_template(spark, data_dir), agreement)
    votes_df = materialise(
        votes_df.select(CUSTOMER, "default_count", "default_pct", TARGET)
    )
    export_df = votes_df.withColumnRenamed(CUSTOMER, FILE_KEY)
    write_csv(export_df.drop(TARGET), f"{folder}/votes")
    write_csv(export_df.select(FILE_KEY, TARGET), f"{folder}/pseudo_labels")
    count_exprs = (
        count_if(col(TARGET) == label).alias(str(label)) for label in (1, 0, SENTINEL)
    )
    label_counts = votes_df.agg(*count_exprs).first().asDict()
    files.write_json(spark, f"{folder}/label_counts.json", label_counts)
    log.info("Customers per pseudo-label: %s", label_counts)
    return votes_df


@job
def at_risk_watchlist(
    spark: SparkSession, data_dir: str, share: float = 0.04, payment: str = "p_2"
) -> DataFrame:
    """List the highest-risk template customers (default 4%) with model agreement and payment trend, for risk review.

    Risk is the mean of a customer's available scores, each clipped to [0, 1].
    """
    scores_df = (
        ModelScores.from_predictions(_read_model_predictions(spark, data_dir))
        .among(read_template(spark, data_dir))
        .scores
    )
    risk_df = scores_df.groupBy(CUSTOMER).agg(
        # Round so that the ranking does not depend on floating-point summation order.
        F.round(avg(clip(PREDICTION)), 12).alias("risk"),
        count("*").alias("model_count"),
        count_if(exceeds_threshold(PREDICTION)).alias("default_votes"),
    )
    ranked_df = with_position(risk_df, [desc("risk"), desc(CUSTOMER)])
    watchlist_df = materialise(
        ranked_df.filter(
            col("position") <= fraction_of_count("position_total", share, round_up=True)
        )
    )

    payment_value = nan_to_null(payment)
    sort_key = when(
        payment_value.isNotNull(), struct(STATEMENTS.time, STATEMENTS.tiebreak)
    )
    statements = read_statements(spark, data_dir, "test").select(
        *STATEMENTS.keys, payment
    )
    histories_df = join_lookup(
        statements, watchlist_df.select(CUSTOMER), [CUSTOMER], "left_semi"
    )
    trends_df = histories_df.groupBy(CUSTOMER).agg(
        F.max(STATEMENTS.time).alias("last_statement"),
        max_by(payment_value, sort_key).alias(f"{payment}_last"),
        (max_by(payment_value, sort_key) - min_by(payment_value, sort_key)).alias(
            f"{payment}_change"
        ),
    )
    return watchlist_df.select(CUSTOMER, "position", *risk_df.columns[1:]).join(
        trends_df, CUSTOMER, "left"
    )
