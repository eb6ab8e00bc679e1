"""Ensemble blending and voting over predictions in long format: ``(customer_id, model, prediction)``.

This format needs one aggregation for any number of models, and aligns predictions by key rather than row number.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    create_map,
    greatest,
    least,
    lit,
    try_element_at,
    when,
)

from panelrisk.functions.numbers import clip, exceeds_threshold, nan_to_null
from panelrisk.operators.ordering import with_average_rank
from panelrisk.operators.skew import join_narrow
from panelrisk.schema import CUSTOMER, MODEL, PREDICTION, SENTINEL, TARGET
from panelrisk.session import materialise
from panelrisk.sources.tables import union_all

# Blend weights for the two fold models.
PAIR_WEIGHTS = (0.67, 0.33)


def prediction_ranges(predictions_df: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` non-missing prediction per customer and model. Supports streaming input."""
    prediction = nan_to_null(PREDICTION)
    return predictions_df.groupBy(CUSTOMER, MODEL).agg(
        F.min(prediction).alias("lowest"), F.max(prediction).alias("highest")
    )


def merge_prediction_ranges(ranges_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Extend each range to cover the previous range for the same customer and model, if any."""
    joined_df = ranges_df.join(
        previous_df.withColumnsRenamed({"lowest": "_low", "highest": "_high"}),
        [CUSTOMER, MODEL],
        "left",
    )
    bounds = least("lowest", "_low").alias("lowest"), greatest(
        "highest", "_high"
    ).alias("highest")
    return joined_df.select(CUSTOMER, MODEL, *bounds)


@dataclass(frozen=True)
class ModelScores:
    """Scores, unique per customer and model, and the total number of models in the ensemble."""

    scores: DataFrame
    model_count: int

    @classmethod
    def from_ranges(
        cls, ranges_df: DataFrame, model_count: int | None = None
    ) -> ModelScores:
        """Keep customer-model pairs with exactly one distinct prediction. Models without scores are still counted."""
        valid_df = ranges_df.filter(
            col(CUSTOMER).isNotNull() & (col("lowest") == col("highest"))
        )
        scores_df = valid_df.select(CUSTOMER, MODEL, col("lowest").alias(PREDICTION))
        return cls(
            scores_df,
            (
                ranges_df.select(MODEL).distinct().count()
                if model_count is None
                else model_count
            ),
        )

    @classmethod
    def from_predictions(cls, predictions_df: DataFrame) -> ModelScores:
        return cls.from_ranges(materialise(prediction_ranges(predictions_df)))

    @classmethod
    def from_columns(cls, df: DataFrame, columns: list[str]) -> ModelScores:
        """Unpivot a wide DataFrame with one row per customer and one score column per model."""
        return cls(
            df.unpivot(CUSTOMER, columns, MODEL, PREDICTION).dropna(subset=PREDICTION),
            len(columns),
        )

    def among(self, customers_df: DataFrame) -> ModelScores:
        """Filter scores to the given customers. This affects ranking, which depends on the population."""
        return ModelScores(
            self.scores.join(customers_df.select(CUSTOMER), CUSTOMER, "left_semi"),
            self.model_count,
        )

    def clipped(self) -> ModelScores:
        """Clip scores to [0, 1], since regressors can predict outside that range."""
        return ModelScores(
            self.scores.withColumn(PREDICTION, clip(PREDICTION)), self.model_count
        )

    def ranked(self) -> ModelScores:
        """Add each score's ``rank`` and ``percentile`` within its model; ties share their average rank."""
        return ModelScores(
            with_average_rank(self.scores, PREDICTION, [MODEL]), self.model_count
        )

    def blend(self, **blends: Column) -> DataFrame:
        """Return one row per customer scored by every model, with a column per blend; see the aggregates below."""
        agg_exprs = (expr.alias(name) for name, expr in blends.items())
        blended_df = self.scores.groupBy(CUSTOMER).agg(
            F.count("*").alias("_models"), *agg_exprs
        )
        return blended_df.filter(col("_models") == self.model_count).drop("_models")

    def consensus(
        self, customers_df: DataFrame, agreement: float = 0.9, threshold: float = 0.5
    ) -> DataFrame:
        """Label each given customer by vote when the fraction of agreeing models exceeds ``agreement``.

        A score above the threshold is a vote for default; any other or missing score is a vote against. The
        ``target`` is 1, 0, or the sentinel if there is no consensus.
        """
        votes_df = self.scores.groupBy(CUSTOMER).agg(
            F.count("*").alias("scored_models"),
            count_if(exceeds_threshold(PREDICTION, threshold)).alias("default_count"),
        )
        n_models = max(self.model_count, 1)
        default_votes = col("default_count")
        # Compare integer counts so that a vote share exactly equal to ``agreement`` is insufficient for either class.
        min_votes = int(Fraction(str(agreement)) * n_models) + 1
        target = (
            when(default_votes >= min_votes, 1)
            .when(n_models - default_votes >= min_votes, 0)
            .otherwise(SENTINEL)
        )
        aligned_df = align_to_customers(customers_df, votes_df).fillna(0)
        return aligned_df.withColumns(
            {"default_pct": default_votes / n_models, TARGET: target}
        )


def mean_score() -> Column:
    return avg(PREDICTION)


def mean_percentile() -> Column:
    """Average the percentiles of ``ranked`` scores. Rank averaging is independent of each model's scale."""
    return avg("percentile")


def weighted_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of scores. The weights are not normalised to sum to 1."""
    weight_map = create_map(
        *(
            lit(item)
            for model, weight in weights.items()
            for item in (model, float(weight))
        )
    )
    return F.sum(try_element_at(weight_map, col(MODEL)) * col(PREDICTION))


def align_to_customers(customers_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Left join values onto the exact customer list, as submissions require; unmatched customers get nulls."""
    return customers_df.select(CUSTOMER).join(values_df, CUSTOMER, "left")


def conflicts(ranges_df: DataFrame) -> DataFrame:
    """Return the customer-model pairs with conflicting predictions."""
    return ranges_df.filter(
        col(CUSTOMER).isNotNull() & (col("lowest") < col("highest"))
    )


def extend_with_pseudo_labels(
    train_df: DataFrame, unlabelled_df: DataFrame, consensus_df: DataFrame
) -> DataFrame:
    """Append unlabelled rows that have a consensus label, tagging the source in ``dataset``. Excludes vote columns."""
    labels_df = consensus_df.filter(col(TARGET) != SENTINEL).select(CUSTOMER, TARGET)
    datasets = {
        "train": train_df,
        "test": join_narrow(unlabelled_df, labels_df, [CUSTOMER]),
    }
    return union_all(
        df.select(lit(name).alias("dataset"), "*") for name, df in datasets.items()
    )


def audit_predictions(predictions_df: DataFrame, template_df: DataFrame) -> DataFrame:
    """Count the data quality issues that make each model's file unsafe to blend; ``is_clean`` means there are none."""
    prediction = nan_to_null(PREDICTION)
    has_key = col(CUSTOMER).isNotNull()
    customer_stats_df = predictions_df.groupBy(CUSTOMER, MODEL).agg(
        F.count("*").alias("rows"),
        count_if(prediction.isNull()).alias("missing"),
        count_if((prediction < 0) | (prediction > 1)).alias("out_of_range"),
        (F.min(prediction) < F.max(prediction)).alias("conflicting"),
    )
    joined_df = customer_stats_df.join(
        template_df.select(CUSTOMER, lit(True).alias("listed")), CUSTOMER, "left"
    )
    issue_counts = {
        "null_key_rows": F.sum(when(has_key, 0).otherwise(col("rows"))),
        "missing_rows": F.sum("missing"),
        "out_of_range_rows": F.sum("out_of_range"),
        "repeated_customers": count_if(has_key & (col("rows") > 1)),
        "conflicting_customers": count_if(has_key & col("conflicting")),
        "unknown_customers": count_if(has_key & col("listed").isNull()),
        "absent_customers": template_df.count() - F.count("listed"),
    }
    audit_df = joined_df.groupBy(MODEL).agg(
        F.sum("rows").alias("row_count"),
        *(count.alias(name) for name, count in issue_counts.items()),
    )
    return audit_df.withColumn("is_clean", greatest(*issue_counts) == 0)
