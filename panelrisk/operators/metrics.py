"""Evaluation metrics for predictions of a binary target, computed for any number of groups at once.

Each metric takes a DataFrame with non-missing ``customer_id``, ``target`` and ``prediction`` values, and
the columns to group by, such as model and fold. A model's rows are never sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    try_divide,
    when,
)

from panelrisk.functions.numbers import (
    exceeds_threshold,
    nan_to_null,
    fraction_of_count,
)
from panelrisk.operators.ordering import running_totals
from panelrisk.schema import (
    CUSTOMER,
    FOLD,
    MODEL,
    NON_DEFAULT_WEIGHT,
    PREDICTION,
    TARGET,
)

# Fraction of the total sample weight treated as highest risk.
TOP_SHARE = 0.04
# Probabilities are clipped to this minimum so that log loss stays finite for confidently wrong predictions.
_MIN_PROBABILITY = 1e-15


def labelled_scores(
    scores_df: DataFrame, labels_df: DataFrame, score_col: str = "oof_pred"
) -> DataFrame:
    """Drop missing out-of-fold scores, deduplicate the rest and join each customer's target for evaluation."""
    valid_df = scores_df.select(
        CUSTOMER, MODEL, FOLD, nan_to_null(score_col).alias(PREDICTION)
    ).filter(col(PREDICTION).isNotNull())
    return valid_df.distinct().join(labels_df, CUSTOMER)


def _sample_weight() -> Column:
    return when(col(TARGET) == 0, NON_DEFAULT_WEIGHT).otherwise(1)


def lorenz(scores_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, ``cum_weight``, ``cum_positives`` and their ``_total`` columns, by descending prediction.

    Ties are broken by descending customer ID to keep the result deterministic.
    """
    sum_exprs = {
        "position": lit(1),
        "cum_weight": _sample_weight(),
        "cum_positives": col(TARGET),
    }
    return running_totals(
        scores_df, [desc(PREDICTION), desc(CUSTOMER)], sum_exprs, group
    )


def is_top_weight(share: float = TOP_SHARE) -> Column:
    """Check whether a Lorenz curve row falls within the highest-risk ``share`` of the total weight."""
    return col("cum_weight") <= fraction_of_count("cum_weight_total", share)


def risk_metric(
    scores_df: DataFrame, group: Sequence[str] = (), top_share: float = TOP_SHARE
) -> DataFrame:
    """Compute ``risk_score`` per group: the mean of the normalised weighted ``gini`` and the ``capture_rate``.

    The capture rate is the fraction of all defaults in the highest-risk ``top_share`` of the weight. The Gini
    is the weighted area between the Lorenz curve and the diagonal, divided by that of a perfect ranking. All
    three are null if either class is absent.
    """
    totals_df = (
        lorenz(scores_df, group)
        .groupBy(*group)
        .agg(
            count("*").alias("customers"),
            coalesce(F.sum(TARGET), lit(0)).alias("positives"),
            count_if(is_top_weight(top_share) & (col(TARGET) == 1)).alias("captured"),
            F.sum(_sample_weight() * col("cum_positives").cast("double")).alias("area"),
        )
    )
    positives = col("positives").cast("double")
    negatives = (col("customers") - col("positives")).cast("double")
    total_weight = positives + NON_DEFAULT_WEIGHT * negatives
    # The areas for the diagonal and for a perfect ranking have closed forms, so neither needs a sort.
    diagonal_area = (
        total_weight + (positives + NON_DEFAULT_WEIGHT**2 * negatives) / total_weight
    ) / 2
    perfect_area = (positives + 1) / 2 + NON_DEFAULT_WEIGHT * negatives
    has_both_classes = (positives > 0) & (negatives > 0)
    return totals_df.select(
        *group,
        "customers",
        "positives",
        when(has_both_classes, col("captured") / positives).alias("capture_rate"),
        when(
            has_both_classes,
            (col("area") / positives - diagonal_area) / (perfect_area - diagonal_area),
        ).alias("gini"),
    ).withColumn("risk_score", (col("gini") + col("capture_rate")) / 2)


def risk_by_fold(scores_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute the risk metric per ``fold_label``: the fold number as a string, or 'all' for the pooled folds."""
    exploded_df = scores_df.withColumn(
        "fold_label", explode(array(col(FOLD).cast("string"), lit("all")))
    )
    return risk_metric(exploded_df.drop(FOLD), [*group, "fold_label"])


def area_under_roc(scores_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC ``auc`` per group, counting tied pairs as 0.5; null if either class is absent."""
    counts_df = scores_df.groupBy(*group, PREDICTION).agg(
        count_if(col(TARGET) == 1).cast("double").alias("positives"),
        count_if(col(TARGET) == 0).alias("negatives"),
    )
    cumulative_df = running_totals(
        counts_df, [PREDICTION], {"at_most": col("negatives")}, group
    )
    u_statistic = F.sum(col("positives") * (col("at_most") - col("negatives") / 2))
    return cumulative_df.groupBy(*group).agg(
        try_divide(u_statistic, F.sum("positives") * F.sum("negatives")).alias("auc")
    )


def error_scores(scores_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted ``mse``, ``rmse``, ``mae``, ``r2`` and ``log_loss`` per group."""
    error = col(PREDICTION) - col(TARGET)
    mse = avg(error * error)
    default_rate = avg(TARGET)
    true_class_prob = when(col(TARGET) == 1, col(PREDICTION)).otherwise(
        1 - col(PREDICTION)
    )
    return scores_df.groupBy(*group).agg(
        count("*").alias("customers"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(mse, default_rate * (1 - default_rate))).alias("r2"),
        avg(
            -ln(least(greatest(true_class_prob, lit(_MIN_PROBABILITY)), lit(1.0)))
        ).alias("log_loss"),
    )


def confusion_scores(
    scores_df: DataFrame, group: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Compute the confusion matrix and derived metrics per group at a threshold; division by zero yields null."""
    predicted_positive = exceeds_threshold(PREDICTION, threshold)
    actual_positive = col(TARGET) == 1
    conditions = {
        "tp": predicted_positive & actual_positive,
        "fp": predicted_positive & ~actual_positive,
        "tn": ~predicted_positive & ~actual_positive,
        "fn": ~predicted_positive & actual_positive,
    }
    counts_df = scores_df.groupBy(*group).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    tp, fp, tn, fn = (col(name).cast("double") for name in conditions)
    recall = try_divide(tp, tp + fn)
    return counts_df.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + fp + tn + fn),
            "balanced_accuracy": (recall + try_divide(tn, tn + fp)) / 2,
            "precision_score": try_divide(tp, tp + fp),
            "recall_score": recall,
            "f1": try_divide(2 * tp, 2 * tp + fp + fn),
            "mcc": try_divide(
                tp * tn - fp * fn, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
            ),
        }
    )
