"""Jobs that evaluate previously trained models and their ensembles on out-of-fold scores.

All jobs use the deduplicated, non-missing scores of customers whose target is 0 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, lit, try_divide, zeroifnull

from panelrisk.functions.numbers import literal_array
from panelrisk.ml import blending
from panelrisk.ml.calibration import calibrate
from panelrisk.ml.learners import Linear, build_training_table
from panelrisk.ml.validation import fit_folds, out_of_fold
from panelrisk.operators import metrics
from panelrisk.operators.ensemble import ModelScores
from panelrisk.operators.ordering import with_average_rank
from panelrisk.operators.reshape import VALUE_COL, column_name, to_cells
from panelrisk.plans.catalog import job
from panelrisk.schema import CUSTOMER, FOLD, MODEL, PREDICTION, TARGET
from panelrisk.session import parallel_map, materialise
from panelrisk.sources.tables import (
    read_labelled,
    read_table,
    read_template,
    create_small_dataframe,
    union_all,
)

_RISK_METRICS = ("capture_rate", "gini", "risk_score")
# Cap the fold count because stacking fits one meta-model per fold.
_MAX_FOLDS = 1_000


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled_scores(
        read_table(spark, data_dir, "validation_scores"), read_labelled(spark, data_dir)
    )


def _load_score_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[list[str], DataFrame]:
    """Return the model names and the score matrix of customers scored by every model."""
    models = blending.model_names(read_table(spark, data_dir, "validation_scores"))
    return models, blending.score_matrix(_scores(spark, data_dir), models)


@job
def risk_metric_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weighted Gini and default capture rate in the riskiest 4%, per fold and pooled."""
    return metrics.risk_by_fold(_scores(spark, data_dir), [MODEL])


@job
def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative share of defaults against population weight, in descending risk order."""
    return metrics.lorenz(_scores(spark, data_dir).drop(FOLD), [MODEL]).select(
        MODEL,
        CUSTOMER,
        "position",
        "cum_weight",
        "cum_positives",
        try_divide("cum_weight", "cum_weight_total").alias("weight_share"),
        try_divide("cum_positives", "cum_positives_total").alias("positive_share"),
    )


@job
def top_weight_customers(
    spark: SparkSession, data_dir: str, share: float = metrics.TOP_SHARE
) -> DataFrame:
    """List the customers that each model ranks in the riskiest ``share`` of population weight (4% by default)."""
    lorenz_df = metrics.lorenz(_scores(spark, data_dir).drop(FOLD), [MODEL])
    return lorenz_df.filter(metrics.is_top_weight(share)).select(
        MODEL, CUSTOMER, col(PREDICTION).alias("oof_pred"), TARGET, "cum_weight"
    )


@job
def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's squared, absolute and logarithmic error."""
    return metrics.error_scores(_scores(spark, data_dir), [MODEL])


@job
def classification_metrics(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics, predicting default above ``threshold``."""
    return metrics.confusion_scores(_scores(spark, data_dir), [MODEL], threshold)


@job
def blend_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and rank blends with the individual models on the weighted risk score."""
    models, matrix_df = _load_score_matrix(spark, data_dir)
    candidate_names = [f"model:{model}" for model in models]
    model_scores_df = to_cells(materialise(matrix_df), [CUSTOMER, TARGET]).select(
        CUSTOMER,
        TARGET,
        column_name(candidate_names, "candidate"),
        col(VALUE_COL).alias(PREDICTION),
    )
    # Round the mean, and sum ranks instead of percentiles, so ties do not depend on floating-point summation order.
    blend_scores_df = (
        with_average_rank(model_scores_df, PREDICTION, ["candidate"])
        .groupBy(CUSTOMER, TARGET)
        .agg(F.round(avg(PREDICTION), 9).alias("mean"), F.sum("rank").alias("rank"))
        .unpivot([CUSTOMER, TARGET], ["mean", "rank"], "candidate", PREDICTION)
    )
    metrics_df = metrics.risk_metric(
        union_all([model_scores_df, blend_scores_df]), ["candidate"]
    )
    candidates_df = create_small_dataframe(
        spark,
        ([name] for name in (*candidate_names, "mean", "rank")),
        "candidate STRING",
    )
    return candidates_df.join(metrics_df, "candidate", "left").select(
        "candidate", zeroifnull("customers").alias("customers"), *_RISK_METRICS
    )


@job
def greedy_blend_weights(
    spark: SparkSession, data_dir: str, rounds: int = 20
) -> DataFrame:
    """Fit blend weights by greedy ensemble selection, adding the model that minimises MSE in each round."""
    models, matrix_df = _load_score_matrix(spark, data_dir)
    error_products = blending.error_products(matrix_df)
    selections = (
        [] if error_products is None else blending.greedy_bag(error_products, rounds)
    )
    rows = (
        (round_no, models[idx], weight, mse)
        for round_no, (idx, weight, mse) in enumerate(selections, 1)
    )
    return create_small_dataframe(
        spark, rows, "round_no INT, model STRING, weight DOUBLE, mse DOUBLE"
    )


@job
def stack_model_scores(
    spark: SparkSession, data_dir: str, clip: float = 0.0
) -> DataFrame:
    """Fit a logistic meta-model on the base models' scores and return its out-of-fold predictions.

    A fold's predictions are null unless the other folds contain both classes. If ``clip`` is positive, scores are
    clipped to that many standard deviations.
    """
    training_df = build_training_table(_load_score_matrix(spark, data_dir)[1])
    fold_labels = (
        training_df.select(FOLD, TARGET).distinct().limit(2 * _MAX_FOLDS + 1).collect()
    )
    folds = sorted({fold for fold, _ in fold_labels})
    if len(folds) > _MAX_FOLDS:
        raise ValueError(f"The scores have more than {_MAX_FOLDS} folds.")
    trainable_folds = [
        fold
        for fold in folds
        if len({target for other, target in fold_labels if other != fold}) == 2
    ]
    learner = Linear(l1=0.0, l2=0.005, limit=clip, tolerance=1e-6)
    models = fit_folds(
        training_df, trainable_folds, lambda split: learner.fit(split.train)
    )
    unscored_df = training_df.filter(~col(FOLD).isin(trainable_folds)).withColumn(
        PREDICTION, lit(None).cast("double")
    )
    predictions_df = (
        union_all([out_of_fold(training_df, models), unscored_df])
        if models
        else unscored_df
    )
    return predictions_df.select(CUSTOMER, FOLD, TARGET, PREDICTION)


@job
def calibrate_default_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores for the template customers to population default probabilities.

    Calibration is fitted on the model's out-of-fold scores and corrects for the downsampling of non-defaults. The
    probability is null if the model has no score or multiple scores for a customer.
    """
    labelled_df = materialise(_scores(spark, data_dir))
    predictions_df = read_table(spark, data_dir, "model_predictions")
    models = sorted(
        set(blending.model_names(labelled_df)).intersection(
            blending.model_names(predictions_df)
        )
    )
    scores_df = ModelScores.from_predictions(
        predictions_df.filter(col(MODEL).isin(models))
    ).scores

    def calibrate_model(model: str) -> DataFrame:
        return calibrate(
            *(df.filter(col(MODEL) == model) for df in (labelled_df, scores_df))
        )

    empty_df = scores_df.limit(0).withColumn("probability", lit(None).cast("double"))
    calibrated_df = union_all([empty_df, *parallel_map(spark, calibrate_model, models)])
    keys_df = read_template(spark, data_dir).select(
        explode(literal_array(models, "string")).alias(MODEL), CUSTOMER
    )
    return keys_df.join(calibrated_df, [MODEL, CUSTOMER], "left").withColumnRenamed(
        PREDICTION, "score"
    )
