"""Calibrate scores to default probabilities for the full population."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panelrisk.schema import NON_DEFAULT_WEIGHT, PREDICTION, TARGET


def calibrate(labelled: DataFrame, scored: DataFrame) -> DataFrame:
    """Add the calibrated ``probability`` of default for each ``prediction`` in ``scored``.

    Fits an isotonic regression on ``labelled``, weighting non-defaults to correct for downsampling. Probabilities are
    interpolated between labelled scores and clamped outside their range. MLlib runs pool-adjacent-violators within
    each score range, so the final pass only has to merge the pooled results.
    """
    # Adding zero normalises -0.0 to 0.0; MLlib would otherwise treat them as different scores.
    score = (col(PREDICTION) + 0).alias("_score")
    weight = when(col(TARGET) == 0, NON_DEFAULT_WEIGHT).otherwise(1)
    rates = labelled.groupBy(score).agg(
        (F.sum(TARGET) / F.sum(weight)).alias("rate"), F.sum(weight).alias("weight")
    )
    estimator = IsotonicRegression(
        featuresCol="_score",
        labelCol="rate",
        weightCol="weight",
        predictionCol="probability",
    )
    return estimator.fit(rates).transform(scored.select("*", score)).drop("_score")
