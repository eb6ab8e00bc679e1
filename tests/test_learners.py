"""Test learners, early stopping and hyperparameter search on a small synthetic dataset with a known signal."""

import inspect
import time
from dataclasses import replace
from itertools import count

import numpy as np
import pandas as pd
import pytest
from panelrisk.ml.learners import BoostedTrees, split_counts, build_training_table
from panelrisk.ml.steps import save_and_reload
from panelrisk.operators.splits import split_train_holdout
from tests.support import packed


@pytest.fixture(scope="module")
def tables(spark):
    """Return train and holdout DataFrames with missing values, a constant feature and an all-missing feature."""
    rng = np.random.default_rng(3)
    features = pd.DataFrame(
        rng.normal(size=(600, 4)), columns=["signal", "a", "b", "c"]
    )
    target = (features["signal"] + rng.normal(0, 0.7, 600) > 0.5).astype("int32")
    features = features.mask(rng.random(features.shape) < 0.03).assign(
        constant=1.0, absent=np.nan
    )
    return split_train_holdout(
        build_training_table(
            packed(spark, features, target=target, is_holdout=np.arange(600) >= 400)
        )
    )


def collect_predictions(model, df) -> pd.DataFrame:
    return (
        model.transform(df)
        .select("customer_id", "target", "prediction")
        .toPandas()
        .sort_values("customer_id")
    )


@pytest.mark.parametrize("loss", ["logistic", "squared"])
def test_early_stopping_matches_refit_at_best_round(spark, tables, loss, tmp_path):
    overfitting_learner = BoostedTrees(loss, rounds=50, depth=3, rate=0.9)
    run = overfitting_learner.fit_until_no_gain(*tables, patience=2)
    assert (
        run.best_round
        == np.argmin(run.holdout_losses) + 1
        == len(run.holdout_losses) - 2
    )

    actual = collect_predictions(
        save_and_reload(spark, run.model, f"{tmp_path}/model"), tables[1]
    )
    expected = collect_predictions(
        replace(overfitting_learner, rounds=run.best_round).fit(tables[0]), tables[1]
    )
    np.testing.assert_allclose(actual["prediction"], expected["prediction"])
    error = (actual["prediction"] - actual["target"]).abs()
    assert min(run.holdout_losses) == pytest.approx(
        (error**2 if loss == "squared" else -np.log(1 - error)).mean()
    )


def test_stumps_split_on_the_signal(tables):
    assert split_counts(
        BoostedTrees(rounds=3, depth=1, feature_sample=1).fit(tables[0])
    ) == {"signal": 3}
