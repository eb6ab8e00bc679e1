"""Test the modelling jobs end to end, covering out-of-sample performance and output files."""

import json
import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from panelrisk.ml.steps import load_model
from panelrisk.plans.modelling import stored_features
from tests.support import auc, network_scores, risk_score

# A model that has learned any signal from 400 customers should exceed this AUC on held-out data.
MIN_AUC = 0.7


def index_by_customer(df: pd.DataFrame, column: str) -> pd.Series:
    return df.rename(columns=str.lower).set_index("customer_id")[column].sort_index()


def assert_submitted(run, name: str, predictions: pd.Series) -> None:
    """Assert that the submission matches the template and only customers without statements lack a prediction."""
    assert list(predictions.index) == sorted(
        run.source("submission_template")["customer_id"]
    )
    assert (
        predictions.notna()
        == predictions.index.isin(run.source("test_statements")["customer_id"])
    ).all()
    assert list(run.csv(name).columns) == ["customer_ID", "prediction"]
    pd.testing.assert_series_equal(
        index_by_customer(run.csv(name), "prediction"), predictions, check_names=False
    )


def assert_trials(run, expected_count: int) -> None:
    trials = run.rows.sort_values("trial", ignore_index=True)
    assert (
        list(trials["trial"]) == list(range(expected_count))
        and trials["settings"].is_unique
    )
    assert set(trials["holdout_customers"]) == {math.ceil(len(run.targets) / 5)}
    assert list(trials.index[trials["is_best"]]) == [trials["risk_score"].idxmax()]
    assert run.json("best_trial.json")["settings"] == json.loads(
        trials["settings"][trials["is_best"]].item()
    )
    assert trials["auc"].max() > MIN_AUC


def assert_cross_validated(run) -> None:
    train = run.rows.query("dataset == 'train'")
    assert index_by_customer(train, "target").to_dict() == run.targets.to_dict()
    assert train["fold"].nunique() == 5 and np.ptp(train["fold"].value_counts()) <= 1
    assert auc(train["target"], train["prediction"]) > MIN_AUC
    assert run.json("risk_scores.json")["all"] == pytest.approx(risk_score(train))
    assert run.json("risk_scores.json")["3"] == pytest.approx(
        risk_score(train.query("fold == 3"))
    )
    assert (len(run.csv("out_of_fold")), len(run.csv("importances"))) == (
        len(train),
        918,
    )
    assert_submitted(
        run,
        "submission",
        index_by_customer(run.rows.query("dataset == 'test'"), "prediction"),
    )


@pytest.mark.job(stored_features.grid_search_stored_features, "medium")
def test_grid_search_is_exhaustive_and_saved_best_model_scores_stored_features(
    spark, run
):
    trials = run.rows.sort_values("trial", ignore_index=True)
    [best] = trials[trials["is_best"]].itertuples()
    assert (
        len(set(trials["settings"])) == 4 and best.trial == trials["cv_score"].idxmax()
    )
    assert (
        run.json("best_settings.json") == json.loads(best.settings)
        and trials["holdout_score"].count() == 1
    )
    rescored = load_model(spark, f"{run.folder}/model").transform(
        spark.read.parquet(f"{run.folder}/features")
    )
    predicted_labels = (
        index_by_customer(
            rescored.select("customer_id", "prediction").toPandas(), "prediction"
        )
        > 0.5
    )
    targets = run.targets[int(0.7 * len(run.targets)) :]
    assert (best.train_customers, best.holdout_customers) == (
        len(run.targets) - len(targets),
        len(targets),
    )
    assert (predicted_labels[targets.index] == targets).groupby(
        targets
    ).mean().mean() == pytest.approx(best.holdout_score)
    assert best.holdout_score > 0.65


@pytest.mark.job(
    stored_features.engineered_search_submission, "medium", time_limit=0, rounds=5
)
def test_each_model_family_submission_uses_best_trial_settings(run):
    for family, family_df in run.rows.groupby("family"):
        trials = [
            trial for trial in run.json("trials.json") if trial["family"] == family
        ]
        best = max(trials, key=lambda trial: trial["risk_score"])
        holdout = family_df.query("dataset == 'holdout'")
        assert set(family_df["trials"]) == {len(trials)} == {2}
        assert (
            run.json(f"settings/{family}.json")
            == best["settings"]
            == json.loads(family_df["settings"].iloc[0])
        )
        assert risk_score(holdout) == pytest.approx(best["risk_score"])
        assert_submitted(
            run,
            family,
            index_by_customer(family_df.query("dataset == 'test'"), "prediction"),
        )
    assert_submitted(
        run,
        "mean_blend",
        run.rows.query("dataset == 'test'").groupby("customer_id")["prediction"].mean(),
    )
    assert max(trial["auc"] for trial in run.json("trials.json")) > MIN_AUC


def expected_attributions(run) -> pd.DataFrame:
    """Score every customer with the saved network, replacing one feature at a time with its mean."""
    inputs = run.latest("test").fillna(0)
    score = partial(network_scores, run.source("network_weights"))
    ablated_inputs = pd.concat(
        {name: inputs.assign(**{name: inputs[name].mean()}) for name in inputs},
        names=["column_name"],
    )
    return (
        score(ablated_inputs)
        .to_frame("score_at_mean")
        .join(score(inputs).rename("score"))
        .swaplevel()
        .sort_index()
    )
