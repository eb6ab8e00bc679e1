"""Tests for metrics and ensembling against hand-computed values and brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest
from panelrisk.operators import ensemble, metrics
from panelrisk.plans.evaluation import jobs
from panelrisk.schema import PREDICTION_SCHEMA
from panelrisk.sources.tables import create_small_dataframe
from tests.support import auc, risk_score


def test_risk_score_matches_hand_computed_values(spark):
    rankings = {
        "best": [1, 1, 0, 0, 0],
        "mixed": [1, 0, 1, 0, 0],
        "worst": [0, 0, 0, 1, 1],
        "one class": [1, 1],
    }
    rows = [
        (name, str(rank), target, -rank)
        for name in rankings
        for rank, target in enumerate(rankings[name])
    ]
    scores_df = create_small_dataframe(
        spark, rows, "model STRING, customer_id STRING, target INT, prediction DOUBLE"
    )
    actual = dict(
        metrics.risk_metric(scores_df, ["model"])
        .select("model", "risk_score")
        .collect()
    )
    assert actual == pytest.approx(
        {"best": 1, "mixed": 263 / 516, "worst": -81 / 86, "one class": None}
    )


def test_ranking_metrics_match_reference_with_many_ties(strained):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"customer_id": map(str, range(2_000)), "target": rng.integers(2, size=2_000)}
    )
    pdf["prediction"] = (pdf["target"] + rng.normal(size=2_000)).round()
    scores_df = strained.createDataFrame(pdf)
    assert metrics.risk_metric(scores_df).first()["risk_score"] == pytest.approx(
        risk_score(pdf)
    )
    assert metrics.area_under_roc(scores_df).first()["auc"] == pytest.approx(
        auc(pdf["target"], pdf["prediction"])
    )


def test_consensus_abstains_at_exact_agreement_threshold(spark):
    rows = [
        (str(votes), str(n), 0.8 if n < votes else 0.5)
        for votes in (0, 1, 9, 10)
        for n in range(10)
    ]
    predictions_df = create_small_dataframe(spark, rows, PREDICTION_SCHEMA)
    labels_df = ensemble.ModelScores.from_predictions(predictions_df).consensus(
        predictions_df.select("customer_id").distinct()
    )
    assert dict(labels_df.select("customer_id", "target").collect()) == {
        "0": 0,
        "1": -127,
        "9": -127,
        "10": 1,
    }


def complete_scores(run) -> tuple[pd.DataFrame, pd.Series]:
    scores = run.source("validation_scores").pivot_table(
        "oof_pred", "customer_id", "model"
    )
    joined = scores.join(run.source("train_labels").set_index("customer_id")).dropna()
    return joined[scores.columns], joined["target"]


@pytest.mark.job(jobs.greedy_blend_weights, "odd")
def test_greedy_blend_matches_brute_force_selection(run):
    scores, targets = complete_scores(run)
    selected = []
    for row in run.rows.sort_values("round_no").itertuples():
        mse_by_model = {
            model: np.square(scores[[*selected, model]].mean(axis=1) - targets).mean()
            for model in scores
        }
        selected.append(
            min(
                model
                for model in mse_by_model
                if mse_by_model[model] <= min(mse_by_model.values()) + 1e-12
            )
        )
        assert (row.model, row.weight) == (
            selected[-1],
            selected.count(selected[-1]) / len(selected),
        )
        assert row.mse == pytest.approx(mse_by_model[selected[-1]])
    assert len(selected) == 20


@pytest.mark.job(jobs.stack_model_scores, "medium")
def test_stacking_auc_is_comparable_to_best_single_model(run):
    scores, targets = complete_scores(run)
    assert sorted(run.rows["customer_id"]) == list(scores.index)
    assert run.rows["prediction"].between(0, 1).all()
    assert (
        auc(run.rows["target"], run.rows["prediction"])
        >= max(auc(targets, scores[name]) for name in scores) - 0.03
    )


@pytest.mark.job(jobs.stack_model_scores, "empty")
def test_stacking_returns_no_rows_for_empty_input(run):
    assert run.rows.empty


@pytest.mark.job(jobs.greedy_blend_weights, "empty")
def test_greedy_blend_returns_no_rows_for_empty_input(run):
    assert run.rows.empty
