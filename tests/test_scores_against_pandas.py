"""Validate blends, votes and metrics against pandas reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from panelrisk.plans.blending import jobs as blending
from panelrisk.plans.evaluation import jobs as evaluation
from tests.support import assert_close, on_sample_and_odd_tables, risk_score


def pivot_consistent_scores(
    run, predictions: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Pivot predictions to one row per template customer and one column per model, excluding conflicts."""
    predictions = (
        run.source("model_predictions") if predictions is None else predictions
    )
    grouped = predictions.dropna().groupby(["customer_id", "model"])["prediction"]
    return (
        grouped.first()[grouped.nunique() == 1]
        .unstack()
        .reindex(run.source("submission_template")["customer_id"])
    )


def assert_submitted(run, name: str, scores: pd.DataFrame) -> None:
    assert_close(
        run.csv(name).set_index("customer_ID"),
        scores.mean(axis=1, skipna=False).to_frame("prediction"),
    )


def labelled_scores(run) -> pd.DataFrame:
    """Return validation scores with labels and sample weights, sorted by descending prediction."""
    labels = run.source("train_labels").dropna()
    rows = (
        run.source("validation_scores")
        .dropna()
        .drop_duplicates()
        .merge(labels)
        .eval("weight = 20 - 19 * target")
    )
    return rows.rename(columns={"oof_pred": "prediction"}).sort_values(
        ["prediction", "customer_id"], ascending=False
    )


@pytest.mark.job(blending.mean_ensemble_submission, "odd")
def test_mean_ensemble_requires_scores_from_all_models(run):
    assert_submitted(run, "submission", pivot_consistent_scores(run))


@pytest.mark.job(blending.rank_ensemble_submission, "odd")
def test_only_template_customers_are_ranked(run):
    assert_submitted(run, "submission", pivot_consistent_scores(run).rank(pct=True))


@pytest.mark.job(blending.clipped_pair_blends, "odd")
def test_pair_scores_are_clipped_before_blending(run):
    pair = pivot_consistent_scores(run)[["half_1", "half_2"]].clip(0, 1)
    blends = {
        "mean_blend": pair,
        "rank_blend": pair.rank(pct=True),
        "weighted_blend": 2 * pair * [0.67, 0.33],
    }
    for name, scores in blends.items():
        assert_submitted(run, name, scores)


@pytest.mark.job(blending.blend_exported_files, "odd")
def test_blending_exported_files_ignores_index_column(run):
    lines = run.source("submission_lines").query("line_no > 1")
    fields = lines["line_text"].str.extract(
        r"^(?:7,)?(?P<customer_id>[^,]+),(?P<prediction>\d\.\d+)$"
    )
    scores = pivot_consistent_scores(
        run, fields.astype({"prediction": float}).assign(model=lines["file_name"])
    )
    assert_submitted(run, "mean_blend", scores)
    assert_submitted(run, "rank_blend", scores.rank(pct=True))
    assert run.parquet("unused_files").empty


@pytest.mark.job(blending.consensus_labels, "odd")
def test_missing_score_counts_as_negative_vote(run):
    share = (pivot_consistent_scores(run) > 0.5).mean(axis=1)
    expected = pd.DataFrame(
        {
            "default_pct": share,
            "target": np.select([share > 0.9, share < 0.1], [1, 0], -127),
        }
    )
    assert_close(run.rows.set_index("customer_id")[expected.columns], expected)


@pytest.mark.job(blending.prediction_file_audit, "odd")
def test_audit_counts_each_issue_type(run):
    template = set(run.source("submission_template")["customer_id"])
    actual = run.rows.set_index("model")
    for model, rows in run.source("model_predictions").groupby("model"):
        values = rows["prediction"]
        customers = rows.groupby("customer_id")["prediction"]
        issues = [
            rows["customer_id"].isna(),
            values.isna(),
            (values < 0) | (values > 1),
            customers.size() > 1,
        ]
        issues = [*map(sum, issues), sum(customers.nunique() > 1)]
        issues += [
            len(customers.groups.keys() - template),
            len(template - customers.groups.keys()),
        ]
        assert list(actual.loc[model]) == [len(rows), *issues, not any(issues)]


@pytest.mark.job(blending.at_risk_watchlist, "medium")
def test_watchlist_contains_top_four_percent_by_risk(run):
    scores = pivot_consistent_scores(run).dropna(how="all")
    payments = (
        run.source("test_statements")
        .sort_values(["s_2", "row_id"])
        .groupby("customer_id")["p_2"]
    )
    metrics = {
        "risk": scores.clip(0, 1).mean(axis=1).round(12),
        "default_votes": (scores > 0.5).sum(axis=1),
    }
    expected = pd.DataFrame(metrics).sort_values(
        ["risk", "customer_id"], ascending=False
    )
    expected = expected[: math.ceil(len(scores) / 25)]
    expected = expected.assign(
        position=range(1, len(expected) + 1),
        p_2_change=payments.last() - payments.first(),
    )
    assert_close(run.rows.set_index("customer_id")[expected.columns], expected)


@pytest.mark.job(evaluation.risk_metric_by_fold, "odd")
def test_pooled_risk_scores(run):
    expected = {
        model: risk_score(rows) for model, rows in labelled_scores(run).groupby("model")
    }
    assert dict(
        run.rows.query("fold_label == 'all'")[["model", "risk_score"]].values
    ) == pytest.approx(expected)


def cumulative_shares(run) -> pd.DataFrame:
    by_model = (
        labelled_scores(run)
        .set_index(["model", "customer_id"])[["weight", "target"]]
        .groupby("model")
    )
    return (by_model.cumsum() / by_model.transform("sum")).set_axis(
        ["weight_share", "positive_share"], axis=1
    )


@pytest.mark.job(evaluation.lorenz_curve, "odd")
def test_lorenz_curve_matches_cumulative_weight_and_default_shares(run):
    assert_close(
        run.rows.set_index(["model", "customer_id"]).filter(like="_share"),
        cumulative_shares(run),
    )


@pytest.mark.job(evaluation.top_weight_customers, "odd")
def test_top_customers_are_within_four_percent_of_total_weight(run):
    expected = cumulative_shares(run).query("weight_share <= 0.04").index
    assert set(run.rows.set_index(["model", "customer_id"]).index) == set(expected)


@pytest.mark.job(evaluation.error_metrics, "odd")
def test_errors_are_unclipped_and_log_loss_is_finite(run):
    rows = labelled_scores(run).set_index("model")
    error = rows["prediction"] - rows["target"]
    likelihood = rows["prediction"].where(rows["target"] == 1, 1 - rows["prediction"])
    expected = pd.DataFrame(
        {
            "mse": error**2,
            "mae": error.abs(),
            "log_loss": -np.log(likelihood.clip(1e-15, 1)),
        }
    )
    assert_close(
        run.rows.set_index("model")[expected.columns], expected.groupby("model").mean()
    )


@pytest.mark.job(evaluation.classification_metrics, "odd")
def test_score_at_threshold_is_classified_as_negative(run):
    for model, rows in labelled_scores(run).groupby("model"):
        predicted = rows["prediction"] > 0.5
        actual = run.rows.set_index("model").loc[model]
        is_correct = predicted == rows["target"]
        expected = [
            is_correct.mean(),
            is_correct.groupby(rows["target"]).mean().mean(),
            predicted.corr(rows["target"]),
        ]
        assert list(actual[["accuracy", "balanced_accuracy", "mcc"]]) == pytest.approx(
            expected
        )


@pytest.mark.job(evaluation.calibrate_default_probabilities, "medium")
def test_calibration_matches_sequential_pool_adjacent_violators(run):
    labelled = labelled_scores(run)
    scores = pivot_consistent_scores(run)
    assert set(run.rows["model"]) == set(labelled["model"]) & set(scores) != set()
    for model, actual in run.rows.groupby("model"):
        points, pools = (
            labelled[labelled["model"] == model]
            .groupby("prediction")[["target", "weight"]]
            .sum(),
            [],
        )
        for point in points.assign(members=1).values:
            pools.append(point)
            while (
                len(pools) > 1
                and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
            ):
                pools.append(pools.pop() + pools.pop())
        rates = [
            defaults / weight
            for defaults, weight, pool_size in pools
            for _ in range(int(pool_size))
        ]
        expected = pd.DataFrame(
            {
                "score": scores[model],
                "probability": np.interp(scores[model], points.index, rates),
            }
        )
        assert_close(actual.set_index("customer_id").drop(columns="model"), expected)


@on_sample_and_odd_tables(evaluation.blend_evaluation)
def test_blends_and_models_are_evaluated_on_customers_scored_by_all_models(run, data):
    scores = (
        labelled_scores(run)
        .pivot(index=["customer_id", "target"], columns="model", values="prediction")
        .dropna()
    )
    candidates = scores.add_prefix("model:").assign(
        mean=scores.mean(axis=1).round(9), rank=scores.rank().sum(axis=1)
    )
    expected = candidates.apply(
        lambda values: risk_score(values.reset_index(name="prediction"))
    ).to_frame("risk_score")
    assert_close(
        run.rows.set_index("candidate")[["customers", "risk_score"]],
        expected.assign(customers=len(scores)),
    )
