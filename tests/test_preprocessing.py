"""Compare fitted transforms that cannot be expressed in SQL with NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest

from panelrisk.ml.engineering import Clusterer
from panelrisk.ml.scaling import Standardiser, WhitenedComponents
from panelrisk.ml.steps import load_model
from panelrisk.operators.reshape import unpack
from panelrisk.operators.summaries import history_features
from panelrisk.plans.preprocessing import jobs
from panelrisk.plans.preprocessing.inputs import baseline_matrix
from panelrisk.schema import STATEMENTS
from panelrisk.sources.tables import read_statements
from tests.support import auc, on_sample_and_odd_tables, packed


def test_scaler_uses_train_statistics(spark):
    scaler = Standardiser.fit(
        packed(spark, pd.DataFrame({"a": [1, 3, np.nan], "constant": [0.1] * 3}))
    )
    test_df = packed(
        spark, pd.DataFrame({"constant": [9, 9], "a": [5, np.nan], "unknown": [1, 1]})
    )
    assert sorted(unpack(scaler.transform(test_df)).collect()) == [
        ("c00000", 3, 0),
        ("c00001", 0, 0),
    ]


def test_pca_components_match_svd_and_are_capped_at_matrix_rank(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 6)) + 5
    df = packed(spark, pd.DataFrame(matrix, columns=list("abcdef")))
    pca = WhitenedComponents.fit(df, components=5)
    scores = unpack(pca.transform(df)).toPandas().set_index("customer_id").sort_index()
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(pca.variances, singular_values[:3] ** 2 / 199)
    np.testing.assert_allclose(
        scores.abs(), np.abs(left_vectors[:, :3]) * 199**0.5, atol=1e-8
    )


@pytest.mark.job(jobs.whitened_component_matrix, "medium")
def test_train_components_are_whitened(run):
    scores = run.rows.query("dataset == 'train'").pivot(
        index="customer_id", columns="component", values="score"
    )
    np.testing.assert_allclose(scores.mean(), 0, atol=1e-6)
    np.testing.assert_allclose(scores.cov(), np.eye(128), atol=1e-6)
    assert (
        run.rows.groupby("component")["explained_variance"]
        .first()
        .is_monotonic_decreasing
    )
    np.testing.assert_allclose(
        run.csv("train").set_index("customer_id").sort_index(), scores
    )


def conditional_entropy(targets: pd.Series, bins: np.ndarray) -> float:
    """Return the conditional entropy of the targets given their bins, in bits."""
    counts = np.stack([np.bincount(bins, weights=targets == label) for label in (0, 1)])
    return -(
        counts * np.log2(np.maximum(counts, 1) / np.maximum(counts.sum(axis=0), 1))
    ).sum() / len(targets)


@on_sample_and_odd_tables(jobs.supervised_bins)
def test_bin_counts_are_exact_and_entropy_is_no_worse_than_best_decile_split(run, data):
    latest = run.latest("train").loc[run.targets.index].dropna(axis=1, how="all")
    output_df = run.parquet("bins").set_index("customer_id")
    assert set(run.rows["column_name"]) == set(latest)
    for name, bins in run.rows.sort_values("bin").groupby("column_name"):
        values = latest[name].dropna()
        targets, bin_indices = run.targets[values.index], np.searchsorted(
            bins["upper_edge"].dropna(), values
        )
        assert len(bins) <= 4 and bins["customers"].min() > 0
        assert list(bins["customers"]) == list(np.bincount(bin_indices))
        assert list(bins["positives"]) == list(np.bincount(bin_indices, targets))
        assert list(output_df.loc[values.index, f"{name}_bin"]) == list(bin_indices)
        deciles = values.quantile(np.arange(1, 10) / 10)
        assert (
            conditional_entropy(targets, bin_indices)
            <= min(
                conditional_entropy(targets, (values > threshold).astype(int))
                for threshold in deciles
            )
            + 0.01
        )


@on_sample_and_odd_tables(jobs.prune_correlated_features)
def test_pruning_matches_greedy_selection_on_full_correlation_matrix(run, data):
    latest = run.latest("train").loc[run.targets.index]
    candidates = latest.loc[:, latest.nunique() > 1].fillna(latest.mean())
    relevance = candidates.corrwith(run.targets).abs().round(9)
    correlation = candidates.corr().abs()
    replaced_by = {}
    for name in sorted(candidates, key=lambda name: (-relevance[name], name)):
        replaced_by[name] = next(
            (
                other
                for other in replaced_by
                if not replaced_by[other] and correlation[name][other] > 0.7
            ),
            None,
        )

    actual = run.rows.set_index("column_name")
    assert any(replaced_by.values())
    assert actual["relevance"].dropna().to_dict() == pytest.approx(
        relevance.to_dict(), abs=1e-9
    )
    assert actual.loc[list(replaced_by), "replaced_by"].to_dict() == replaced_by
    assert set(actual.index[actual["kept"]]) == {
        name for name, replacement in replaced_by.items() if not replacement
    }


@pytest.mark.job(jobs.cluster_feature, "odd")
def test_customers_are_assigned_to_nearest_train_centroid(run):
    train = run.latest("train")
    std = train.std(ddof=0).where(train.nunique() > 1)
    actual = run.rows.set_index(["dataset", "customer_id"]).sort_index()
    centroids = (
        ((train - train.mean()) / std)
        .fillna(0)
        .groupby(actual.loc["train", "cluster_id"])
        .mean()
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    for dataset in ("train", "test"):
        points = ((run.latest(dataset) - train.mean()) / std).fillna(0).to_numpy()
        distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
        assert list(actual.loc[dataset, "cluster_id"]) == list(distances.argmin(axis=1))
        np.testing.assert_allclose(
            actual.loc[dataset, "distance"], distances.min(axis=1), atol=1e-6
        )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    points = packed(spark, pd.DataFrame({"a": [0, 0, 1, 1], "b": [0, 0, 2, 2]}))
    assert sorted(Clusterer.fit(points).centres) == [[0, 0], [1, 2]]


@pytest.mark.job(jobs.role_based_preprocessing, "small")
def test_saved_transform_on_single_customer_matches_batch_output(spark, run):
    expected = run.parquet("matrix").head(1)
    statements = read_statements(spark, run.data_dir)
    customer_features = history_features(
        statements.where(statements["customer_id"] == expected["customer_id"][0]),
        STATEMENTS,
    )
    transformed = load_model(spark, f"{run.folder}/transform").transform(
        customer_features
    )
    pd.testing.assert_frame_equal(unpack(transformed).toPandas(), expected)


@pytest.mark.job(jobs.auto_feature_engineering, "medium")
def test_engineered_features_align_and_saved_pipeline_reproduces_scores(spark, run):
    train = run.parquet("train")
    test = run.parquet("test")
    assert list(train.columns.drop("target")) == list(test.columns)
    assert (
        test.filter(like="_bin").shape[1] == 10 and test.filter(like="*").shape[1] == 15
    )
    assert train["cluster"].nunique() == 5
    assert auc(train["target"], train["stacked_score"]) > 0.7

    rescored = load_model(spark, f"{run.folder}/model").transform(
        baseline_matrix(spark, run.data_dir, "test")
    )
    expected = dict(run.parquet("test_predictions").values)
    assert dict(
        rescored.select("customer_id", "prediction").collect()
    ) == pytest.approx(expected)
