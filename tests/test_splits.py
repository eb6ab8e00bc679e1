"""Test that random splits have exact sizes and depend only on the keys and the seed."""

import math

import pytest
from pyspark.sql.functions import rand

from panelrisk.operators import splits
from panelrisk.plans.sampling import jobs


def valid_labels_by_customer(run) -> dict:
    return dict(run.source("train_labels").query("target in (0, 1)").values)


def listed(run) -> dict:
    assert run.rows["customer_id"].is_unique
    return dict(run.rows[["customer_id", "target"]].values)


@pytest.mark.job(jobs.kfold_split, "odd")
def test_kfold_assigns_remainder_to_first_folds(run):
    assert listed(run) == valid_labels_by_customer(run)
    size, remainder = divmod(len(run.rows), 5)
    assert run.rows.groupby("fold").size().tolist() == [
        size + (fold < remainder) for fold in range(5)
    ]


@pytest.mark.job(jobs.stratified_kfold_split, "odd")
def test_stratified_folds_are_balanced_per_class_and_overall(run):
    assert listed(run) == valid_labels_by_customer(run)
    sizes = run.rows.groupby(["target", "fold"]).size().unstack()
    assert (sizes[0] - sizes[1]).abs().max() <= 1
    assert abs(sizes[0].sum() - sizes[1].sum()) <= 1


@pytest.mark.job(jobs.holdout_split, "odd")
def test_holdout_size_is_20_percent_rounded_up(run):
    assert listed(run) == valid_labels_by_customer(run)
    assert run.rows["is_holdout"].sum() == math.ceil(len(run.rows) / 5)


@pytest.mark.job(jobs.subsample_customers, "odd")
def test_sample_size_is_25_percent_rounded_down(run):
    assert listed(run).items() <= valid_labels_by_customer(run).items()
    assert len(run.rows) == len(valid_labels_by_customer(run)) // 4


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: splits.with_folds(df, 5, seed).filter("fold = 0"),
        lambda df, seed: splits.with_holdout_flag(df, 0.2, seed).filter("is_holdout"),
        lambda df, seed: splits.exact_sample(df, 0.2, seed),
    ],
    ids=["fold", "holdout", "sample"],
)
def test_sampling_depends_on_seed_not_partitioning_or_key_order(spark, strained, draw):
    def sample_ids(df, seed):
        return {
            int(row[0])
            for row in draw(df.selectExpr("string(id) AS customer_id"), seed).collect()
        }

    baseline_ids = sample_ids(spark.range(1_000), 1)
    assert baseline_ids == sample_ids(
        strained.range(1_000).orderBy(rand()).repartition(7), 1
    )
    assert len(baseline_ids & sample_ids(spark.range(1_000), 2)) < 70
    assert 70 < sum(customer_id < 500 for customer_id in baseline_ids) < 130
