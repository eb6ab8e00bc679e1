"""Jobs that split, sample or weight the customers whose target is 0 or 1."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelrisk.operators import splits
from panelrisk.plans.catalog import job
from panelrisk.schema import TARGET
from panelrisk.sources.tables import read_labelled


@job
def kfold_split(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Assign the labelled customers to shuffled, equally sized, reproducible cross-validation folds."""
    return splits.with_folds(read_labelled(spark, data_dir), folds, seed)


@job
def stratified_kfold_split(
    spark: SparkSession, data_dir: str, folds: int = 2, seed: int = 6474
) -> DataFrame:
    """Assign the labelled customers to shuffled folds, stratified by target to preserve the default rate."""
    return splits.with_folds(
        read_labelled(spark, data_dir), folds, seed, stratify_by=TARGET
    )


@job
def holdout_split(
    spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Hold out a reproducible random fraction of the labelled customers for validation, rounding the count up."""
    return splits.with_holdout_flag(read_labelled(spark, data_dir), fraction, seed)


@job
def ordered_split(
    spark: SparkSession, data_dir: str, train_fraction: float = 0.7
) -> DataFrame:
    """Split the labelled customers in key order: the first ``train_fraction`` for training and the rest for testing."""
    return splits.with_ordered_split(read_labelled(spark, data_dir), train_fraction)


@job
def subsample_customers(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Draw an exact-size random sample of the labelled customers, without replacement, for cheaper training."""
    return splits.exact_sample(read_labelled(spark, data_dir), fraction, seed)


@job
def rebalance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights to the labelled customers so that defaults and non-defaults contribute equally to training."""
    return splits.with_balanced_weights(read_labelled(spark, data_dir))
