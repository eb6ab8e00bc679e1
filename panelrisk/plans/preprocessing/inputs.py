"""Loaders for the packed feature tables used by preprocessing and modelling jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelrisk.ml.encoding import OrdinalEncoder, frequent_levels
from panelrisk.ml.learners import build_training_table
from panelrisk.ml.scaling import Imputer, Standardiser
from panelrisk.ml.steps import Assembler
from panelrisk.operators.blocks import full_history_features
from panelrisk.operators.cleaning import fill_constant
from panelrisk.operators.reshape import (
    feature_names,
    join_features,
    pack,
    select_features,
    shared_features,
)
from panelrisk.operators.skew import join_narrow
from panelrisk.operators.summaries import (
    BASELINE_STATISTICS,
    category_feature_names,
    pack_category_features,
    history_features,
    latest_measurements,
)
from panelrisk.schema import CUSTOMER, SENTINEL, STATEMENTS, TARGET
from panelrisk.session import run_concurrently, parallel_map, materialise
from panelrisk.sources.tables import (
    DATASETS,
    read_labelled,
    read_statements,
    read_template,
)

# A function that adds columns, such as a fold or weight, to a DataFrame of customer keys and targets.
Split = Callable[[DataFrame], DataFrame]


def load_latest_values(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Return the latest non-missing value of each of the 177 measurements per customer."""
    return latest_measurements(read_statements(spark, data_dir, dataset), STATEMENTS)


def baseline_matrix(
    spark: SparkSession, data_dir: str, dataset: str, fill_first: bool = False
) -> DataFrame:
    """Compute the 918 baseline features as a numeric matrix.

    If ``fill_first`` is set, missing values are replaced with the sentinel before aggregation.
    """
    statements_df = read_statements(spark, data_dir, dataset)
    if fill_first:
        statements_df = fill_constant(
            statements_df, SENTINEL, STATEMENTS.numeric_columns
        )
    return pack_category_features(
        history_features(statements_df, STATEMENTS), STATEMENTS
    )


def load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that have both train statements and a target of 0 or 1."""
    return read_labelled(spark, data_dir).join(
        read_statements(spark, data_dir).select(CUSTOMER).distinct(), CUSTOMER
    )


def build_labelled_table(
    spark: SparkSession,
    data_dir: str,
    load_features: Callable[[], DataFrame],
    split_fn: Split | None = None,
    for_trees: bool = False,
) -> DataFrame:
    """Build a training table by joining features to labels, including any columns added by ``split_fn``."""

    def load_labels() -> DataFrame:
        customers_df = load_labelled_customers(spark, data_dir)
        return materialise(split_fn(customers_df) if split_fn else customers_df)

    features_df, labels_df = run_concurrently(spark, load_features, load_labels)
    return build_training_table(
        join_narrow(features_df, labels_df, [CUSTOMER]), labels_df.count(), for_trees
    )


def read_history_features(
    spark: SparkSession, features_dir: str, dataset: str
) -> DataFrame:
    """Read the 918 stored baseline features in the ``history_features`` schema, keeping ``target`` if present."""
    wide_df = spark.read.parquet(f"{features_dir}/{dataset}")
    numeric_cols = [
        f"{column}_{stat}"
        for column in STATEMENTS.measurements
        for stat in BASELINE_STATISTICS
    ]
    passthrough_cols = [name for name in (CUSTOMER, TARGET) if name in wide_df.columns]
    return pack(
        wide_df, numeric_cols, [*passthrough_cols, *category_feature_names(STATEMENTS)]
    )


def read_baseline_matrix(
    spark: SparkSession, features_dir: str, dataset: str
) -> DataFrame:
    """Read the stored baseline features in the all-numeric ``baseline_matrix`` schema."""
    return pack_category_features(
        read_history_features(spark, features_dir, dataset), STATEMENTS
    )


def _prepare_stored_training_table(
    df: DataFrame, split_fn: Split | None, for_trees: bool
) -> DataFrame:
    df = df.filter(col(TARGET).isin(0, 1))
    labels_df = df.select(CUSTOMER, TARGET)
    labels_df = materialise(split_fn(labels_df) if split_fn else labels_df)
    return build_training_table(
        join_narrow(df.drop(TARGET), labels_df, [CUSTOMER]),
        labels_df.count(),
        for_trees,
    )


def load_labelled_history(
    spark: SparkSession, data_dir: str, split_fn: Split, features_dir: str = ""
) -> DataFrame:
    """Like ``load_labelled_baseline``, but keep the categorical features as separate, unencoded columns."""
    if features_dir:
        return _prepare_stored_training_table(
            read_history_features(spark, features_dir, "train"),
            split_fn,
            for_trees=True,
        )
    statements_df = read_statements(spark, data_dir)
    return build_labelled_table(
        spark,
        data_dir,
        lambda: history_features(statements_df, STATEMENTS),
        split_fn,
        for_trees=True,
    )


def load_labelled_baseline(
    spark: SparkSession,
    data_dir: str,
    split_fn: Split | None = None,
    fill_first: bool = False,
    features_dir: str = "",
    for_trees: bool = True,
) -> DataFrame:
    """Return the 918 baseline features with labels. Features are read from ``features_dir`` if set, else computed."""
    if not features_dir:
        load_features = partial(baseline_matrix, spark, data_dir, "train", fill_first)
        return build_labelled_table(spark, data_dir, load_features, split_fn, for_trees)
    return _prepare_stored_training_table(
        read_baseline_matrix(spark, features_dir, "train"), split_fn, for_trees
    )


def load_template_matrix(
    spark: SparkSession, data_dir: str, fill_first: bool = False, features_dir: str = ""
) -> DataFrame:
    """Read or compute the baseline features for the template customers that have test statements."""
    if features_dir:
        features_df = read_baseline_matrix(spark, features_dir, "test").drop(TARGET)
    else:
        features_df = baseline_matrix(spark, data_dir, "test", fill_first)
    return materialise(
        join_narrow(features_df, read_template(spark, data_dir), [CUSTOMER])
    )


def fit_baseline_preprocessor(baseline_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that converts the baseline features to a numeric matrix with no missing values.

    Measurement features are median-imputed and standardised; categorical features are ordinal-encoded.
    """
    categorical_cols = category_feature_names(STATEMENTS)

    def fit_numeric() -> list:
        imputer = Imputer.fit(baseline_df)
        return [
            imputer,
            Standardiser.fit(
                imputer.transform(baseline_df), min_spread=1e-9, decimals=6
            ),
        ]

    def fit_categorical() -> list:
        return [
            OrdinalEncoder(frequent_levels(baseline_df, categorical_cols)),
            Assembler(categorical_cols),
        ]

    numeric_stages, categorical_stages = run_concurrently(
        baseline_df.sparkSession, fit_numeric, fit_categorical
    )
    return PipelineModel([*numeric_stages, *categorical_stages])


class ScaledMatrices(NamedTuple):
    """Standardised features by dataset, the fitted scaler, and the feature names unique to each dataset.

    ``unscaled`` holds the scaler's input. Its values are mostly integers, so it is much cheaper to shuffle or store.
    """

    tables: dict[str, DataFrame]
    scaler: Standardiser
    unshared: dict[str, list[str]]
    unscaled: dict[str, DataFrame]


def load_block_matrix(
    spark: SparkSession, data_dir: str, dataset: str, blocks_dir: str = ""
) -> DataFrame:
    """Return the three full-history feature blocks as one matrix, with missing values filled with 0.

    The blocks are read from ``blocks_dir`` if set, and computed otherwise.
    """
    if blocks_dir:
        blocks = (
            spark.read.parquet(f"{blocks_dir}/{dataset}/{name}")
            for name in ("cat", "num", "diff")
        )
        features_df = join_features(
            [pack(df, df.drop(CUSTOMER).columns, [CUSTOMER]) for df in blocks], CUSTOMER
        )
    else:
        features_df = full_history_features(
            read_statements(spark, data_dir, dataset), STATEMENTS
        )
    return Imputer.constant(features_df).transform(features_df)


def build_scaled_matrices(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] = DATASETS,
    blocks_dir: str = "",
) -> ScaledMatrices:
    """Build block matrices for ``datasets`` from the features common to train and test, with scaling fit on train."""

    def load_matrix(dataset: str) -> DataFrame:
        features_df = load_block_matrix(spark, data_dir, dataset, blocks_dir)
        # Materialise only train and the requested datasets; the others just supply feature names.
        return (
            materialise(features_df) if dataset in ("train", *datasets) else features_df
        )

    tables = dict(zip(DATASETS, parallel_map(spark, load_matrix, DATASETS)))
    shared_names = shared_features(*tables.values())
    scaler = Standardiser.fit(
        select_features(tables["train"], shared_names), keep_constant=True
    )
    unshared_names = {
        name: sorted(set(feature_names(df)).difference(shared_names))
        for name, df in tables.items()
    }
    return ScaledMatrices(
        {name: scaler.transform(tables[name]) for name in datasets},
        scaler,
        unshared_names,
        tables,
    )
