"""Preprocessing jobs that fit a transform on the train data and apply it to both train and test."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode_outer

from panelrisk.functions.numbers import literal_array
from panelrisk.ml.encoding import OneHotEncoder, OrdinalEncoder, frequent_levels
from panelrisk.ml.engineering import Binner, Clusterer, Crosser, prune_correlated
from panelrisk.ml.learners import BOOSTING_ROUNDS, BoostedTrees, build_training_table
from panelrisk.ml.scaling import Standardiser, WhitenedComponents
from panelrisk.ml.steps import save_model
from panelrisk.ml.text import TfIdf
from panelrisk.operators.cleaning import fill_values
from panelrisk.operators.distributions import central_values
from panelrisk.operators.profile import describe, missing_counts
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    FEATURES_COL,
    VALUE_COL,
    column_name,
    feature_names,
    reindex_by_column,
    melt,
    unpivot_features,
    select_features,
    to_cells,
    unpack,
    with_features,
)
from panelrisk.operators.skew import join_narrow
from panelrisk.operators.summaries import history_features, latest_measurements
from panelrisk.plans.catalog import job
from panelrisk.plans.preprocessing.engineered import engineer_features
from panelrisk.plans.preprocessing.inputs import (
    fit_baseline_preprocessor,
    load_latest_values,
    build_scaled_matrices,
)
from panelrisk.schema import (
    CATEGORIES,
    CUSTOMER,
    MEASUREMENTS,
    PREDICTION,
    STATEMENTS,
    TARGET,
)
from panelrisk.session import (
    run_concurrently,
    parallel_map,
    materialise,
    resolve_output_folder,
)
from panelrisk.sources import files
from panelrisk.sources.csv import read_csv, write_csv
from panelrisk.sources.tables import (
    DATASETS,
    union_per_dataset,
    read_labelled,
    read_statements,
    read_table,
    create_small_dataframe,
    spread,
    write_table,
)

log = logging.getLogger(__name__)

FILL_STRATEGIES = ("mean", "median", "mode")


@job
def impute_missing_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strategy: str = "median",
) -> DataFrame:
    """Impute missing values in train and test with the exact mean, median or mode of the train statements.

    Writes ``train`` and ``test``. Returns the fill values, imputed value count and mean after imputation for each
    dataset and measurement.
    """
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"strategy must be one of {FILL_STRATEGIES}, not {strategy!r}")
    folder = resolve_output_folder(spark, output_dir, "impute")
    train_stats_df = central_values(
        melt(spread(read_statements(spark, data_dir)), MEASUREMENTS)
    )
    fills_df = materialise(
        reindex_by_column(train_stats_df, MEASUREMENTS, counts=FILL_STRATEGIES)
    )
    fill_by_column = dict(fills_df.select("column_name", strategy).collect())

    def impute_dataset(dataset: str) -> DataFrame:
        statements_df = read_statements(spark, data_dir, dataset)
        imputed_df = write_table(
            fill_values(spread(statements_df), fill_by_column), f"{folder}/{dataset}"
        )
        missing_df = missing_counts(statements_df.selectExpr(*MEASUREMENTS))
        return (
            fills_df.join(missing_df, "column_name")
            .join(describe(imputed_df, MEASUREMENTS), "column_name")
            .selectExpr(
                "column_name",
                *(f"{name} AS {name}_fill" for name in FILL_STRATEGIES),
                "null_count + nan_count AS filled_count",
                "mean_value AS mean_after",
            )
        )

    return union_per_dataset(spark, impute_dataset)


@job
def ordinal_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode categorical columns with codes fitted on train; rare, unseen and missing levels share one code."""
    encoder = OrdinalEncoder(
        frequent_levels(read_statements(spark, data_dir), CATEGORIES)
    )
    return union_per_dataset(
        spark,
        lambda name: encoder.transform(
            read_statements(spark, data_dir, name).select(
                STATEMENTS.tiebreak, *CATEGORIES
            )
        ),
    )


@job
def frequent_level_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the category levels that are frequent in train, using the same indices for train and test.

    The output is sparse: only non-zero indicators are returned, indexed by ``slot``.
    """
    encoder = OneHotEncoder(
        frequent_levels(read_statements(spark, data_dir), CATEGORIES)
    )
    slots = posexplode_outer(encoder.slots()).alias(COLUMN_NO_COL, "slot")

    def encode_dataset(dataset: str) -> DataFrame:
        indicators_df = read_statements(spark, data_dir, dataset).select(
            STATEMENTS.tiebreak, slots
        )
        return indicators_df.filter("slot IS NOT NULL").select(
            STATEMENTS.tiebreak,
            column_name(CATEGORIES),
            "slot",
            lit(encoder.slot_count).alias("slot_count"),
        )

    return union_per_dataset(spark, encode_dataset)


@job
def tfidf_text_features(
    spark: SparkSession,
    data_dir: str,
    table: str = "documents",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Convert a text column to normalised TF-IDF word features for use as model input."""
    documents_df = spread(
        read_table(spark, data_dir, table).select(key, text), values_per_row=2_000
    )
    return TfIdf.fit(documents_df, key, text).transform(documents_df)


@job
def role_based_preprocessing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess the 918 baseline features: impute and standardise numeric features, and encode categorical ones.

    Writes ``matrix`` and the fitted ``transform`` for reuse on new customers. Returns one row per customer and feature.
    """
    folder = resolve_output_folder(spark, output_dir, "role-based")
    baseline_df = materialise(
        history_features(read_statements(spark, data_dir), STATEMENTS)
    )
    preprocessor = fit_baseline_preprocessor(baseline_df)
    matrix_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            unpack(preprocessor.transform(baseline_df)), f"{folder}/matrix"
        ),
        lambda: save_model(preprocessor, f"{folder}/transform"),
    )
    return unpivot_features(matrix_df, [CUSTOMER])


@job
def scaled_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compress_above: int = 50_000_000,
) -> DataFrame:
    """Build neural network input: join the full-history blocks, align train and test, and scale with train statistics.

    Writes ``train`` and ``test`` as CSV with the same columns, and ``unshared_features.json``. Returns the scaling
    parameters and the range of the written values for each dataset and feature. Each value takes about 20 bytes as
    text, so both outputs are compressed as ``.csv.zst`` if the total number of values exceeds ``compress_above``.
    """
    folder = resolve_output_folder(spark, output_dir, "scaled")
    matrices, scaler, unshared_names, *_ = build_scaled_matrices(spark, data_dir)
    files.write_json(spark, f"{folder}/unshared_features.json", unshared_names)
    log.info("Features left out because only one dataset has them: %s", unshared_names)
    num_values = sum(
        parallel_map(spark, lambda df: df.count(), matrices.values())
    ) * len(scaler.names)

    def write_and_summarise(dataset: str) -> DataFrame:
        wide_df = unpack(matrices[dataset])
        write_csv(wide_df, f"{folder}/{dataset}", compress=num_values > compress_above)
        by_feature = melt(
            read_csv(spark, f"{folder}/{dataset}", wide_df.schema), scaler.names
        ).groupBy(COLUMN_NO_COL)
        stats_df = by_feature.agg(
            count("*").alias("customers"),
            F.min(VALUE_COL).alias("scaled_min"),
            F.max(VALUE_COL).alias("scaled_max"),
            avg(F.abs(VALUE_COL)).alias("scaled_abs_mean"),
        )
        scaler_params_df = create_small_dataframe(
            spark,
            zip(scaler.names, scaler.centre, scaler.spread),
            "feature STRING, centre DOUBLE, spread DOUBLE",
        )
        summary_df = reindex_by_column(
            stats_df, scaler.names, ["customers"]
        ).withColumnRenamed("column_name", "feature")
        return scaler_params_df.join(summary_df, "feature")

    return union_per_dataset(spark, write_and_summarise)


@job
def whitened_component_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 128,
) -> DataFrame:
    """Reduce the scaled feature matrix to whitened principal components, fitted on train and applied to test.

    Writes ``train`` and ``test`` as CSV. Returns one row per dataset, customer and component.
    """
    folder = resolve_output_folder(spark, output_dir, "components")
    matrices = build_scaled_matrices(spark, data_dir).tables
    pca = WhitenedComponents.fit(matrices["train"], components)

    def project_dataset(dataset: str) -> DataFrame:
        projected_df = materialise(pca.transform(matrices[dataset]))
        write_csv(unpack(projected_df), f"{folder}/{dataset}")
        return (
            to_cells(projected_df, [CUSTOMER])
            .filter(col(COLUMN_NO_COL).isNotNull())
            .select(
                CUSTOMER,
                (col(COLUMN_NO_COL) + 1).alias("component"),
                col(VALUE_COL).alias("score"),
                literal_array(pca.variances)[col(COLUMN_NO_COL)].alias(
                    "explained_variance"
                ),
            )
        )

    return union_per_dataset(spark, project_dataset)


@job
def polynomial_features(
    spark: SparkSession,
    data_dir: str,
    measurements: Sequence[str] = ("b_1", "d_39", "p_2", "r_1", "s_3"),
) -> DataFrame:
    """Compute squares and pairwise products of each train customer's latest values of the given measurements."""
    crosser = Crosser(list(measurements))
    crossed_df = crosser.transform(
        latest_measurements(
            read_statements(spark, data_dir), STATEMENTS.only(measurements)
        )
    )
    left, right = zip(*crosser.pairs)
    products_df = select_features(
        crossed_df, feature_names(crossed_df)[len(measurements) :]
    )
    return to_cells(products_df, [CUSTOMER]).select(
        CUSTOMER,
        column_name(left, "left_column"),
        column_name(right, "right_column"),
        col(VALUE_COL).alias("product"),
    )


def _load_labelled_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialise(
        join_narrow(
            load_latest_values(spark, data_dir, "train"),
            read_labelled(spark, data_dir),
            [CUSTOMER],
        )
    )


@job
def supervised_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_bins: int = 4
) -> DataFrame:
    """Discretise each measurement's latest values into bins that separate defaults from non-defaults.

    Writes each labelled customer's bin indices to ``bins``. Returns one row per measurement and bin.
    """
    folder = resolve_output_folder(spark, output_dir, "bins")
    labelled_df = _load_labelled_latest_values(spark, data_dir)
    binner = Binner.fit(labelled_df, max_bins)
    binned_df = select_features(
        binner.transform(labelled_df), [f"{name}_bin" for name in binner.names]
    )
    write_table(
        unpack(with_features(binned_df, col(FEATURES_COL).cast("array<int>"))),
        f"{folder}/bins",
    )
    rows = (
        (name, bin_index, lower, upper, *bin_counts)
        for name, edges, counts in zip(binner.names, binner.edges, binner.counts)
        for bin_index, (lower, upper, bin_counts) in enumerate(
            zip([None, *edges], [*edges, None], counts)
        )
    )
    return create_small_dataframe(
        spark,
        rows,
        "column_name STRING, bin INT, lower_edge DOUBLE, upper_edge DOUBLE, customers BIGINT, positives BIGINT",
    )


@job
def prune_correlated_features(
    spark: SparkSession, data_dir: str, max_correlation: float = 0.7
) -> DataFrame:
    """Drop measurements whose latest values are highly correlated with a measurement more relevant to the target."""
    results = prune_correlated(
        _load_labelled_latest_values(spark, data_dir), max_correlation
    )
    return create_small_dataframe(
        spark,
        results,
        "column_name STRING, relevance DOUBLE, kept BOOLEAN, replaced_by STRING",
    )


@job
def cluster_feature(
    spark: SparkSession, data_dir: str, clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Fit k-means on the train customers' standardised latest measurements and assign every customer to a cluster."""
    tables = parallel_map(
        spark,
        lambda name: build_training_table(load_latest_values(spark, data_dir, name)),
        DATASETS,
    )
    latest_by_dataset = dict(zip(DATASETS, tables))
    scaler = Standardiser.fit(latest_by_dataset["train"])
    model = PipelineModel(
        [
            scaler,
            Clusterer.fit(scaler.transform(latest_by_dataset["train"]), clusters, seed),
        ]
    )
    return union_per_dataset(
        spark,
        lambda dataset: model.transform(latest_by_dataset[dataset]).select(
            CUSTOMER, "cluster_id", "distance"
        ),
    )


@job
def auto_feature_engineering(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selected: int = 40,
    binned: int = 10,
    crossed: int = 5,
    clusters: int = 5,
    rounds: int = BOOSTING_ROUNDS,
    seed: int = 42,
    clip: float = 0.0,
) -> DataFrame:
    """Reduce the 918 baseline features to a small engineered set, and fit class-balanced boosted trees on it.

    Selects and standardises the most relevant non-redundant features, then adds a k-means cluster, supervised
    bins and pairwise products of the top features, and a stacked logistic regression score (out-of-fold for
    train customers). A positive ``clip`` clips the selected features to that many standard deviations.

    Writes the reduced ``train`` and ``test`` tables, the full pipeline as ``model``, and its
    ``test_predictions``. Returns one row per dataset, customer and feature.
    """
    folder = resolve_output_folder(spark, output_dir, "auto-features")
    engineered = engineer_features(
        spark, data_dir, selected, binned, crossed, clusters, seed, clip
    )
    learner = BoostedTrees(
        rounds=rounds, depth=3, rate=0.1, min_leaf=10, weight_column="weight", seed=seed
    )
    tree_model = learner.fit(engineered.tables["train"])
    predictions_df = tree_model.transform(engineered.tables["test"]).select(
        CUSTOMER, PREDICTION
    )
    run_concurrently(
        spark,
        lambda: save_model(
            PipelineModel([*engineered.steps, *tree_model.stages]), f"{folder}/model"
        ),
        lambda: write_table(predictions_df, f"{folder}/test_predictions"),
    )

    def write_and_unpivot(dataset: str) -> DataFrame:
        features_df = engineered.store(dataset, folder)
        if dataset == "test":
            features_df = features_df.withColumn(TARGET, lit(None).cast("int"))
        return unpivot_features(features_df, [CUSTOMER, TARGET])

    return union_per_dataset(spark, write_and_unpivot)
