"""Jobs that tune and train models on stored feature tables, so features can be reused across experiments."""

from __future__ import annotations

import json
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from panelrisk.ml import search
from panelrisk.ml.encoding import OrdinalEncoder, frequent_levels
from panelrisk.ml.learners import (
    BOOSTING_ROUNDS,
    BoostedTrees,
    Learner,
    RandomForest,
    shared_vectors,
    build_training_table,
)
from panelrisk.ml.search import (
    MAX_TRIALS,
    TIME_LIMIT,
    TRIAL,
    Space,
    choice,
    integers,
    log_uniform,
    uniform,
)
from panelrisk.ml.steps import Packer, save_and_reload, with_predictions
from panelrisk.ml.validation import fit_folds, out_of_fold
from panelrisk.operators.metrics import confusion_scores
from panelrisk.operators.skew import join_narrow
from panelrisk.operators.splits import (
    split_train_holdout,
    with_balanced_weights,
    with_folds,
    with_holdout_flag,
    with_ordered_split,
)
from panelrisk.plans.catalog import job
from panelrisk.plans.features.tables import write_baseline_table
from panelrisk.plans.modelling.scoring import submit_with_blends
from panelrisk.plans.preprocessing.engineered import engineer_features
from panelrisk.schema import CUSTOMER, PREDICTION, TARGET
from panelrisk.session import parallel_map, materialise, resolve_output_folder
from panelrisk.sources import files
from panelrisk.sources.tables import (
    DATASETS,
    read_template,
    create_small_dataframe,
    tagged_union,
)

_SECONDS_PER_HOUR = 3_600
_MIN_TRIALS_PER_FAMILY = 2
_GRID_SCHEMA = (
    "trial INT, settings STRING, train_customers BIGINT, holdout_customers BIGINT, "
    "cv_score DOUBLE, is_best BOOLEAN, holdout_score DOUBLE"
)


def _read_labelled_features(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(col(TARGET).isin(0, 1))


def _fit_feature_pipeline(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that packs all columns except the key and target, ordinal-encoding the non-numeric ones."""
    feature_fields = [
        field for field in train_df.schema if field.name not in (CUSTOMER, TARGET)
    ]
    categorical_cols = [
        field.name
        for field in feature_fields
        if not isinstance(field.dataType, NumericType)
    ]
    encoder_stages = (
        [OrdinalEncoder(frequent_levels(train_df, categorical_cols))]
        if categorical_cols
        else []
    )
    return PipelineModel(
        [*encoder_stages, Packer([field.name for field in feature_fields])]
    )


def _balanced_accuracy(predictions_df: DataFrame) -> float | None:
    return confusion_scores(predictions_df).first()["balanced_accuracy"]


@job
def grid_search_stored_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: str = "",
    grid: str = '{"depth": [4, 6], "min_leaf": [5, 20]}',
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Grid-search class-balanced random forests and evaluate the best one on a holdout set.

    Candidates are ranked by cross-validated balanced accuracy. ``features`` is the path to any table with key and
    target columns; if omitted, the baseline train table is first written to ``features`` in the output folder.
    ``grid`` is a JSON object mapping hyperparameters to candidate values. The first 70% of customers in key order
    form the training set, and the rest are excluded from model selection. Writes ``best_settings.json`` and the
    refitted ``model``.
    """
    folder = resolve_output_folder(spark, output_dir, "grid-search")
    if not features:
        write_baseline_table(spark, data_dir, "train", features := f"{folder}/features")
    features_df = _read_labelled_features(spark, features)
    splits_df = materialise(with_ordered_split(features_df.select(CUSTOMER, TARGET)))
    train_keys_df, holdout_keys_df = (
        splits_df.filter(col("side") == split_name) for split_name in ("train", "test")
    )
    train_df, holdout_df = (
        join_narrow(features_df, keys_df.select(CUSTOMER), [CUSTOMER])
        for keys_df in (train_keys_df, holdout_keys_df)
    )
    split_counts = train_keys_df.count(), holdout_keys_df.count()

    feature_pipeline = _fit_feature_pipeline(train_df)
    folds_df = with_folds(
        with_balanced_weights(train_keys_df.select(CUSTOMER, TARGET)),
        folds,
        seed,
        TARGET,
    )
    joined_df = join_narrow(
        feature_pipeline.transform(train_df), folds_df.drop(TARGET), [CUSTOMER]
    )
    model_input_df = build_training_table(joined_df, split_counts[0], for_trees=True)
    forest = RandomForest(classify=True, weight_column="weight", seed=seed)
    learners = list(search.grid_learners(forest, **json.loads(grid)))
    with shared_vectors(model_input_df) as vectors_df:

        def cross_validate(learner: Learner) -> float | None:
            models = fit_folds(
                vectors_df, range(folds), lambda split: learner.fit(split.train)
            )
            return _balanced_accuracy(out_of_fold(model_input_df, models))

        cv_scores = parallel_map(spark, cross_validate, learners, parallelism=4)
        best_idx = search.best_trial(cv_scores)
        best_model = PipelineModel(
            [*feature_pipeline.stages, *learners[best_idx].fit(vectors_df).stages]
        )

    files.write_json(spark, f"{folder}/best_settings.json", learners[best_idx].settings)
    holdout_score = _balanced_accuracy(
        save_and_reload(spark, best_model, f"{folder}/model").transform(holdout_df)
    )
    rows = (
        (
            idx,
            json.dumps(learner.settings),
            *split_counts,
            score,
            idx == best_idx,
            holdout_score if idx == best_idx else None,
        )
        for idx, (learner, score) in enumerate(zip(learners, cv_scores))
    )
    return create_small_dataframe(spark, rows, _GRID_SCHEMA)


def _build_search_spaces(rounds: int, seed: int) -> dict[str, Space]:
    """Return the hyperparameter search space for each model family.

    MLlib limits tree size only by depth, so depths of 1 to 8 are a proxy for 2 to 256 leaves.
    """
    shared_params = {
        "rate": log_uniform(0.02, 0.2),
        "row_sample": uniform(0.4, 1),
        "min_leaf": integers(10, 100),
    }
    family_configs = {
        "a": (
            "logistic",
            {"depth": choice(3, 5, 7, 9), "feature_sample": uniform(0.2, 1)},
        ),
        "b": (
            "squared",
            {"depth": integers(1, 12), "feature_sample": uniform(0.05, 0.3)},
        ),
        "c": ("squared", {"depth": integers(1, 8), "feature_sample": uniform(0.4, 1)}),
    }
    return {
        name: Space(BoostedTrees(loss, rounds, seed=seed), shared_params | params)
        for name, (loss, params) in family_configs.items()
    }


@job
def engineered_search_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_table: str = "",
    test_table: str = "",
    time_limit: float = TIME_LIMIT,
    rounds: int = BOOSTING_ROUNDS,
    seed: int = 42,
) -> DataFrame:
    """Tune three boosted-tree families on stored feature tables, refit the best of each, and write submissions.

    If both table paths are omitted, engineered tables are first written under ``engineered``. Each family has a search
    budget of ``time_limit`` seconds, at most one hour. Writes ``trials.json``, each family's best ``settings``, and a
    submission per family and blend. Returns the best models' holdout predictions from before the refit, along with
    the submitted test predictions.
    """
    if time_limit > _SECONDS_PER_HOUR or bool(train_table) != bool(test_table):
        raise ValueError(
            "Give both tables or neither, and a time limit of at most an hour."
        )
    folder = resolve_output_folder(spark, output_dir, "engineered-search")
    if not train_table:
        engineered = engineer_features(spark, data_dir, seed=seed)
        parallel_map(
            spark,
            lambda dataset: engineered.store(dataset, f"{folder}/engineered"),
            DATASETS,
        )
        train_table = f"{folder}/engineered/train"
        test_table = f"{folder}/engineered/test"
    features_df = _read_labelled_features(spark, train_table)
    feature_pipeline = _fit_feature_pipeline(features_df)
    splits_df = materialise(with_holdout_flag(features_df.select(CUSTOMER), 0.2, seed))
    model_input_df = build_training_table(
        join_narrow(feature_pipeline.transform(features_df), splits_df, [CUSTOMER]),
        splits_df.count(),
        for_trees=True,
    )
    split = split_train_holdout(model_input_df)
    search_spaces = _build_search_spaces(rounds, seed)

    def tune_family(family: str) -> tuple[list[dict], dict, DataFrame, PipelineModel]:
        learners = islice(
            search.random_learners([search_spaces[family]], seed), MAX_TRIALS
        )
        results = search.run_trials(
            spark,
            learners,
            lambda _: split,
            time_limit,
            _MIN_TRIALS_PER_FAMILY,
            parallelism=2,
        )
        records = [
            {"family": family, "settings": learner.settings, **trial_metrics}
            for learner, trial_metrics in zip(
                results.learners, search.rankings(results.scores, len(results.models))
            )
        ]
        best_idx = search.best_trial([record["risk_score"] for record in records])
        best_learner = results.learners[best_idx]
        files.write_json(
            spark, f"{folder}/settings/{family}.json", best_learner.settings
        )
        return (
            records,
            best_learner.settings,
            results.scores.filter(col(TRIAL) == best_idx).drop(TRIAL),
            best_learner.fit(model_input_df),
        )

    family_trials, best_settings, holdout_dfs, models = zip(
        *parallel_map(spark, tune_family, search_spaces)
    )
    files.write_json(
        spark,
        f"{folder}/trials.json",
        [record for trials in family_trials for record in trials],
    )
    test_df = with_predictions(
        feature_pipeline.transform(spark.read.parquet(test_table)),
        dict(zip(search_spaces, models)),
    )
    submission_df = submit_with_blends(
        test_df, list(search_spaces), read_template(spark, data_dir), folder
    )

    def build_family_result(
        family: str, trials: list[dict], settings: dict, holdout_df: DataFrame
    ) -> DataFrame:
        predictions_df = tagged_union(
            {
                "holdout": holdout_df,
                "test": submission_df.select(CUSTOMER, col(family).alias(PREDICTION)),
            }
        )
        metadata_cols = lit(len(trials)).alias("trials"), lit(
            json.dumps(settings)
        ).alias("settings")
        return predictions_df.select(
            "dataset", CUSTOMER, TARGET, *metadata_cols, PREDICTION
        )

    return tagged_union(
        dict(
            zip(
                search_spaces,
                map(
                    build_family_result,
                    search_spaces,
                    family_trials,
                    best_settings,
                    holdout_dfs,
                ),
            )
        ),
        "family",
    )
