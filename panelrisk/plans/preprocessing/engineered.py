"""Feature engineering pipeline that reduces the baseline features to a small engineered set."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from panelrisk.ml.engineering import Binner, Clusterer, Crosser, prune_correlated
from panelrisk.ml.learners import Linear, build_training_table
from panelrisk.ml.scaling import Standardiser
from panelrisk.ml.steps import Assembler, FeatureSelector
from panelrisk.ml.validation import fit_folds, out_of_fold
from panelrisk.operators.reshape import select_features, unpack
from panelrisk.operators.splits import with_balanced_weights, with_folds
from panelrisk.plans.preprocessing.inputs import baseline_matrix, load_labelled_baseline
from panelrisk.schema import FOLD, PREDICTION, TARGET
from panelrisk.session import run_concurrently, materialise
from panelrisk.sources.tables import write_table

_STACKING_FOLDS = 3


class EngineeredFeatures(NamedTuple):
    """Fitted pipeline stages and packed tables by dataset. The train table also has a class-balancing ``weight``."""

    steps: list[Transformer]
    tables: dict[str, DataFrame]

    def store(self, dataset: str, output_dir: str) -> DataFrame:
        return write_table(
            unpack(self.tables[dataset].drop(FOLD, "weight")), f"{output_dir}/{dataset}"
        )


def engineer_features(
    spark: SparkSession,
    data_dir: str,
    num_selected: int = 40,
    num_binned: int = 10,
    num_crossed: int = 5,
    num_clusters: int = 5,
    seed: int = 42,
    clip: float = 0.0,
) -> EngineeredFeatures:
    """Fit feature selection, scaling, clustering, binning, feature crosses and stacking on the labelled customers."""

    def add_weights_and_folds(customers_df: DataFrame) -> DataFrame:
        return with_folds(
            with_balanced_weights(customers_df).drop("class_size"),
            _STACKING_FOLDS,
            seed,
            TARGET,
        )

    labelled_df, test_df = run_concurrently(
        spark,
        lambda: load_labelled_baseline(
            spark, data_dir, add_weights_and_folds, for_trees=False
        ),
        lambda: materialise(baseline_matrix(spark, data_dir, "test")),
    )

    selected_names = [
        result.name for result in prune_correlated(labelled_df) if result.kept
    ][:num_selected]
    if not selected_names:
        raise ValueError(
            "No feature is related to the target; are both classes among the labelled customers?"
        )
    selector = FeatureSelector(selected_names)
    scaler = Standardiser.fit(selector.transform(labelled_df), limit=clip or None)
    scaled_df = build_training_table(scaler.transform(labelled_df))
    clusterer, binner = run_concurrently(
        spark,
        lambda: Clusterer.fit(scaled_df, num_clusters, seed),
        lambda: Binner.fit(select_features(scaled_df, selected_names[:num_binned])),
    )
    feature_stages = [
        clusterer,
        Assembler(["cluster_id", "distance"], ["cluster", "cluster_distance"]),
        binner,
        Crosser(selected_names[:num_crossed]),
    ]
    engineered_df = materialise(PipelineModel(feature_stages).transform(scaled_df))

    learner = Linear(standardise=False, tolerance=1e-5)
    stacking_model, fold_models = run_concurrently(
        spark,
        lambda: learner.fit(engineered_df),
        lambda: fit_folds(
            engineered_df,
            range(_STACKING_FOLDS),
            lambda split: learner.fit(split.train),
        ),
    )
    score_assembler = Assembler([PREDICTION], ["stacked_score"])
    train_df = build_training_table(
        score_assembler.transform(out_of_fold(engineered_df, fold_models)),
        for_trees=True,
    )
    stages = [
        selector,
        scaler,
        *feature_stages,
        *stacking_model.stages,
        score_assembler,
    ]
    return EngineeredFeatures(
        stages,
        {
            "train": train_df,
            "test": materialise(PipelineModel(stages).transform(test_df)),
        },
    )
