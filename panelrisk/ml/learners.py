"""Tree-based and linear learners. Every fit is a distributed MLlib job.

A learner is a frozen dataclass of hyperparameters. Its ``fit`` takes packed features with a 0/1 ``target`` and
returns a ``PipelineModel`` that adds ``prediction``: a probability under logistic loss, an unclipped estimate under
squared error. Each learner does its own preprocessing, so all of them accept the same input table.
"""

from __future__ import annotations

import logging
import math
import re
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import ClassVar, NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelrisk.ml.scaling import Standardiser
from panelrisk.ml.steps import PROBABILITY_COL, VECTOR_COL, PredictionOutput, Vectoriser
from panelrisk.operators.reshape import FEATURES_COL, feature_names
from panelrisk.schema import CUSTOMER, TARGET
from panelrisk.session import materialise, tasks_for

log = logging.getLogger(__name__)

# Default early stopping patience and maximum number of boosting rounds.
EARLY_STOPPING_ROUNDS = 100
BOOSTING_ROUNDS = 120
# Training tables are partitioned for a fixed core count, so that results do not depend on cluster size.
_LAYOUT_CORES = 32
# Every task of a tree fit shuffles a histogram per node and feature, regardless of its row count. Tree fits therefore
# use a few large tasks (800 MB at most) and rely on concurrent folds or trials to keep the cores busy.
_TREE_CORES = 6
_MIN_VALUES_PER_TREE_TASK = 12_500_000
_MAX_VALUES_PER_TREE_TASK = 100_000_000
# Minimum total number of tasks across concurrent tree fits.
_MIN_SHARED_TREE_TASKS = 12
_COLUMN_PARAMS = {"featuresCol": VECTOR_COL, "labelCol": TARGET}
_CLASSIFIER_OUTPUT_PARAMS = {
    "probabilityCol": PROBABILITY_COL,
    "rawPredictionCol": "",
    "predictionCol": "",
}


def tree_task_count(num_values: int) -> int:
    """Return the number of tasks for a tree fit on ``num_values`` values (rows times features)."""
    parallelism = min(math.ceil(num_values / _MIN_VALUES_PER_TREE_TASK), _TREE_CORES)
    return max(2, parallelism, math.ceil(num_values / _MAX_VALUES_PER_TREE_TASK))


def build_training_table(
    packed_df: DataFrame, num_rows: int | None = None, for_trees: bool = False
) -> DataFrame:
    """Repartition, sort and materialise features for iterative fits. Set ``for_trees`` if any fit is tree-based.

    Learners sample by partition and row, so a layout that depends only on the keys makes fits reproducible.
    If ``num_rows`` is omitted, the features are materialised an extra time to count the rows.
    """
    if num_rows is None:
        packed_df = materialise(packed_df)
        num_rows = packed_df.count()
    num_values = num_rows * len(feature_names(packed_df))
    num_tasks = (
        tree_task_count(num_values)
        if for_trees
        else tasks_for(packed_df.sparkSession, num_values, _LAYOUT_CORES)
    )
    return materialise(
        packed_df.repartition(num_tasks, CUSTOMER).sortWithinPartitions(CUSTOMER)
    )


def coalesce_for_tree_fits(materialised_df: DataFrame, num_fits: int) -> DataFrame:
    """Coalesce a materialised table, without a shuffle, for ``num_fits`` concurrent tree fits.

    Together, the fits then run about as many tasks and shuffle about as many histograms as a single fit would.
    No rows are dropped; each task processes proportionally more of them.
    """
    num_partitions = materialised_df.rdd.getNumPartitions()
    num_tasks = max(
        2, math.ceil(max(num_partitions, _MIN_SHARED_TREE_TASKS) / num_fits)
    )
    return (
        materialised_df.coalesce(num_tasks)
        if num_tasks < num_partitions
        else materialised_df
    )


@dataclass(frozen=True)
class Learner(ABC):
    """Base class for a model type and its hyperparameters."""

    name: ClassVar[str]

    @property
    def settings(self) -> dict:
        return asdict(self)

    @property
    def description(self) -> dict:
        """The learner's name and hyperparameters as a JSON-serialisable dict."""
        return {"learner": self.name, "settings": self.settings}

    @abstractmethod
    def fit(self, train_df: DataFrame) -> PipelineModel:
        """Fit a model on packed features with a ``target`` column."""


def _is_logistic(loss: str) -> bool:
    if loss not in ("logistic", "squared"):
        raise ValueError(f"loss must be 'logistic' or 'squared', not {loss!r}")
    return loss == "logistic"


@contextmanager
def shared_vectors(table: DataFrame) -> Iterator[DataFrame]:
    """Yield the table with its features replaced by cached vectors, for reuse across fits, folds and passes.

    MLlib scans its input several times before it caches anything. A table that already has vectors is
    yielded unchanged.
    """
    if VECTOR_COL in table.columns:
        yield table
        return
    # Identical plans share a cache entry; the unique literal stops a concurrent fit from unpersisting this one.
    vectors_df = (
        Vectoriser.of(table)
        .transform(table)
        .drop(FEATURES_COL)
        .withColumn("_owner", lit(uuid.uuid4().hex))
    )
    try:
        yield vectors_df.persist()
    finally:
        vectors_df.unpersist()


def _fit_on_vectors(
    estimator: Estimator, train_df: DataFrame, *preprocessors: Transformer
) -> PipelineModel:
    with shared_vectors(
        PipelineModel(list(preprocessors)).transform(train_df)
    ) as vectors_df:
        return PipelineModel(
            [
                *preprocessors,
                Vectoriser.of(vectors_df),
                estimator.fit(vectors_df),
                PredictionOutput(),
            ]
        )


def _feature_subset_strategy(fraction: float) -> str:
    """Convert a fraction to a ``featureSubsetStrategy``. MLlib reads '1' as one feature rather than all of them."""
    return "all" if fraction >= 1 else repr(float(fraction))


class BoostingRun(NamedTuple):
    """Early stopping result: the model at the best round, that round (1-based) and the holdout loss per round."""

    model: PipelineModel
    best_round: int
    holdout_losses: list[float]
    train_losses: list[float] | None = None


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees. Missing values are replaced with the sentinel, so that trees can split on them.

    MLlib gives its first tree full weight, so that tree dominates when there are few rounds. The learning rate scales
    the later trees, which under squared error are fitted to twice the residual. Features are sampled per node.
    """

    name: ClassVar[str] = "boosted_trees"

    loss: str = "logistic"
    rounds: int = BOOSTING_ROUNDS
    depth: int = 4
    rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.6
    min_leaf: int = 1
    weight_column: str | None = None
    seed: int = 42

    def fit(self, train_df: DataFrame) -> PipelineModel:
        estimator = (GBTClassifier if _is_logistic(self.loss) else GBTRegressor)(
            **_COLUMN_PARAMS,
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            subsamplingRate=self.row_sample,
            featureSubsetStrategy=_feature_subset_strategy(self.feature_sample),
            minInstancesPerNode=self.min_leaf,
            seed=self.seed,
        )
        if self.weight_column:
            estimator.setWeightCol(self.weight_column)
        if _is_logistic(self.loss):
            estimator.setProbabilityCol(PROBABILITY_COL).setRawPredictionCol(
                ""
            ).setPredictionCol("")
        return _fit_on_vectors(estimator, train_df)

    def fit_until_no_gain(
        self,
        train_df: DataFrame,
        holdout_df: DataFrame,
        patience: int = EARLY_STOPPING_ROUNDS,
        track_train_loss: bool = False,
    ) -> BoostingRun:
        """Fit with early stopping and keep the model at the best round.

        The run ends ``patience`` rounds after the lowest holdout loss, or at ``rounds``. MLlib's own early stopping
        has no patience setting and cannot resume a fit, so all trees are fitted once and the ensemble is then
        truncated to match an early-stopped run.
        """
        model = self.fit(train_df)
        losses = self._losses(model, holdout_df)
        best_index = 0
        for index, loss in enumerate(losses):
            if index - best_index > patience:
                break
            best_index = index if loss < losses[best_index] else best_index
        stop_round = best_index + 1 + patience
        train_losses = (
            self._losses(model, train_df)[:stop_round] if track_train_loss else None
        )
        return BoostingRun(
            _truncate_ensemble(model, best_index + 1),
            best_index + 1,
            losses[:stop_round],
            train_losses,
        )

    def _losses(self, model: PipelineModel, df: DataFrame) -> list[float]:
        vectoriser, ensemble, _ = model.stages
        vectors_df = vectoriser.transform(df)
        if _is_logistic(self.loss):
            # MLlib reports twice the natural log loss.
            return [loss / 2 for loss in ensemble.evaluateEachIteration(vectors_df)]
        return list(ensemble.evaluateEachIteration(vectors_df, "squared"))


def _truncate_ensemble(model: PipelineModel, num_trees: int) -> PipelineModel:
    """Keep the first ``num_trees`` trees without refitting. Uses a JVM constructor that has no Python wrapper."""
    vectoriser, ensemble, output = model.stages
    if num_trees == ensemble.getNumTrees:
        return model
    java_model = ensemble._java_obj
    model_cls = type(ensemble)
    truncated_java_model = model_cls._new_java_obj(
        java_model.getClass().getName(),
        ensemble.uid,
        java_model.trees()[:num_trees],
        java_model.treeWeights()[:num_trees],
    )
    return PipelineModel(
        [vectoriser, ensemble._copyValues(model_cls(truncated_java_model)), output]
    )


def split_counts(model: PipelineModel) -> Counter[str]:
    """Count a tree model's splits on each feature. MLlib's own feature importances are impurity-based instead."""
    vectoriser, ensemble, _ = model.stages
    return Counter(
        vectoriser.names[int(index)]
        for index in re.findall(r"If \(feature (\d+) ", ensemble.toDebugString)
    )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest. Trees are averaged, so predictions stay within [0, 1].

    Splits minimise variance, or Gini impurity if ``classify`` is set.
    """

    name: ClassVar[str] = "random_forest"

    trees: int = 40
    depth: int = 6
    feature_sample: float = 0.1
    min_leaf: int = 5
    classify: bool = False
    weight_column: str | None = None
    seed: int = 42

    def fit(self, train_df: DataFrame) -> PipelineModel:
        estimator = (
            RandomForestClassifier if self.classify else RandomForestRegressor
        )(
            **_COLUMN_PARAMS,
            **(_CLASSIFIER_OUTPUT_PARAMS if self.classify else {}),
            **({"weightCol": self.weight_column} if self.weight_column else {}),
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy=_feature_subset_strategy(self.feature_sample),
            minInstancesPerNode=self.min_leaf,
            seed=self.seed,
        )
        return _fit_on_vectors(estimator, train_df)


@dataclass(frozen=True)
class Linear(Learner):
    """Elastic net linear model that minimises ``mean loss + l1 * sum(|w|) + l2 * sum(w^2)``.

    Features are standardised first; disable ``standardise`` if they are already imputed and scaled. ``limit`` clips
    outliers at that many standard deviations. The intercept is not penalised.
    """

    name: ClassVar[str] = "linear"

    loss: str = "logistic"
    l1: float = 0.001
    l2: float = 0.01
    standardise: bool = True
    limit: float | None = None
    max_iterations: int = 1_000
    tolerance: float = 1e-8

    def fit(self, train_df: DataFrame) -> PipelineModel:
        # MLlib's penalty is regParam * (elasticNetParam * sum(|w|) + (1 - elasticNetParam) / 2 * sum(w^2)).
        reg_param = self.l1 + 2 * self.l2
        common_params = {
            **_COLUMN_PARAMS,
            "regParam": reg_param,
            "elasticNetParam": self.l1 / reg_param if reg_param else 0.0,
            "standardization": False,
            "maxIter": self.max_iterations,
            "tol": self.tolerance,
        }
        if _is_logistic(self.loss):
            estimator = LogisticRegression(
                **common_params, **_CLASSIFIER_OUTPUT_PARAMS, family="binomial"
            )
        else:
            estimator = LinearRegression(**common_params, solver="l-bfgs")
        preprocessors = (
            [Standardiser.fit(train_df, limit=self.limit or None)]
            if self.standardise
            else []
        )
        model = _fit_on_vectors(estimator, train_df, *preprocessors)
        if model.stages[-2].summary.totalIterations >= self.max_iterations:
            log.warning("%s had not converged after its last iteration.", self)
        return model

    def fit_scaled(self, scaler: Standardiser, vectors_df: DataFrame) -> PipelineModel:
        """Like ``fit``, but on cached feature vectors that ``scaler`` has already standardised."""
        return PipelineModel(
            [scaler, *replace(self, standardise=False).fit(vectors_df).stages]
        )
