"""Base class for fitted pipeline steps, adapters from packed features to MLlib, and model persistence."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from panelrisk.functions import sql
from panelrisk.operators.reshape import (
    FEATURES_COL,
    append_features,
    feature_names,
    pack,
    select_features,
    with_features,
)
from panelrisk.schema import PREDICTION, SENTINEL
from panelrisk.sources import files

# Intermediate columns used by MLlib models.
VECTOR_COL = "_vector"
PROBABILITY_COL = "_probability"
MARGIN_COL = "_margin"
_METADATA_PATH = "metadata/part-00000"

step = dataclass(eq=False, repr=False)


class Step(Transformer, MLReadable, MLWritable):
    """A fitted transformer. Subclasses are ``@step`` dataclasses that hold all state in JSON-serialisable fields."""

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader(cls)


def save_state(
    spark: SparkSession, instance: Transformer, path: str, state: dict
) -> None:
    """Write a stage's class and state as one JSON line at MLlib's metadata path.

    This avoids the Spark job that MLlib's own writer would run.
    """
    stage_cls = type(instance)
    metadata = {"class": f"{stage_cls.__module__}.{stage_cls.__name__}", "state": state}
    files.write_json(spark, f"{path}/{_METADATA_PATH}", metadata, indent=None)


def load_state(spark: SparkSession, path: str) -> dict:
    return files.read_json(spark, f"{path}/{_METADATA_PATH}")["state"]


class _StepWriter(MLWriter):
    def __init__(self, instance: Step) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        state = {
            field.name: getattr(self.instance, field.name)
            for field in fields(self.instance)
        }
        save_state(self.sparkSession, self.instance, path, state)


class _StepReader(MLReader):
    def __init__(self, kind: type[Step]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Step:
        return self.kind(**load_state(self.sparkSession, path))


def save_model(model: MLWritable, path: str) -> None:
    """Save a model to ``path``, backing up any existing one; see :func:`files.back_up_existing_path`."""
    files.back_up_existing_path(SparkSession.active(), path)
    model.save(path)


def load_model(spark: SparkSession, path: str) -> Transformer:
    """Load the model or step at ``path``, resolving its class from the saved metadata."""
    return DefaultParamsReader.loadParamsInstance(path, spark)


def save_and_reload(spark: SparkSession, model: MLWritable, path: str) -> Transformer:
    """Save and reload a model, so that scoring uses the persisted version."""
    save_model(model, path)
    return load_model(spark, path)


def with_predictions(df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Add one prediction column per model in a single pass over the data."""
    names = feature_names(df)
    scored_df = df.withColumn("_input", col(FEATURES_COL))
    for column, model in models.items():
        scored_df = with_features(
            model.transform(scored_df), col("_input"), names
        ).withColumnRenamed(PREDICTION, column)
    return scored_df.drop("_input")


@step
class FeatureSelector(Step):
    """Selects the named features in the given order."""

    names: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_features(dataset, self.names)


@step
class Packer(Step):
    """Packs the named columns of a wide table into a feature array."""

    names: list[str]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_cols = set(self.names)
        return pack(
            dataset,
            self.names,
            [name for name in dataset.columns if name not in feature_cols],
        )


@step
class Assembler(Step):
    """Moves numeric columns into the packed features, optionally renaming them to ``names``."""

    columns: list[str]
    names: list[str] | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = expr(sql.double_array(self.columns))
        return append_features(dataset, values, self.names or self.columns).drop(
            *self.columns
        )


@step
class Vectoriser(Step):
    """Adds the MLlib feature vector. Missing and infinite values, which MLlib rejects, are replaced with ``fill``."""

    names: list[str]
    fill: float = SENTINEL

    @classmethod
    def of(cls, df: DataFrame) -> Vectoriser:
        """Create a vectoriser from the metadata of the packed features, falling back to that of the vector column."""
        return cls(
            df.schema[
                FEATURES_COL if FEATURES_COL in df.columns else VECTOR_COL
            ].metadata["names"]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if (
            VECTOR_COL in dataset.columns
            and dataset.schema[VECTOR_COL].metadata.get("names") == self.names
        ):
            return dataset
        finite_sql = f"transform({FEATURES_COL}, x -> IF(abs(x) < double('Infinity'), x, {sql.double(self.fill)}))"
        vector = array_to_vector(expr(finite_sql)).alias(
            VECTOR_COL, metadata={"names": self.names}
        )
        return select_features(dataset, self.names).select("*", vector)


@step
class PredictionOutput(Step):
    """Final stage: sets a classifier's ``prediction`` to the probability of default and drops intermediate columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if PROBABILITY_COL in dataset.columns:
            dataset = dataset.withColumn(
                PREDICTION, vector_to_array(col(PROBABILITY_COL))[1]
            )
        return dataset.drop(VECTOR_COL, PROBABILITY_COL, MARGIN_COL)
