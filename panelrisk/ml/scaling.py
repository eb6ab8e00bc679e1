"""Imputation, standardisation and whitening of packed features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    transform,
    when,
)

from panelrisk.functions import sql
from panelrisk.functions.numbers import literal_array, nan_to_null
from panelrisk.ml.steps import Step, step
from panelrisk.operators.distributions import medians
from panelrisk.operators.matrices import cross_products, map_rows
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    FEATURES_COL,
    VALUE_COL,
    feature_names,
    select_features,
    to_cells,
    with_features,
)

# Components with less than this fraction of the largest variance are treated as floating-point noise.
_RANK_TOLERANCE = 1e-11


class Moments(NamedTuple):
    """Per-feature mean and population standard deviation of non-missing values; both are 0 if all are missing."""

    mean: np.ndarray
    spread: np.ndarray


def feature_moments(packed_df: DataFrame) -> Moments:
    """Compute each feature's mean and standard deviation. A constant feature yields exactly its value and 0."""
    is_non_constant = F.min(VALUE_COL) < F.max(VALUE_COL)
    stats_df = (
        to_cells(packed_df)
        .groupBy(COLUMN_NO_COL)
        .agg(
            when(is_non_constant, avg(VALUE_COL)).otherwise(
                coalesce(F.min(VALUE_COL), lit(0.0))
            ),
            when(is_non_constant, stddev_pop(VALUE_COL)).otherwise(0.0),
        )
    )
    moments = np.zeros((2, len(feature_names(packed_df))))
    for index, mean, std in stats_df.collect():
        moments[:, index] = mean, std
    return Moments(*moments)


@step
class Imputer(Step):
    """Replaces null and NaN with a per-feature fill value."""

    names: list[str]
    fills: list[float]

    @classmethod
    def constant(cls, packed_df: DataFrame, value: float = 0.0) -> Imputer:
        names = feature_names(packed_df)
        return cls(names, [value] * len(names))

    @classmethod
    def fit(cls, packed_df: DataFrame) -> Imputer:
        """Use each feature's exact median as its fill value, or 0 if all its values are missing."""
        names = feature_names(packed_df)
        feature_medians = medians(to_cells(packed_df))
        return cls(
            names, [feature_medians.get(index, 0.0) for index in range(len(names))]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fill_values = literal_array(self.fills)
        imputed = transform(
            FEATURES_COL, lambda x, index: coalesce(nan_to_null(x), fill_values[index])
        )
        return with_features(select_features(dataset, self.names), imputed)


@step
class Standardiser(Step):
    """Subtracts the training mean and divides by the population standard deviation.

    Attributes:
        keep_constant: Divide zero-variance features by 1 instead of setting them to 0.
        limit: Clip results to ``[-limit, limit]``, so that outliers cannot dominate a fit.
        decimals: Round results to this many decimal places.

    Missing values become 0, which is equivalent to mean imputation.
    """

    names: list[str]
    centre: list[float]
    spread: list[float]
    keep_constant: bool = False
    limit: float | None = None
    decimals: int | None = None

    @classmethod
    def fit(
        cls, packed_df: DataFrame, min_spread: float = 0.0, **options
    ) -> Standardiser:
        """Fit the scaler, treating standard deviations below ``min_spread`` as 0."""
        mean, std = feature_moments(packed_df)
        return cls(
            feature_names(packed_df),
            mean.tolist(),
            np.where(std < min_spread, 0.0, std).tolist(),
            **options,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centre = literal_array(self.centre)
        divisor = literal_array(
            std or (1.0 if self.keep_constant else None) for std in self.spread
        )

        def standardise(x, index):
            z_score = coalesce(
                (nan_to_null(x) - centre[index]) / divisor[index], lit(0.0)
            )
            return (
                z_score
                if self.limit is None
                else greatest(least(z_score, lit(self.limit)), lit(-self.limit))
            )

        scaled_df = with_features(
            select_features(dataset, self.names), transform(FEATURES_COL, standardise)
        )
        if self.decimals is None:
            return scaled_df
        return with_features(
            scaled_df,
            expr(
                f"transform({FEATURES_COL}, x -> {sql.round_half_up('x', self.decimals)})"
            ),
        )


@step
class WhitenedComponents(Step):
    """PCA whitening: projects onto the leading principal components, each scaled to unit sample variance.

    MLlib's PCA neither centres nor whitens, and without a native linear algebra library it takes minutes for a few
    thousand features. This step computes the covariance matrix in one pass and then eigendecomposes it.
    """

    names: list[str]
    centre: list[float]
    directions: list[list[float]]
    variances: list[float]

    @classmethod
    def fit(cls, packed_df: DataFrame, components: int = 128) -> WhitenedComponents:
        """Fit up to ``components`` components, capped at the matrix rank. The features should be standardised."""
        count, sums, gram_matrix = cross_products(packed_df)
        mean = sums / max(count, 1)
        variances, eigenvectors = np.linalg.eigh(
            (gram_matrix - np.outer(sums, mean)) / max(count - 1, 1)
        )
        num_components = min(
            components,
            max(count - 1, 0),
            int((variances > _RANK_TOLERANCE * variances[-1]).sum()),
        )
        variances = variances[::-1][:num_components]
        eigenvectors = eigenvectors.T[::-1][:num_components]
        # An eigenvector's sign is arbitrary; making its largest loading positive keeps results deterministic.
        signs = np.sign(
            eigenvectors[np.arange(num_components), np.abs(eigenvectors).argmax(axis=1)]
        )
        return cls(
            feature_names(packed_df),
            mean.tolist(),
            (eigenvectors * signs[:, None]).tolist(),
            variances.tolist(),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centre = np.array(self.centre)
        projection = np.reshape(self.directions, (-1, len(centre))).T / np.sqrt(
            self.variances
        )
        selected_df = select_features(dataset, self.names)
        names = [f"component_{index}" for index in range(1, len(self.variances) + 1)]
        return with_features(
            selected_df,
            map_rows(selected_df, lambda batch: (batch - centre) @ projection),
            names,
        )
