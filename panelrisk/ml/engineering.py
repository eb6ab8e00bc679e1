"""Feature engineering: correlation pruning, supervised binning, clustering and feature crosses."""

from __future__ import annotations

import logging
from collections import defaultdict
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, percentile_approx, when, zip_with

from panelrisk.functions import sql
from panelrisk.functions.numbers import literal_array, nan_to_null
from panelrisk.ml.scaling import feature_moments
from panelrisk.ml.steps import VECTOR_COL, Step, Vectoriser, step
from panelrisk.operators.matrices import cross_products, map_rows
from panelrisk.operators.ordering import with_count_below
from panelrisk.operators.reshape import (
    COLUMN_NO_COL,
    FEATURES_COL,
    VALUE_COL,
    append_features,
    feature_names,
    select_features,
    to_cells,
)
from panelrisk.operators.sketches import sketch_cells
from panelrisk.operators.skew import join_lookup
from panelrisk.schema import TARGET

log = logging.getLogger(__name__)

# Candidate cut points are quantiles in 0.5% steps, which include the deciles.
_CUT_CANDIDATES = 199
# Minimum information gain in bits per customer, to avoid splitting on floating-point noise.
_MIN_GAIN = 1e-9
_CLUSTER_ATTEMPTS = 4


class PruningResult(NamedTuple):
    """Pruning outcome for one feature; ``relevance`` is its absolute correlation with the target."""

    name: str
    relevance: float | None
    kept: bool
    replaced_by: str | None


def prune_correlated(
    labelled: DataFrame, max_correlation: float = 0.7
) -> list[PruningResult]:
    """Greedily select features by descending relevance, dropping any too correlated with one already selected.

    Missing values are imputed with the feature's mean. Constant features have no relevance and are dropped. Results
    are returned in evaluation order.
    """
    names = feature_names(labelled)
    with_target = append_features(labelled, array(TARGET), [TARGET])
    mean, std = feature_moments(with_target)
    count, sums, products = cross_products(with_target, mean)
    products = products - np.outer(sums, sums) / max(count, 1)
    norms = np.sqrt(np.where(std > 0, np.diag(products), 1.0))
    correlation = np.abs(products / np.outer(norms, norms))

    candidates = [idx for idx in range(len(names)) if std[idx] > 0 and std[-1] > 0]
    relevance = {idx: round(float(correlation[idx, -1]), 9) for idx in candidates}
    selected: list[int] = []
    results = []
    for idx in sorted(candidates, key=lambda idx: (-relevance[idx], names[idx])):
        replaced_by = next(
            (
                names[other]
                for other in selected
                if correlation[idx, other] > max_correlation
            ),
            None,
        )
        if replaced_by is None:
            selected.append(idx)
        results.append(
            PruningResult(names[idx], relevance[idx], replaced_by is None, replaced_by)
        )
    return results + [
        PruningResult(name, None, False, None)
        for idx, name in enumerate(names)
        if idx not in relevance
    ]


def _total_entropy(counts: np.ndarray) -> np.ndarray:
    """Return the count-weighted entropy in bits for (customers, positives) pairs along the last axis."""
    class_counts = np.stack([counts[..., 1], counts[..., 0] - counts[..., 1]])
    return -(
        class_counts
        * np.log2(np.maximum(class_counts, 1) / np.maximum(counts[..., 0], 1))
    ).sum(axis=0)


def _find_best_boundaries(counts: np.ndarray, max_bins: int) -> list[int]:
    """Group consecutive buckets into bins by greedily adding the cut point with the highest information gain."""
    cumulative = np.vstack([[0, 0], counts.cumsum(axis=0)])
    cost = _total_entropy(cumulative[None, :] - cumulative[:, None])
    bounds = [0, len(counts)]
    while len(bounds) <= max_bins:
        gains = [
            (cost[start, end] - cost[start, cut] - cost[cut, end], -cut)
            for start, end in zip(bounds, bounds[1:])
            for cut in range(start + 1, end)
        ]
        gain, cut = max(gains, default=(0.0, 0))
        if gain <= _MIN_GAIN * cumulative[-1, 0]:
            break
        bounds = sorted([*bounds, -cut])
    return bounds


@step
class Binner(Step):
    """Appends ``<feature>_bin``, the zero-based bin index of each value. Bins include their upper edge.

    Attributes:
        edges: Inner bin edges for each feature.
        counts: Training customer count and positive count for each feature and bin.
    """

    names: list[str]
    edges: list[list[float]]
    counts: list[list[list[int]]]

    @classmethod
    def fit(cls, labelled: DataFrame, max_bins: int = 4) -> Binner:
        """Choose each feature's bin edges from class counts in fine-grained quantile buckets."""
        cells = to_cells(labelled, [TARGET]).filter(col(VALUE_COL).isNotNull())
        quantiles = literal_array(
            (i + 1) / (_CUT_CANDIDATES + 1) for i in range(_CUT_CANDIDATES)
        )
        candidates = sketch_cells(
            cells, [], percentile_approx(VALUE_COL, quantiles).alias("cuts")
        )
        with_cuts = join_lookup(
            cells, candidates, [COLUMN_NO_COL], row_width=_CUT_CANDIDATES
        )
        buckets = with_count_below(
            with_cuts, "range", "cuts", VALUE_COL, _CUT_CANDIDATES
        ).groupBy(COLUMN_NO_COL, "range")

        bucket_stats = defaultdict(list)
        for idx, _, max_value, total, positives in buckets.agg(
            F.max(VALUE_COL), F.count("*"), F.sum(TARGET)
        ).collect():
            bucket_stats[idx].append((max_value, total, positives))
        names = feature_names(labelled)
        edges = []
        counts = []
        for idx in range(len(names)):
            sorted_stats = sorted(bucket_stats[idx])
            bucket_counts = np.array(
                [count_pair for _, *count_pair in sorted_stats], dtype=np.int64
            ).reshape(-1, 2)
            bounds = (
                _find_best_boundaries(bucket_counts, max_bins) if sorted_stats else [0]
            )
            edges.append([sorted_stats[bound - 1][0] for bound in bounds[1:-1]])
            counts.append(
                [
                    bucket_counts[start:end].sum(axis=0).tolist()
                    for start, end in zip(bounds, bounds[1:])
                ]
            )
        return cls(names, edges, counts)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        index_by_name = {name: idx for idx, name in enumerate(feature_names(dataset))}
        indices = literal_array((index_by_name[name] for name in self.names), "int")
        edges = literal_array(self.edges, "array<double>")

        def assign_bin(idx: Column, inner_edges: Column) -> Column:
            value = nan_to_null(col(FEATURES_COL)[idx])
            return when(
                value.isNotNull(),
                F.size(F.filter(inner_edges, lambda edge: edge < value)),
            )

        return append_features(
            dataset,
            zip_with(indices, edges, assign_bin),
            (f"{name}_bin" for name in self.names),
        )


@step
class Clusterer(Step):
    """Adds the nearest centre's ``cluster_id`` and the Euclidean ``distance`` to it. Ties go to the lowest id."""

    names: list[str]
    centres: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, num_clusters: int = 5, seed: int = 42) -> Clusterer:
        """Fit k-means on features without missing values, retrying with a new initialisation if a cluster is empty."""
        if df.isEmpty():
            raise ValueError("There are no customers to cluster.")
        names = feature_names(df)
        vectors = Vectoriser(names, 0.0).transform(df).select(VECTOR_COL)
        best: list[list[float]] = []
        for attempt in range(_CLUSTER_ATTEMPTS):
            init_params = {"seed": seed + attempt, "initSteps": 2 + 3 * attempt}
            model = KMeans(
                featuresCol=VECTOR_COL, k=num_clusters, maxIter=50, **init_params
            ).fit(vectors)
            non_empty = [
                centre.tolist()
                for centre, size in zip(
                    model.clusterCenters(), model.summary.clusterSizes
                )
                if size
            ]
            best = max(best, non_empty, key=len)
            if len(best) == num_clusters:
                break
        else:
            log.warning(
                "Only %d of %d clusters have members after %d starts.",
                len(best),
                num_clusters,
                _CLUSTER_ATTEMPTS,
            )
        return cls(names, best)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres = np.array(self.centres)

        def find_nearest_centre(rows: np.ndarray) -> np.ndarray:
            distances = np.column_stack(
                [np.linalg.norm(rows - centre, axis=1) for centre in centres]
            )
            return np.column_stack([distances.argmin(axis=1), distances.min(axis=1)])

        selected = select_features(dataset, self.names)
        with_nearest = selected.withColumn(
            "_nearest", map_rows(selected, find_nearest_centre)
        )
        output_cols = {
            "cluster_id": expr("int(_nearest[0])"),
            "distance": expr("_nearest[1]"),
        }
        return with_nearest.withColumns(output_cols).drop("_nearest")


@step
class Crosser(Step):
    """Appends ``<left>*<right>``: the squares and pairwise products of the selected features."""

    names: list[str]

    @property
    def pairs(self) -> list[tuple[str, str]]:
        return list(combinations_with_replacement(self.names, 2))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature_exprs = {
            name: f"{FEATURES_COL}[{idx}]"
            for idx, name in enumerate(feature_names(dataset))
        }
        products = sql.array(
            f"{feature_exprs[left]} * {feature_exprs[right]}"
            for left, right in self.pairs
        )
        return append_features(
            dataset, expr(products), ("*".join(pair) for pair in self.pairs)
        )
