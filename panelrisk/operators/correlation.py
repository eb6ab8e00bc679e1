"""Pairwise Pearson correlation, using the rows where both columns are non-missing.

MLlib's correlation does not support pairwise deletion of missing values. Here each task computes partial means
and co-moments with a few matrix products, and only these partial aggregates are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from panelrisk.functions.numbers import literal_array
from panelrisk.operators.matrices import few_partitions, to_arrays, to_matrix
from panelrisk.operators.reshape import FEATURES_COL, pack

# Aggregation state per pair: count, left mean, right mean, left and right centred sums of squares, co-moment.
_STATE_SIZE = 6
# Below this ratio of centred to raw sum of squares, catastrophic cancellation makes the result unreliable.
_CANCELLATION = 1e-4


def _batch_moments(values: np.ndarray) -> np.ndarray:
    """Compute every pair's aggregation state for one batch, as an array of shape (state, left, right)."""
    is_valid = ~np.isnan(values)
    median_idx = np.maximum(is_valid.sum(axis=0) - 1, 0) // 2
    medians = np.nan_to_num(
        np.sort(values, axis=0)[median_idx, np.arange(values.shape[1])]
    )
    shifted = np.where(is_valid, values - medians, 0.0)
    mask = is_valid.astype(float)

    count = mask.T @ mask
    sums = shifted.T @ mask
    raw_sum_sq = np.square(shifted).T @ mask
    offset = sums / np.maximum(count, 1)
    mean = np.where(count > 0, medians[:, None] + offset, 0.0)
    sum_sq = raw_sum_sq - sums * offset
    state = np.stack(
        [count, mean, mean.T, sum_sq, sum_sq.T, shifted.T @ shifted - sums * offset.T]
    )

    # Recompute the few pairs whose shared rows lie far from the median, so that constants have exactly zero variance.
    is_unstable = sum_sq < _CANCELLATION * raw_sum_sq
    for left, right in zip(*np.nonzero(is_unstable | is_unstable.T)):
        pair = values[:, [left, right]][is_valid[:, left] & is_valid[:, right]]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        comoments = (pair - pair_mean).T @ (pair - pair_mean)
        state[1:, left, right] = (
            *pair_mean,
            comoments[0, 0],
            comoments[1, 1],
            comoments[0, 1],
        )
    return state


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two partial aggregation states (Chan, Golub and LeVeque, 1979)."""
    count = first[0] + second[0]
    weight = second[0] / np.maximum(count, 1)
    dx, dy = second[1:3] - first[1:3]
    correction = first[0] * weight * np.stack([dx * dx, dy * dy, dx * dy])
    return np.stack(
        [
            count,
            first[1] + weight * dx,
            first[2] + weight * dy,
            *(first[3:] + second[3:] + correction),
        ]
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` per column pair, with ``left_column`` < ``right_column`` by name.

    The correlation is null if either column is constant over the rows where both are non-missing.
    """
    columns = sorted(columns)
    n_cols = len(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = (
            _batch_moments(to_matrix(batch[FEATURES_COL], n_cols))
            for batch in batches
            if batch.num_rows
        )
        by_left = (
            reduce(_merge_moments, states, np.zeros((_STATE_SIZE, n_cols, n_cols)))
            .transpose(1, 0, 2)
            .reshape(n_cols, -1)
        )
        yield pa.record_batch(
            {"left_no": np.arange(n_cols, dtype=np.int32), "state": to_arrays(by_left)}
        )

    def compute_correlations(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        states = (
            row.reshape(_STATE_SIZE, n_cols)
            for batch in batches
            for row in to_matrix(batch["state"], _STATE_SIZE * n_cols)
        )
        count, _, _, left_sum_sq, right_sum_sq, comoment = reduce(
            _merge_moments, states
        )
        denominator = np.sqrt(left_sum_sq) * np.sqrt(right_sum_sq)
        correlation = np.clip(
            comoment / np.where(denominator > 0, denominator, np.nan), -1, 1
        )
        yield pa.record_batch(
            {
                "left_no": np.full(n_cols, key[0].as_py(), dtype=np.int32),
                "right_no": np.arange(n_cols, dtype=np.int32),
                "pair_count": count.astype(np.int64),
                "correlation": pa.array(correlation, from_pandas=True),
            }
        )

    correlations_df = (
        few_partitions(pack(df, columns))
        .mapInArrow(aggregate_partition, "left_no INT, state ARRAY<DOUBLE>")
        .groupBy("left_no")
        .applyInArrow(
            compute_correlations,
            "left_no INT, right_no INT, pair_count BIGINT, correlation DOUBLE",
        )
    )
    # Generate the pairs independently of the data so that each gets a row even when the input is empty.
    pairs_df = df.sparkSession.range(n_cols - 1, numPartitions=1).selectExpr(
        "int(id) AS left_no",
        f"explode(sequence(int(id) + 1, {n_cols - 1})) AS right_no",
    )
    column_names = literal_array(columns, "string")
    return pairs_df.join(correlations_df, ["left_no", "right_no"], "left").select(
        column_names[col("left_no")].alias("left_column"),
        column_names[col("right_no")].alias("right_column"),
        coalesce("pair_count", lit(0)).alias("pair_count"),
        "correlation",
    )
