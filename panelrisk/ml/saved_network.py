"""Inference with a pretrained neural network stored as a table of weighted connections."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelrisk.operators.matrices import map_rows

BIAS_UNIT = "bias"
OUTPUT_UNIT = "score"
# The weights are serialised with every task, so their number is capped.
MAX_CONNECTIONS = 5_000_000


class SavedNetwork:
    """Feedforward network with ReLU hidden layers and one sigmoid output. Missing inputs are treated as 0."""

    def __init__(
        self, connections_df: DataFrame, input_names: Sequence[str], depth: int = 3
    ) -> None:
        """Load ``(layer, from_unit, to_unit, weight)`` rows. Connections from unknown units are ignored."""
        weights_df = connections_df.groupBy("layer", "from_unit", "to_unit").agg(
            F.sum("weight")
        )
        weight_rows = weights_df.limit(MAX_CONNECTIONS + 1).collect()
        if len(weight_rows) > MAX_CONNECTIONS:
            raise ValueError(
                f"The network has more than {MAX_CONNECTIONS} connections."
            )
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []
        for layer in range(1, depth + 1):
            layer_rows = [row for row in weight_rows if row["layer"] == layer]
            units = (
                [OUTPUT_UNIT]
                if layer == depth
                else sorted({row["to_unit"] for row in layer_rows})
            )
            source_indices = {
                name: index for index, name in enumerate([*input_names, BIAS_UNIT])
            }
            target_indices = {name: index for index, name in enumerate(units)}
            weights = np.zeros((len(input_names) + 1, len(units)))
            for _, source, target, weight in layer_rows:
                if source in source_indices and target in target_indices:
                    weights[source_indices[source], target_indices[target]] = weight
            self.layers.append((weights[:-1], weights[-1]))
            input_names = units

    def score(self, packed_df: DataFrame) -> Column:
        """Return the network's output for the packed inputs. Supports streaming DataFrames."""
        return map_rows(
            packed_df,
            lambda batch: self._finish(self._first_sums(np.nan_to_num(batch))),
        )[0]

    def with_variants(
        self, packed_df: DataFrame, replacements: np.ndarray
    ) -> DataFrame:
        """Add ``score`` and ``variants``, an array of the scores obtained by replacing one input at a time.

        Changing one input shifts the first layer's pre-activations by a multiple of one weight row, so that layer
        is computed only once.
        """

        def score_variants(batch: np.ndarray) -> np.ndarray:
            batch = np.nan_to_num(batch)
            preactivations = self._first_sums(batch)
            deltas = replacements - batch
            perturbed = (
                preactivations + np.outer(delta, weights)
                for delta, weights in zip(deltas.T, self.layers[0][0])
            )
            return np.hstack(
                [self._finish(preactivations), *map(self._finish, perturbed)]
            )

        score_cols = {
            "score": col("_scores")[0],
            "variants": F.slice("_scores", 2, len(replacements)),
        }
        return (
            packed_df.withColumn("_scores", map_rows(packed_df, score_variants))
            .withColumns(score_cols)
            .drop("_scores")
        )

    def _first_sums(self, batch: np.ndarray) -> np.ndarray:
        weights, bias = self.layers[0]
        return batch @ weights + bias

    def _finish(self, preactivations: np.ndarray) -> np.ndarray:
        for weights, bias in self.layers[1:]:
            preactivations = np.maximum(preactivations, 0) @ weights + bias
        # Numerically stable sigmoid that avoids overflow.
        return np.exp(-np.logaddexp(0, -preactivations))
