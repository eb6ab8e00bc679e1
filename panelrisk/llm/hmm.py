"""Forward-backward algorithm for hidden Markov models, vectorised over sequences within a task (Rabiner, 1989)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelrisk.llm.batches import RaggedArray


class HiddenMarkovModel(NamedTuple):
    """HMM probabilities or expected counts: ``start[state]``, ``transition[from, to]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def stacked(self) -> np.ndarray:
        return np.vstack(self)

    @classmethod
    def from_stacked(cls, matrix: np.ndarray) -> HiddenMarkovModel:
        return cls(matrix[0], *np.split(matrix[1:], [matrix.shape[1]]))

    def _forward(
        self, sequences: RaggedArray, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the symbols, state distributions and symbol probabilities of the active sequences at each time step.

        ``order`` must sort the sequences longest first. Distributions are normalised to prevent underflow at any length.
        """
        starts = sequences.offsets[order]
        lengths = sequences.lengths[order]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        predicted = np.tile(self.start, (len(order), 1))
        ones = np.ones_like(self.start)
        for step, num_active in enumerate(active_counts.tolist()):
            symbols = sequences.values[starts[:num_active] + step]
            state_probs = predicted[:num_active] * self.emission.take(symbols, axis=0)
            scale = state_probs @ ones
            state_probs /= scale[:, None]
            predicted = state_probs @ self.transition
            yield symbols, state_probs, scale

    def log10_likelihoods(self, sequences: RaggedArray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        order = np.argsort(-sequences.lengths)
        log_likelihoods = np.zeros(len(order))
        for _, _, scale in self._forward(sequences, order):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, sequences: RaggedArray) -> HiddenMarkovModel:
        """Compute expected start, transition and emission counts (E-step). At least one sequence must be non-empty."""
        steps = list(self._forward(sequences, np.argsort(-sequences.lengths)))
        transition_weights = np.zeros(self.transition.shape)
        weighted_backward = np.zeros((0, len(self.start)), self.start.dtype)
        for symbols, state_probs, scale in reversed(steps):
            transition_weights += (
                state_probs[: len(weighted_backward)].T @ weighted_backward
            )
            backward = np.ones_like(state_probs)
            backward[: len(weighted_backward)] = weighted_backward @ self.transition.T
            state_probs *= backward
            weighted_backward = backward * self.emission.take(symbols, axis=0)
            weighted_backward /= scale[:, None]
        symbols = np.concatenate([step[0] for step in steps]).astype(np.intp)
        posteriors = np.concatenate([step[1].T for step in steps], axis=1)
        emission_counts = np.column_stack(
            [
                np.bincount(symbols, weights, len(self.emission))
                for weights in posteriors
            ]
        )
        return HiddenMarkovModel(
            steps[0][1].sum(axis=0),
            transition_weights * self.transition,
            emission_counts,
        )
