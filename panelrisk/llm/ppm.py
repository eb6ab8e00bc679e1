"""Prediction by partial matching (PPM) with static counts, escape method C and full exclusion (Moffat, 1990).

A *gram* is a byte n-gram packed into an integer, with the predicted byte in the least significant position. Dropping
the lowest byte gives the context, and dropping the highest gives the same event at the next lower order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelrisk.llm.batches import RaggedArray

MAX_ORDER = 6


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def byte_grams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the gram ending at each byte. Texts are left-padded with 0xFF, which never occurs in UTF-8."""
    padded = np.concatenate([np.zeros(8, np.uint8), texts.values])
    # Sliding window of big-endian 64-bit integers, one ending at each input byte.
    grams = np.ndarray(
        len(texts.values), ">i8", padded, offset=1, strides=1
    ) & _low_bytes_mask(order + 1)
    for pos in range(order):
        grams[texts.offsets[:-1][texts.lengths > pos] + pos] |= _low_bytes_mask(
            order + 1
        ) ^ _low_bytes_mask(pos + 1)
    return grams


def _find_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == query_keys


class _Level(NamedTuple):
    """Context tree nodes at one depth. ``excluded`` sums the parent's counts for the bytes seen at each node."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Contexts of every order for one language, built from the counts of one or more highest-order grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            unique_grams, gram_indices = np.unique(
                grams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            gram_counts = np.bincount(gram_indices, counts)
            contexts, nodes = np.unique(unique_grams >> 8, return_inverse=True)
            # The root falls back to the uniform order -1 model, where every byte has count 1.
            parent_counts = np.ones(len(unique_grams))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, unique_grams & _low_bytes_mask(depth))
                ]
            node_stats = (
                np.bincount(nodes, weights)
                for weights in (gram_counts, None, parent_counts)
            )
            self._levels.append(
                _Level(unique_grams, gram_counts, contexts, *node_stats)
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte, including escapes from contexts that lack it.

        A node's escape count is its number of distinct non-excluded bytes. Bytes seen in a longer context are
        excluded from shorter ones, since the escape has ruled them out.
        """
        bits, excluded_count, excluded_distinct = np.zeros((3, len(grams)))
        is_uncoded = np.ones(len(grams), bool)
        for depth, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(is_uncoded)
            nodes, has_context = _find_keys(
                level.contexts, grams[rows] >> 8 & _low_bytes_mask(depth)
            )
            rows = rows[has_context]
            nodes = nodes[has_context]
            gram_indices, is_seen = _find_keys(
                level.grams, grams[rows] & _low_bytes_mask(depth + 1)
            )
            escape_count = level.kinds[nodes] - excluded_distinct[rows]
            total = level.totals[nodes] - excluded_count[rows] + escape_count
            # Escaping from a node whose bytes are all excluded costs zero bits.
            bits[rows] += np.log2(
                np.maximum(total, 1)
                / np.where(
                    is_seen, level.counts[gram_indices], np.maximum(escape_count, 1)
                )
            )
            excluded_count[rows], excluded_distinct[rows], is_uncoded[rows] = (
                level.excluded[nodes],
                level.kinds[nodes],
                ~is_seen,
            )
        bits[is_uncoded] += np.log2(256 - excluded_count[is_uncoded])
        return bits
