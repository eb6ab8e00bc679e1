"""A minimal acyclic finite-state transducer from byte strings to id sequences (Mihov and Maurel, 2001).

Outputs are pushed towards the start state: each arc emits the common output prefix of all words that pass through it.
This makes many states equivalent, and these are deduplicated, so words share suffixes as well as prefixes. The
automaton is a flat integer array that is searched in place, so it can be memory-mapped from a file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from panelrisk.llm.batches import RaggedArray, group_by_row, lengths_to_offsets

_CELL_DTYPE = np.dtype("<i8")
# End-of-word sentinel label.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1

Entry = tuple[bytes, tuple[int, ...]]


def compile_transducer(entries: Iterable[Entry]) -> bytes:
    """Build and serialise a transducer from words and their ids. Words must be distinct and short.

    The layout is the start state and arc count; then, in arc order, the (state, label) keys, target states and
    output offsets; then the outputs.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(words: Sequence[Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for byte, group in groupby(
            words, key=lambda entry: entry[0][depth : depth + 1]
        ):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = build_state(group, depth + 1, len(output_prefix)) if byte else 0
            arcs.append(
                (byte[0] if byte else _END_LABEL, target, output_prefix[num_emitted:])
            )
        return states.setdefault(tuple(sorted(arcs)), len(states))

    start = build_state(sorted(entries), 0, 0)
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    output_offsets = lengths_to_offsets(list(map(len, outputs))).tolist()
    return np.fromiter(
        chain([start, len(keys)], keys, targets, output_offsets, *outputs), _CELL_DTYPE
    ).tobytes()


class Transducer:
    def __init__(self, buffer: bytes | np.ndarray) -> None:
        cells = np.frombuffer(buffer, _CELL_DTYPE)
        self._start, self.arcs = cells[:2].tolist()
        split_points = [self.arcs, 2 * self.arcs, 3 * self.arcs + 1]
        self._keys, self._targets, self._begins, self._outputs = np.split(
            cells[2:], split_points
        )

    @classmethod
    def mapped(cls, path: str) -> Transducer:
        """Memory-map a local file so that all workers on a host share one copy of its pages."""
        return cls(np.memmap(path, np.uint8, mode="r"))

    def look_up(self, words: RaggedArray) -> RaggedArray:
        """Look up all words in a vectorised traversal, one byte per step. Unknown words get no ids."""
        num_words = len(words.offsets) - 1
        labels = np.append(words.values, 0).astype(np.int16)
        word_idx = np.arange(num_words if self.arcs else 0)
        pos = words.offsets[word_idx]
        state = np.full(len(word_idx), self._start)
        accepted = np.zeros(num_words, bool)
        words_by_step = [word_idx[:0]]
        arcs_by_step = [word_idx[:0]]
        while len(word_idx):
            at_end = pos == words.offsets[word_idx + 1]
            key = state * _NUM_LABELS + np.where(at_end, _END_LABEL, labels[pos])
            arc = np.minimum(np.searchsorted(self._keys, key), self.arcs - 1)
            has_arc = self._keys[arc] == key
            accepted[word_idx[has_arc & at_end]] = True
            words_by_step.append(word_idx)
            arcs_by_step.append(arc)
            is_active = has_arc & ~at_end
            word_idx = word_idx[is_active]
            pos = pos[is_active] + 1
            state = self._targets[arc[is_active]]

        word_idx = np.concatenate(words_by_step)
        arc = np.concatenate(arcs_by_step)
        lengths = (self._begins[arc + 1] - self._begins[arc]) * accepted[word_idx]
        output_idx = np.repeat(
            self._begins[arc] - lengths_to_offsets(lengths)[:-1], lengths
        ) + np.arange(lengths.sum())
        return group_by_row(
            self._outputs[output_idx], np.repeat(word_idx, lengths), num_words
        )
