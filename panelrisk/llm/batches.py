"""Utilities for processing Arrow batches within a task: size-bounded slicing, word splitting and ragged arrays.

A ragged array consists of flat ``values`` and row ``offsets``; row i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Working memory is a few dozen times the input size, so batches are processed in slices of this many bytes.
SLICE_BYTES = 2 << 20


class RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self.offsets) - 1)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def packed(self) -> pa.Array:
        """Pack each row into one binary value, which Spark can transfer without per-element overhead."""
        buffers = (self.offsets * self.values.itemsize).astype(
            np.int32
        ), np.ascontiguousarray(self.values)
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, *map(pa.py_buffer, buffers)]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def group_by_row(values: np.ndarray, row_ids: np.ndarray, num_rows: int) -> RaggedArray:
    """Group values into ``num_rows`` rows by row index, preserving their order within each row."""
    return RaggedArray(
        values[np.argsort(row_ids, kind="stable")],
        lengths_to_offsets(np.bincount(row_ids, minlength=num_rows)),
    )


def unpack_ragged(
    rows: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> RaggedArray:
    """View a string or binary array as a ragged array of ``dtype``. The input must not contain nulls."""
    rows = rows.cast(pa.large_binary())
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    _, offsets, data = rows.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(rows) + 1, 8 * rows.offset)
        if len(rows)
        else np.zeros(1, np.int64)
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts that exceed ``max_bytes`` by at most one text. Nulls become empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.string()) if pa.types.is_null(texts.type) else texts
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1), len(texts)]
    ):
        yield texts[start:stop].fill_null("")
    # Python workers are reused and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a string or binary column.

    Results are streamed to Spark slice by slice, so a worker never buffers the output of a whole batch.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, max_bytes))

    return arrow_udf(apply_to_slices, return_type)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Lowercase A-Z and split on ASCII whitespace. Return each text's word indices and the word dictionary."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return (
        RaggedArray(
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
        ),
        encoded.dictionary,
    )


def sum_counts_by_key(tables: list[pa.Table], key: str) -> list[pa.RecordBatch]:
    """Pre-aggregate ``count`` by key so that a task emits each key only once per batch."""
    totals = (
        pa.concat_tables(tables)
        .group_by(key, use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.select([key, "count_sum"]).rename_columns([key, "count"]).to_batches()
