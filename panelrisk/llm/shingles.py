"""Word shingling and corpus-wide shingle frequencies for finding near-duplicate candidates."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from panelrisk.llm.batches import (
    RaggedArray,
    group_by_row,
    lengths_to_offsets,
    make_sliced_udf,
    iter_slices,
    split_words,
    unpack_ragged,
)
from panelrisk.llm.frames import shuffle_partitions

# Multiplier for the polynomial hash over consecutive words. Any large odd number works.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each hash range is counted in one task's memory. At this size, about 0.1% of 32-bit hashes collide.
_HASHES_PER_RANGE = 4_000_000
# Exact counts need full 64-bit hashes and several auxiliary arrays, so they use smaller batches.
_HASHES_PER_BATCH = 400_000


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words. A null text, or one without words, yields an empty array.
    """
    for text_slice in iter_slices(texts):
        words, vocab = split_words(text_slice)
        vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.values]
        shingles = _hash_shingles(hashes, width)
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start <= width:
                yield _hash_shingles(hashes[start:stop], stop - start)
            else:
                sorted_shingles = np.sort(shingles[start : stop - width + 1])
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]


def shingle_count(text: Column | str, width: int) -> Column:
    return make_sliced_udf(
        lambda texts: pa.array(map(len, shingle_sets(texts, width)), pa.int64()), "long"
    )(text)


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_boundary = np.ones(len(values) + 1, bool)
    mask = np.empty(len(values), bool)
    sorted_values = values[order]
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    mask[order] = is_boundary[:-1] & is_boundary[1:]
    return mask


def _partition_by_hash_range(
    doc_ids: np.ndarray, sets: list[np.ndarray], num_ranges: int
) -> pa.RecordBatch:
    """Return one row per hash range with the batch's singleton hashes, their document ids, and its repeated hashes."""
    hashes = np.concatenate(sets)
    sizes = list(map(len, sets))
    sets.clear()
    is_single = _occurs_once(hashes)
    hashes = np.concatenate([hashes[is_single], np.unique(hashes[~is_single])])
    owner_ids = np.repeat(doc_ids, sizes)[is_single]
    range_ids = ((hashes >> 32) % num_ranges).astype(np.int32)
    hashes = hashes.astype(np.int32)
    ranges = np.unique(range_ids)
    single_rows, repeated_rows = np.split(
        np.searchsorted(ranges, range_ids).astype(np.min_scalar_type(len(ranges))),
        [len(owner_ids)],
    )
    return pa.record_batch(
        {
            "range": ranges,
            "sender": np.full(len(ranges), doc_ids[0]),
            "single": group_by_row(
                hashes[: len(owner_ids)], single_rows, len(ranges)
            ).packed(),
            "owners": group_by_row(owner_ids, single_rows, len(ranges)).packed(),
            "repeated": group_by_row(
                hashes[len(owner_ids) :], repeated_rows, len(ranges)
            ).packed(),
        }
    )


def count_singleton_shingles(
    docs: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``lone``, a lower bound on the number of its shingles that occur in no other row.

    Only ``sample_fraction`` of the hash space is counted, and hashes are truncated; both can only lower the bound.
    Hashes are deduplicated per batch and packed by range before the shuffle, so frequent shingles cause no skew.
    Singletons are found per range, then regrouped by source batch and counted. ``total_shingles`` is the number of
    shingles across all rows.
    """
    num_ranges = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(total_shingles * sample_fraction / _HASHES_PER_RANGE),
    )
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sets = [
                hashes[hashes <= max_hash]
                for hashes in shingle_sets(batch["text"], width)
            ]
            yield _partition_by_hash_range(batch["doc_id"].to_numpy(), sets, num_ranges)

    def find_singletons(group: pa.Table) -> pa.Table:
        single, repeated = (
            unpack_ragged(group[name], np.int32).values
            for name in ("single", "repeated")
        )
        is_singleton = _occurs_once(np.concatenate([single, repeated]))[: len(single)]
        owner_ids, offsets = unpack_ragged(group["owners"], np.int64)
        singleton_owners = RaggedArray(
            owner_ids[is_singleton], lengths_to_offsets(is_singleton)[offsets]
        )
        return pa.table(
            {"sender": group["sender"], "owners": singleton_owners.packed()}
        )

    def count_singletons(group: pa.Table) -> pa.Table:
        doc_ids, counts = np.unique(
            unpack_ragged(group["owners"], np.int64).values, return_counts=True
        )
        return pa.table({"doc_id": doc_ids, "lone": counts})

    return (
        docs.mapInArrow(
            partition_hashes,
            "range int, sender long, single binary, owners binary, repeated binary",
        )
        .groupBy("range")
        .applyInArrow(find_singletons, "sender long, owners binary")
        .groupBy("sender")
        .applyInArrow(count_singletons, "doc_id long, lone long")
        .groupBy("doc_id")
        .agg(F.sum("lone").alias("lone"))
    )


def prefix_filter_shingles(
    docs: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return each document's prefix shingles for a similarity join: ``doc_id``, ``size``, ``shingle``, ``reach``.

    The overlap of two documents is limited to their rarest shared shingle and the more frequent ones. ``reach`` is
    the largest set size for which that overlap meets the threshold; shingles that cannot meet it are dropped.

    Documents are hash-partitioned into batches of bounded size. Each batch shuffles its distinct hashes, packed by
    range, and receives only their corpus frequencies. This avoids a row per shingle and skew from frequent shingles.
    ``total_shingles`` is the number of shingles across all rows.
    """
    num_batches = max(
        shuffle_partitions(docs.sparkSession),
        math.ceil(total_shingles / _HASHES_PER_BATCH),
    )
    numerator, denominator = threshold.as_integer_ratio()

    def get_range_ids(hashes: np.ndarray) -> np.ndarray:
        """Map hashes to ``num_batches`` ranges, preserving hash order."""
        return ((hashes >> 32) + 2**31) * num_batches >> 32

    def count_batch_shingles(texts: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            np.concatenate(list(shingle_sets(texts["text"], width))), return_counts=True
        )
        ranges, lengths = np.unique(get_range_ids(hashes), return_counts=True)
        packed = (
            RaggedArray(values, lengths_to_offsets(lengths)).packed()
            for values in (hashes, counts.astype(np.int32))
        )
        batch_ids = np.full(len(ranges), texts["batch"][0].as_py())
        return pa.table(
            [ranges, batch_ids, *packed], ["range", "batch", "hashes", "counts"]
        )

    def merge_counts(group: pa.Table) -> pa.Table:
        hashes, offsets = unpack_ragged(group["hashes"], np.int64)
        _, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(
            inverse, unpack_ragged(group["counts"], np.int32).values
        ).astype(np.int64)
        return group.select(["range", "batch"]).append_column(
            "counts", RaggedArray(counts[inverse], offsets).packed()
        )

    def select_prefixes(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = list(shingle_sets(texts["text"], width))
        sizes = np.array(list(map(len, sets)))
        _, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        counts = unpack_ragged(frequencies.sort_by("range")["counts"], np.int64).values[
            inverse
        ]
        prefixes, overlaps = [], []
        for hashes, doc_freqs in zip(sets, np.split(counts, np.cumsum(sizes)[:-1])):
            by_freq_desc = hashes[
                np.argsort(-doc_freqs, kind="stable")[: np.count_nonzero(doc_freqs > 1)]
            ]
            min_overlap = max(-(-len(hashes) * numerator // denominator), 1)
            prefixes.append(by_freq_desc[min_overlap - 1 :])
            overlaps.append(np.arange(min_overlap, len(by_freq_desc) + 1))
        ids, sizes = (
            np.repeat(values, list(map(len, prefixes)))
            for values in (texts["doc_id"].to_numpy(), sizes)
        )
        max_match_sizes = (
            np.concatenate(overlaps) * (numerator + denominator) // numerator - sizes
        )
        return pa.table(
            {
                "doc_id": ids,
                "size": sizes,
                "shingle": np.concatenate(prefixes),
                "reach": max_match_sizes,
            }
        )

    batched_docs = docs.select(
        "doc_id", "text", pmod(xxhash64("doc_id"), lit(num_batches)).alias("batch")
    )
    frequencies = (
        batched_docs.groupBy("batch")
        .applyInArrow(
            count_batch_shingles, "range long, batch long, hashes binary, counts binary"
        )
        .groupBy("range")
        .applyInArrow(merge_counts, "range long, batch long, counts binary")
    )
    # Both sides share a lineage, so assign new attribute ids to avoid ambiguous column references.
    batched_docs, frequencies = (
        df.toDF(*df.columns).groupBy("batch") for df in (batched_docs, frequencies)
    )
    return batched_docs.cogroup(frequencies).applyInArrow(
        select_prefixes, "doc_id long, size long, shingle long, reach long"
    )
