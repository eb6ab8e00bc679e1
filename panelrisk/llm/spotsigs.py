"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only built-in Spark functions.

Stopwords are frequent in prose and rare in boilerplate such as menus and banners. A spot signature is a stopword (the
anchor) plus the chain of content words after it, and a text's fingerprint is the set of its signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise

# Articles, forms of "to be" and the most common function words in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are be for in is it of that the this to was with
    das dem den der des die ein eine ist mit nicht und von zu
    dans de du en est et la le les pour que qui un une
    con del el es las los para por se una y
    """.split())
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_SIGNATURE_BITS = 48
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once per row. Used directly inside a lambda, it would be evaluated once per element."""
    return transform(array(value), body)[0]


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor that takes every ``distance``-th content word after each anchor, up to ``chain`` words."""

    anchors: Sequence[str] = ANCHORS
    chain: int = 2
    distance: int = 1

    def signatures(self, text: Column | str) -> Column:
        """Return the fingerprint of a full text of any length as a sorted, non-empty array of distinct hashes.

        Case and punctuation are ignored. The start of a text counts as an anchor. If there are no anchor words, every
        word starts a chain. A text without words is hashed into a single signature; null is treated as empty.
        """
        text = coalesce(text, lit(""))

        def extract_signatures(words: Column) -> Column:
            anchor_positions = transform(
                words, lambda word, pos: when(word.isin(*self.anchors), pos)
            )
            content_words = F.filter(words, lambda word: ~word.isin(*self.anchors))
            parts = struct(
                array_compact(anchor_positions).alias("spots"),
                content_words.alias("content"),
            )
            hashes = _let(
                parts, lambda part: self._chains(words, part["spots"], part["content"])
            )
            return when(F.size(words) > 0, hashes).otherwise(
                array(_hash_signature(text))
            )

        words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
        return sort_array(array_distinct(_let(words, extract_signatures)))

    def _chains(
        self, words: Column, anchor_positions: Column, content_words: Column
    ) -> Column:
        def hash_chain(anchor: Column, start: Column) -> Column:
            offsets = range(
                self.distance - 1, self.chain * self.distance, self.distance
            )
            return _hash_signature(
                anchor, *(get(content_words, start + offset) for offset in offsets)
            )

        # The index of the next content word is the anchor's position minus the number of preceding anchors.
        anchor_hashes = transform(
            anchor_positions,
            lambda pos, anchor_idx: hash_chain(words[pos], pos - anchor_idx),
        )
        fallback = transform(content_words, lambda word, pos: hash_chain(word, pos + 1))
        start_hash = hash_chain(lit("<start>"), lit(0))
        return array_append(
            when(F.size(anchor_positions) > 0, anchor_hashes).otherwise(fallback),
            start_hash,
        )

    def compare(
        self,
        df: DataFrame,
        text_col: str,
        other_cols: Sequence[str],
        floor: float = 0.05,
    ) -> DataFrame:
        """Fingerprint the text columns and compare ``text_col`` with each of ``other_cols`` row by row.

        Adds or replaces ``<column>_signatures`` for each column and ``<other>_likeness``, computed by
        :func:`pruned_jaccard`. Rows are independent, so duplicates are preserved and empty input gives empty output.
        """
        with_signatures = df.withColumns(
            {
                f"{name}_signatures": self.signatures(name)
                for name in (text_col, *other_cols)
            }
        )
        reference = col(f"{text_col}_signatures")
        return with_signatures.withColumns(
            {
                f"{name}_likeness": pruned_jaccard(
                    reference, col(f"{name}_signatures"), floor
                )
                for name in other_cols
            }
        )


def format_fingerprint(signatures: Column | str) -> Column:
    """Format a fingerprint as a space-separated string of hexadecimal signatures."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def _hash_signature(*parts: Column) -> Column:
    return shiftrightunsigned(xxhash64(*parts), 64 - _SIGNATURE_BITS)


def length_partition(signatures: Column, threshold: float) -> Column:
    """Bucket set sizes geometrically so that pairs meeting the threshold are in the same or adjacent partitions."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    return F.floor(ln(F.size(signatures)) / (0.001 - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, floor: float) -> Column:
    """Return the Jaccard similarity, or short-circuit to 0 if the fingerprint sizes alone put it below ``floor``."""
    sizes = F.size(left), F.size(right)
    is_adjacent = (
        F.abs(length_partition(left, floor) - length_partition(right, floor)) <= 1
    )
    is_candidate = is_adjacent & (
        least(*sizes) >= greatest(*sizes) * floor - _TOLERANCE
    )
    jaccard = _let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return when(is_candidate, jaccard).otherwise(0.0)


def find_matches(
    queries: DataFrame, corpus: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return ``query_id``, ``doc_id`` and ``likeness`` for all pairs whose Jaccard similarity meets the threshold.

    Both inputs need ``doc_id`` and ``signatures``; rows with a null in either are ignored, as are other columns.
    Corpus fingerprints are deduplicated, keeping the smallest id. The inverted index is partitioned by set size and
    prefix-filtered to each set's rarest signatures, using the shortest prefix that cannot miss a match.
    """
    queries, corpus = (
        df.select("doc_id", "signatures").dropna() for df in (queries, corpus)
    )
    queries = materialise(
        queries.distinct().withColumn("row", monotonically_increasing_id())
    )
    corpus = corpus.groupBy("signatures").agg(F.min("doc_id").alias("doc_id"))
    corpus = materialise(corpus.withColumn("row", monotonically_increasing_id()))
    counts = materialise(
        corpus.select(explode("signatures").alias("signature"))
        .groupBy("signature")
        .count()
    )

    def select_prefixes(df: DataFrame, id_col: str) -> DataFrame:
        size = F.size("signatures")
        partition = length_partition(col("signatures"), threshold)
        prefix_length = size - ceil(size * threshold - _TOLERANCE) + 1
        exploded = df.select("row", partition, prefix_length, explode("signatures"))
        exploded = exploded.toDF(id_col, "partition", "needed", "signature")
        rank = row_number().over(
            Window.partitionBy(id_col).orderBy("count", "signature")
        )
        ranked = join_lookup(exploded, counts, ["signature"], "left").withColumn(
            "place", rank
        )
        return ranked.filter(col("place") <= col("needed")).select(
            id_col, "partition", "signature"
        )

    probe_partitions = explode(sequence(col("partition") - 1, col("partition") + 1))
    probes = select_prefixes(queries, "query_row").withColumn(
        "partition", probe_partitions
    )
    candidates = (
        probes.join(select_prefixes(corpus, "row"), ["partition", "signature"])
        .select("query_row", "row")
        .distinct()
    )
    return (
        candidates.join(
            queries.toDF("query_id", "wanted", "query_row").hint("merge"), "query_row"
        )
        .join(corpus.hint("merge"), "row")
        .select(
            "query_id",
            "doc_id",
            pruned_jaccard(col("wanted"), col("signatures"), threshold).alias(
                "likeness"
            ),
        )
        .filter(col("likeness") >= threshold)
    )
