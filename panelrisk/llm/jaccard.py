"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Every edge (matching pair) is found by filter-and-verify: a block of documents is indexed in an R-tree of count
vectors, each probe traverses the tree, pruning by the overlap bound, and candidates are verified on their shingle sets.

A corpus does not fit in one tree, and probing every tree would be quadratic, so Spark routes probes with full recall:

1. Exact duplicates are reduced to one representative. Those with too many singleton shingles to match are pruned.
2. Each remaining document is assigned to a bounded-size block by its rarest shared shingle, and probes that tree.
3. It also probes the tree of any other block that contains one of its prefix (rarest) shingles.

When only clusters are needed, pairs already known to be connected are skipped, both within a task and during routing.
The cost of a near-duplicate cluster is then linear in its size, even though almost all of its pairs match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelrisk.functions.sql import quote
from panelrisk.llm.components import connected_components
from panelrisk.llm.frames import shuffle_partitions, cogroup_blocks
from panelrisk.llm.rtree import CountTree, count_vectors, meets_threshold
from panelrisk.llm.shingles import (
    count_singleton_shingles,
    prefix_filter_shingles,
    shingle_count,
    shingle_sets,
)
from panelrisk.operators.skew import join_lookup, join_narrow
from panelrisk.session import materialise

_EDGE_SCHEMA = pa.schema(
    dict.fromkeys(("left_id", "right_id", "n_shared", "n_either"), pa.int64())
)
# A document uses one block slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents (``doc_id``, ``text``) whose shingle sets meet a Jaccard similarity threshold.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text with
    fewer than ``width`` words is a single shingle. Null or blank texts never match, and texts are never truncated.
    Rows with a null id and extra columns are ignored. Rows with the same id count as one document, represented
    by the text with the most shingles. Empty input produces empty output.

    Args:
        block_places: Approximate number of typical-length documents per tree. Does not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    block_places: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs at least one word."
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster."""
        index = _Index(docs, self)
        # Within a block, every edge already points to the smallest id in its cluster.
        assignments = _update_labels(
            index.places,
            index.search_at_home(merging=True).toDF("root", "node", "_", "__"),
        )
        routes = index.routes
        # Merge clusters that span blocks with a few initial probes, to avoid shuffling all of their members.
        for plan_probes in (_initial_probes, _remaining_probes):
            routes = _cross_cluster_routes(
                join_narrow(
                    routes.select(*index.routes.columns), assignments, ["doc_id"]
                )
            )
            probes = materialise(plan_probes(routes))
            if probes.count():
                candidates = assignments.join(routes, "doc_id", "left_semi")
                edges = index.search_away(candidates, probes, merging=True)
                assignments = _update_labels(
                    assignments,
                    connected_components(edges.select("left_id", "right_id")),
                )
        return index.expand(assignments.select("doc_id", "label"), "component_id")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all edges between distinct texts, and a membership table mapping documents to those texts.

        Each edge has ``left_id`` < ``right_id``, the intersection size ``n_shared`` and the union size ``n_either``.
        Membership rows have ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same text.
        """
        index = _Index(docs, self)
        routes = join_narrow(index.routes, index.places, ["doc_id"])
        probes = _build_probes(routes, routes, col("guest.block") < col("host.block"))
        cross_block_edges = index.search_away(
            index.places, materialise(probes), merging=False
        )
        membership = index.expand(
            index.places.select("doc_id", "label"), "representative"
        )
        return index.search_at_home(merging=False).union(cross_block_edges), membership

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each cluster, with all its columns. Rows with a null id are kept."""
        drop_ids = (
            self.classes(docs)
            .where(col("doc_id") != col("component_id"))
            .select("doc_id")
        )
        duplicate_ids = (
            docs.where(col("doc_id").isNotNull())
            .groupBy("doc_id")
            .count()
            .where(col("count") > 1)
        )
        drop_ids = materialise(drop_ids)
        duplicate_ids = materialise(duplicate_ids.select("doc_id"))
        result = join_narrow(docs, drop_ids, ["doc_id"], "left_anti")
        if duplicate_ids.count():
            deduplicated = join_narrow(
                result, duplicate_ids, ["doc_id"], "left_semi"
            ).dropDuplicates(["doc_id"])
            result = join_narrow(
                result, duplicate_ids, ["doc_id"], "left_anti"
            ).unionByName(deduplicated)
        return result.select(*map(quote, docs.columns))

    def search_block(
        self, build_side: pa.Table, probe_side: pa.Table | None, merging: bool
    ) -> pa.Table:
        """Index ``build_side`` and probe it with ``probe_side``, or with itself if ``probe_side`` is None.

        Input rows have ``text`` and ``label``, and output edges connect labels. With ``merging``, each merged label
        gets a single edge to the smallest label in its component, with null intersection and union sizes.
        """
        sides = [build_side] if probe_side is None else [build_side, probe_side]
        sets = [
            shingles
            for side in sides
            for shingles in shingle_sets(side["text"], self.width)
        ]
        input_labels = np.concatenate([side["label"].to_numpy() for side in sides])
        labels, edges = input_labels.copy(), []
        for pair, intersection_size, union_size in self._verified(
            sets, labels, len(build_side)
        ):
            left, right = sorted(labels[pair].tolist())
            if merging:
                labels[labels == right] = left
            else:
                edges.append((left, right, intersection_size, union_size))
        edges += {
            (new, old, None, None)
            for new, old in zip(labels.tolist(), input_labels.tolist())
            if new != old
        }
        return pa.Table.from_pylist(
            [dict(zip(_EDGE_SCHEMA.names, edge)) for edge in edges], _EDGE_SCHEMA
        )

    def _verified(
        self, sets: list[np.ndarray], labels: np.ndarray, n_indexed: int
    ) -> Iterator[tuple[list, int, int]]:
        """Yield matching pairs whose current labels differ. Sets after the first ``n_indexed`` are the probes."""
        vectors, ratio = count_vectors(sets), self.ratio
        probe_offset = n_indexed if n_indexed < len(sets) else 0

        def should_compare(member: int, probes: np.ndarray) -> np.ndarray:
            return (probes + probe_offset > member) & (
                labels[probes + probe_offset] != labels[member]
            )

        for member, probes in CountTree(vectors[:n_indexed]).candidates(
            vectors[probe_offset:], ratio, should_compare
        ):
            for probe in probes + probe_offset:
                if labels[probe] != labels[member]:
                    intersection_size = len(
                        np.intersect1d(sets[member], sets[probe], assume_unique=True)
                    )
                    union_size = (
                        len(sets[member]) + len(sets[probe]) - intersection_size
                    )
                    if meets_threshold(intersection_size, union_size, ratio):
                        yield [member, probe], intersection_size, union_size


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


class _Index:
    """Index of candidate documents: their ``texts``, prefix shingles (``routes``) and block assignments (``places``)."""

    def __init__(self, docs: DataFrame, join: JaccardJoin) -> None:
        self._join = join
        docs = docs.select(col("doc_id").cast("long"), "text").where(
            col("doc_id").isNotNull()
        )
        version = struct(
            shingle_count("text", join.width).alias("size"),
            _text_digest().alias("digest"),
        )
        self._documents = materialise(
            docs.select("doc_id", version.alias("version"))
            .groupBy("doc_id")
            .agg(F.max("version").alias("version"), count("*").alias("rows"))
            .select("doc_id", "version.*", "rows")
        )
        self._distinct = materialise(
            self._documents.where(col("size") > 0)
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("doc_id"), F.sum("rows").alias("rows"))
        )
        candidates = self._linkable(docs)
        texts = join_narrow(docs, candidates, ["doc_id"]).where(
            col("digest") == _text_digest()
        )
        self.texts = materialise(
            texts.select("doc_id", "text").dropDuplicates(["doc_id"])
        )
        n_shingles = candidates.agg(F.sum("size")).first()[0] or 0
        self.routes = materialise(
            prefix_filter_shingles(self.texts, join.width, join.ratio, n_shingles)
        )
        self.places = materialise(self._place())

    def _linkable(self, docs: DataFrame) -> DataFrame:
        """Return the representatives that may share enough shingles to meet the threshold."""
        numerator, denominator = self._join.ratio.as_integer_ratio()
        n_shingles = (
            self._documents.agg(F.sum(col("size") * col("rows"))).first()[0] or 0
        )
        # Checking twice the disqualifying fraction is enough to prune documents with 50% singleton shingles.
        singletons = count_singleton_shingles(
            docs, self._join.width, min(1.0, 2 * (1 - self._join.threshold)), n_shingles
        )
        # Singleton counts are keyed by id, so they are unreliable for duplicate ids.
        max_overlap = col("size") - coalesce(
            when(col("rows") == 1, col("lone")), lit(0)
        )
        candidates = self._distinct.join(singletons, "doc_id", "left").where(
            max_overlap * denominator >= col("size") * numerator
        )
        return materialise(candidates.select("doc_id", "digest", "size"))

    def _place(self) -> DataFrame:
        """Assign documents to blocks by their rarest shingle, salting keys that exceed the block capacity."""
        capacity = self._join.block_places
        blocking_keys = self.routes.groupBy("doc_id").agg(
            max_by("shingle", "reach").alias("home"),
            ceil(F.max("size") / _SHINGLES_PER_SLOT).alias("places"),
        )
        blocking_keys = materialise(blocking_keys)
        n_slots = blocking_keys.agg(F.sum("places")).first()[0] or 0
        n_blocks = max(
            shuffle_partitions(blocking_keys.sparkSession),
            math.ceil(n_slots / capacity),
        )
        hot_keys = (
            blocking_keys.groupBy("home")
            .agg(F.sum("places").alias("needed"))
            .where(col("needed") > capacity)
        )
        salt = pmod(xxhash64("doc_id"), ceil(col("needed") / capacity))
        block = pmod(xxhash64("home", salt), lit(n_blocks))
        joined = join_lookup(
            blocking_keys, hot_keys, ["home"], "left", frequency="needed"
        )
        return joined.select(
            "doc_id", block.alias("block"), col("doc_id").alias("label")
        )

    def _with_text(self, df: DataFrame) -> DataFrame:
        return join_narrow(self.texts, df, ["doc_id"])

    def search_at_home(self, merging: bool) -> DataFrame:
        join = self._join
        blocks = self._with_text(self.places).groupBy("block")
        return blocks.applyInArrow(
            lambda block: join.search_block(block, None, merging),
            from_arrow_schema(_EDGE_SCHEMA),
        )

    def search_away(
        self, candidates: DataFrame, probes: DataFrame, merging: bool
    ) -> DataFrame:
        """Run cross-block probes, shuffling only the texts of ``candidates``, which must include every probe."""
        join = self._join

        def search(build_side: pa.Table, probe_side: pa.Table) -> pa.Table:
            return join.search_block(build_side, probe_side, merging)

        build_side = materialise(self._with_text(materialise(candidates)))
        probe_side = join_narrow(
            build_side.select("doc_id", "text"), probes, ["doc_id"]
        )
        return cogroup_blocks(
            build_side, probe_side, "doc_id", join.block_places, search, _EDGE_SCHEMA
        )

    def expand(self, labels: DataFrame, output_col: str) -> DataFrame:
        """Propagate each representative's label to all documents with the same text, falling back to its id."""
        digest_labels = (
            self._distinct.join(labels, "doc_id", "left")
            .where((col("rows") > 1) | (col("label") != col("doc_id")))
            .select(
                "digest",
                coalesce("label", "doc_id").alias("label"),
                col("rows").alias("copies"),
            )
        )
        documents = self._documents.withColumn(
            "digest", when(col("size") > 0, col("digest"))
        )
        labelled = join_lookup(
            documents,
            materialise(digest_labels),
            ["digest"],
            "left",
            frequency="copies",
        )
        return labelled.select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("label", "doc_id").alias(output_col),
        )


def _update_labels(assignments: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_lookup(
        assignments,
        materialise(roots.select(col("node").alias("label"), "root")),
        ["label"],
        "left",
    )
    return materialise(
        joined.select("doc_id", "block", coalesce("root", "label").alias("label"))
    )


def _cross_cluster_routes(routes: DataFrame) -> DataFrame:
    """Return routes that could still connect different clusters, adding ``lead``, the largest cluster per shingle."""
    cluster_stats = routes.groupBy("shingle", "label").agg(
        count("*").alias("members"),
        F.min("block").alias("block"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        F.max(struct("members", "label", "block")).alias("lead"),
        F.sum("members").alias("members"),
        F.min("smallest").alias("smallest"),
        F.max("farthest").alias("farthest"),
    )
    shingle_stats = materialise(
        shingle_stats.where(col("lead.members") < col("members"))
    )
    candidate_routes = join_lookup(
        routes, shingle_stats, ["shingle"], frequency="members"
    ).where(_passes_size_filter())
    return materialise(candidate_routes.select(*routes.columns, "lead"))


def _passes_size_filter() -> Column:
    return (col("reach") >= col("smallest")) & (col("size") <= col("farthest"))


def _non_leading_routes(contested: DataFrame) -> DataFrame:
    """Exclude each shingle's largest cluster; probes from the other clusters already cover every cluster pair."""
    return contested.where(col("label") != col("lead.label"))


def _initial_probes(contested: DataFrame) -> DataFrame:
    """For each shingle, probe one block of the largest cluster with one member of every other cluster."""
    grouped = _non_leading_routes(contested).groupBy(
        "shingle", "label", col("lead.block").alias("block")
    )
    return (
        grouped.agg(max_by("doc_id", "reach").alias("doc_id"))
        .select("doc_id", "block", "label")
        .distinct()
    )


def _remaining_probes(contested: DataFrame) -> DataFrame:
    return _build_probes(
        _non_leading_routes(contested),
        contested,
        col("guest.block") != col("host.block"),
    )


def _build_probes(
    probe_routes: DataFrame, routes: DataFrame, block_filter: Column
) -> DataFrame:
    """Route each probe to the blocks where another cluster shares one of its shingles and passes the size filter."""
    block_stats = routes.groupBy("shingle", "block").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    joined = probe_routes.alias("guest").join(block_stats.alias("host"), "shingle")
    is_candidate = (
        block_filter
        & _passes_size_filter()
        & ~col("label").eqNullSafe(col("only_label"))
    )
    return joined.where(is_candidate).select("doc_id", "host.block", "label").distinct()
