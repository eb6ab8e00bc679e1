"""Approximate nearest neighbour search using stable projections and a kd-tree (SRS; Sun et al., 2014).

Vectors are projected onto a few random Gaussian directions. For any data distribution, the squared projected distance
is the true squared distance times a chi-square variable. The search therefore scans candidates by projected distance,
computes their exact distances, and stops once it is unlikely to have missed a vector closer than the k-th best.

The top levels of the kd-tree are fitted on a sample and partition the projections into cells, which Spark distributes.
The lower levels are built from all rows in a cell. Each query probes its own cell first, then any cells that the same
test cannot prune. On data with no structure, most cells are probed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    when,
    xxhash64,
)

from panelrisk.llm.frames import cogroup_blocks
from panelrisk.llm.kdtree import KdTree
from panelrisk.operators.skew import join_lookup
from panelrisk.session import materialise

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_LEAF_SIZE = 512
_SAMPLES_PER_CELL = 32


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the quantile by bisection on the CDF, which is a finite sum for even degrees of freedom."""
    low, high = 0.0, 100.0 * dof
    for _ in range(100):
        half_mid = (low + high) / 4
        upper_tail = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high)
            if 1 - upper_tail < probability
            else (low, 2 * half_mid)
        )
    return high


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return df.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each query's ``k`` nearest candidates by Euclidean distance.

    Args:
        confidence: Minimum probability of finding each true neighbour.
        projections: Number of random directions. Must be even.
        block_rows: Approximate number of candidates indexed per task, and the query batch size.
        max_sample: Maximum number of rows sampled to fit the top-level tree. Affects partition balance, not recall.
    """

    k: int = 10
    confidence: float = 0.97
    projections: int = 12
    block_rows: int = 8192
    max_sample: int = 262_144
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.k < 1
            or self.projections < 2
            or self.projections % 2
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "k must be positive, the projections even in number, and the confidence within (0, 1)."
            )

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact distance ``score``, breaking ties by smaller id.

        Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id.
        Rows are dropped if the id is null, or if the vector is null, all zeros, contains a null or non-finite value, or
        does not have the most common candidate dimension. Repeated ids are deduplicated, keeping the smallest distance.
        The result is empty if either input is empty.
        """
        candidates = materialise(_filter_valid_embeddings(candidates))
        dim_counts = candidates.groupBy(size("embedding").alias("length")).count()
        dim, num_rows = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
        if not num_rows:
            return self._ranked(
                candidates.sparkSession.createDataFrame(_NEIGHBOUR_SCHEMA.empty_table())
            )
        candidates, queries = (
            df.filter(size("embedding") == dim)
            for df in (candidates, _filter_valid_embeddings(queries))
        )
        candidates = self._with_copies_merged(candidates)
        index = _Index(
            self,
            np.random.default_rng(self.seed).standard_normal((dim, self.projections)),
        )
        top_tree = index.fit_top(candidates, candidates.count())

        # Split oversized cells, whose size the sample underestimated, into several blocks.
        routed_candidates = materialise(index.route(candidates, top_tree))
        cells = (
            routed_candidates.groupBy("cell")
            .count()
            .withColumn("parts", ceil(col("count") / self.block_rows))
        )
        cells = materialise(cells)

        def assign_blocks(routed: DataFrame, replicate: bool) -> DataFrame:
            hashed_part = array(pmod(F.hash("vec_id"), "parts"))
            all_parts = sequence(lit(0), col("parts") - 1)
            salted = join_lookup(routed, cells, ["cell"], frequency="count")
            salted = salted.withColumn(
                "part", explode(all_parts if replicate else hashed_part)
            )
            return salted.select(
                *routed.columns, (shiftleft("cell", 32) + col("part")).alias("block")
            ).drop("cell")

        candidate_blocks = assign_blocks(routed_candidates, replicate=False)
        initial_probes = materialise(
            assign_blocks(index.route(queries, top_tree), replicate=False)
        )
        initial_matches = materialise(
            index.visit(
                candidate_blocks, initial_probes.withColumn("radius", lit(math.inf))
            )
        )

        radii = (
            self._ranked(initial_matches)
            .filter(col("rank") == self.k)
            .select("query_id", "score")
            .toDF("vec_id", "radius")
        )
        probed_blocks = initial_probes.groupBy("vec_id").agg(
            when(count("*") == 1, F.min("block")).alias("home")
        )
        bounded_queries = (
            queries.join(radii, "vec_id", "left")
            .join(probed_blocks, "vec_id", "left")
            .fillna(math.inf, ["radius"])
        )
        remaining_probes = assign_blocks(
            index.route(bounded_queries, top_tree), replicate=True
        ).filter(~col("block").eqNullSafe(col("home")))
        return self._ranked(
            initial_matches.union(index.visit(candidate_blocks, remaining_probes))
        )

    def _with_copies_merged(self, candidates: DataFrame) -> DataFrame:
        """Keep only the k + 1 smallest ids in each group of duplicate vectors.

        Ties are broken by id, so no query could return the others. This keeps search cost independent of group size.
        """
        hashed = candidates.withColumn("hash", xxhash64("embedding"))
        hot_keys = materialise(
            hashed.groupBy("hash").count().filter(col("count") > self.k + 1)
        )
        if hot_keys.isEmpty():
            return candidates
        joined = join_lookup(hashed, hot_keys, ["hash"], "left", frequency="count")
        is_hot_key = col("count").isNotNull()
        duplicates, others = (
            joined.filter(condition).select(*candidates.columns)
            for condition in (is_hot_key, ~is_hot_key)
        )
        # Spark applies the window limit per task before the shuffle, so no whole group is sent to one task.
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        representatives = (
            duplicates.distinct()
            .withColumn("place", row_number)
            .filter(col("place") <= self.k + 1)
            .drop("place")
        )
        return others.union(materialise(representatives))

    def _ranked(self, matches: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        deduplicated = (
            matches.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
        )
        return deduplicated.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= self.k)


class _Index:
    """Random projection index that partitions, routes and searches vectors."""

    def __init__(self, settings: NeighbourSearch, directions: np.ndarray) -> None:
        self._settings = settings
        self._directions = directions
        self._quantile = chi_square_quantile(settings.confidence, settings.projections)

    def _project(self, vectors: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum rounds identically regardless of row position, so duplicates stay at distance 0.
        return np.einsum("ij,jk->ik", vectors, self._directions)

    def fit_top(self, candidates: DataFrame, num_rows: int) -> KdTree:
        """Fit the top-level kd-tree on a hash-based sample, with each leaf covering about one block of rows."""
        settings = self._settings
        sample_size = min(
            num_rows,
            settings.max_sample,
            _SAMPLES_PER_CELL * math.ceil(num_rows / settings.block_rows),
        )
        sample_key = pmod(xxhash64(lit(settings.seed), "vec_id"), lit(num_rows))
        sample = (
            candidates.filter(sample_key < 2 * sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
        )

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch(
                    {"point": list(self._project(_to_matrix(batch["embedding"])))}
                )

        projected = sample.mapInArrow(project_batches, "point array<double>").toArrow()[
            "point"
        ]
        points = (
            _to_matrix(projected)
            if len(projected)
            else np.zeros((1, settings.projections))
        )
        return KdTree(points, max(1, len(points) * settings.block_rows // num_rows))

    def route(self, df: DataFrame, top_tree: KdTree) -> DataFrame:
        """Add a ``cell`` column. Rows with a ``radius`` are replicated to all cells likely to hold a closer vector."""

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                max_sq_dist = (
                    self._quantile * batch["radius"].to_numpy() ** 2
                    if "radius" in batch.schema.names
                    else None
                )
                for cell, indices in top_tree.cells(
                    self._project(_to_matrix(batch["embedding"])), max_sq_dist
                ):
                    yield batch.take(indices).append_column(
                        "cell", pa.array(np.full(len(indices), cell))
                    )

        return df.mapInArrow(
            route_batches, df.withColumn("cell", lit(None).cast("long")).schema
        )

    def visit(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        return cogroup_blocks(
            candidates,
            queries,
            "vec_id",
            self._settings.block_rows,
            self._search_block,
            _NEIGHBOUR_SCHEMA,
        )

    def _search_block(self, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_matrix(candidates["embedding"])
        tree = KdTree(self._project(vectors), _LEAF_SIZE)
        query_vectors = _to_matrix(queries["embedding"])
        matches = []
        for query_id, radius, query, point in zip(
            queries["vec_id"].to_pylist(),
            queries["radius"].to_pylist(),
            query_vectors,
            self._project(query_vectors),
        ):
            top_k: dict[int, float] = {}
            for rows, projected_sq_dists in tree.nearest_first(point):
                if projected_sq_dists[0] > self._quantile * radius**2:
                    break
                scores = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
                is_match = (scores <= radius) & (ids[rows] != query_id)
                if is_match.any():
                    top_k = self._nearest(
                        [
                            *zip(top_k.values(), top_k),
                            *zip(scores[is_match].tolist(), ids[rows[is_match]]),
                        ]
                    )
                    radius = (
                        max(top_k.values())
                        if len(top_k) == self._settings.k
                        else radius
                    )
            matches += [
                {"query_id": query_id, "vec_id": vec_id, "score": score}
                for vec_id, score in top_k.items()
            ]
        return pa.Table.from_pylist(matches, _NEIGHBOUR_SCHEMA)

    def _nearest(self, scored_ids: list[tuple[float, int]]) -> dict[int, float]:
        top_k: dict[int, float] = {}
        for score, vec_id in sorted(scored_ids):
            if len(top_k) == self._settings.k:
                break
            top_k.setdefault(vec_id, score)
        return top_k
