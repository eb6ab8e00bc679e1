"""Test approximate nearest neighbour recall against brute-force search."""

import math

import numpy as np
import pytest

from panelrisk.llm import jobs
from panelrisk.llm.kdtree import KdTree
from panelrisk.llm.neighbours import NeighbourSearch, chi_square_quantile
from panelrisk.sources.tables import create_small_dataframe

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_recall(neighbours, vectors: np.ndarray, query_step: int) -> float:
    """Return recall@10 and assert that each query has ten ranked, exact distances. Vector IDs must be row indices."""
    hits = []
    for query_id in range(0, len(vectors), query_step):
        rows = neighbours[neighbours["query_id"] == query_id].sort_values(
            ["score", "vec_id"]
        )
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert list(rows["rank"]) == list(range(1, 11))
        np.testing.assert_allclose(rows["score"], distances[rows["vec_id"]], rtol=1e-12)
        hits.append(np.isin(np.argsort(distances, kind="stable")[:10], rows["vec_id"]))
    return np.mean(hits)


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (2, 12)] == pytest.approx(
        [5.9915, 21.0261], abs=1e-4
    )


def test_kd_tree_orders_points_by_distance_and_finds_all_cells_within_radius():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KdTree(points, 16)
    sq_distances = np.square(points - points[0]).sum(axis=1)
    assert list(
        np.concatenate([rows for rows, _ in tree.nearest_first(points[0])])
    ) == list(np.argsort(sq_distances))
    cell_by_row = {row: cell for cell, rows in tree.cells(points) for row in rows}
    probed_cells = {cell for cell, _ in tree.cells(points[:1], np.array([0.5]))}
    assert (
        {cell_by_row[row] for row in np.flatnonzero(sq_distances <= 0.5)}
        <= probed_cells
        < set(cell_by_row.values())
    )


@pytest.mark.job(jobs.nearest_embeddings, "medium", query_step=20)
def test_recall_on_sample_embeddings(run):
    vectors = np.stack(
        run.source("embeddings").sort_values("vec_id")["embedding"]
    ).astype(float)
    assert compute_recall(run.rows, vectors, 20) >= 0.9


def test_recall_across_blocks_with_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = 5 * rng.normal(size=(12, 32))[rng.integers(12, size=3_000)] + rng.normal(
        size=(3_000, 32)
    )
    vectors[::3] = vectors[0]
    vectors_df = create_small_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    neighbours = (
        NeighbourSearch(block_rows=64)
        .search(vectors_df.where("vec_id % 20 = 0"), vectors_df)
        .toPandas()
    )
    assert compute_recall(neighbours, vectors, 20) >= 0.95
    assert list(
        neighbours.query("query_id == 60").sort_values("rank")["vec_id"]
    ) == list(range(0, 30, 3))


def test_identical_vectors_return_smallest_ids_despite_duplicate_rows(strained):
    duplicates = [(vec_id, [1.0, 1.0]) for vec_id in range(50)]
    vectors_df = create_small_dataframe(
        strained, [*duplicates * 3, (99, [1.0, 3.0])], SCHEMA
    )
    neighbours = (
        NeighbourSearch(k=3)
        .search(vectors_df.where("vec_id IN (0, 40, 99)"), vectors_df)
        .toPandas()
        .sort_values("rank")
    )
    assert neighbours.groupby("query_id")["vec_id"].agg(list).to_dict() == {
        0: [1, 2, 3],
        40: [0, 1, 2],
        99: [0, 1, 2],
    }


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [
        (10, [1.0, 1.0]),
        (12, [1.0, 2.0]),
        (11, [2.0, 1.0]),
        (11, [2.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = create_small_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
    ).selectExpr("*", "'clash' AS radius")
    neighbours_df = NeighbourSearch().search(
        vectors_df.where("vec_id <= 11"), vectors_df
    )
    assert sorted(neighbours_df.collect()) == [
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (11, 1, 10, 1),
        (11, 2, 12, math.sqrt(2)),
    ]
    assert NeighbourSearch().search(vectors_df, vectors_df.limit(0)).collect() == []
    assert NeighbourSearch().search(vectors_df.limit(0), vectors_df).collect() == []
