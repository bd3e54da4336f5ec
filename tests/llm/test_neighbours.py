from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from threadlens.llm.kmeans_tree import KMeansTree
from threadlens.llm.neighbours import NeighbourIndex, find_nearest_neighbours


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_search_starts_at_assigned_leaf_and_visits_all_leaves():
    points = l2_normalize(np.random.default_rng(0).normal(size=(900, 8)))
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    for point, leaf in zip(points[:20], tree.leaves_of(points[:20])):
        visit_order = [leaf_id for leaf_id, _ in tree.best_bins_first(point)]
        assert (
            visit_order[0] == leaf
            and sorted(visit_order) == list(range(tree.leaf_count))
            and tree.leaf_count >= 90
        )


@pytest.mark.parametrize(("spread", "most_visited"), [(0.2, 0.15), (50.0, 1.0)])
def test_recall_against_brute_force(spark, spread, most_visited):
    """Clustered vectors need few leaf visits; calibration automatically widens the search for unclustered ones."""
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 24))[rng.integers(0, 60, 3000)] + rng.normal(
        0, spread, (3000, 24)
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries = vectors_df.filter("vec_id % 10 = 0")
    index = NeighbourIndex(
        vectors_df, sample_numbers=24 * 1500, branching=8, leaf_size=20, shard_rows=200
    )
    calibration = index.calibrate(queries, 5, 0.95, max_probes=100)
    actual = index.search(queries, 5, calibration.visits, block_queries=120).collect()

    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T - 9 * np.eye(3000)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 10)
        for vec_id in np.argsort(-similarities[query_id])[:5]
    }
    assert index.rows.count() == 3000 and len(actual) == len(expected)
    assert calibration.recall >= 0.95
    assert (
        calibration.visits < most_visited * index.rows.select("bin").distinct().count()
    )
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.93 * len(
        expected
    )
    assert all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id], abs=1e-14)
        for row in actual
    )


def test_ties_among_many_duplicate_vectors_resolve_to_smallest_ids(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    neighbours = NeighbourIndex(vectors_df, shard_rows=50).search(
        vectors_df.filter("vec_id IN (3, 600)"), 3, visits=1
    )
    ranked = [
        (row.query_id, row.vec_id)
        for row in neighbours.orderBy("query_id", "rank").collect()
    ]
    assert ranked == [(3, 0), (3, 6), (3, 9), (600, 0), (600, 3), (600, 6)]


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (3, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    cos_45 = 0.5**0.5
    expected = [
        (1, 1, 2, cos_45),
        (1, 2, 3, -1),
        (2, 1, 1, cos_45),
        (2, 2, 3, -cos_45),
        (3, 1, 2, -cos_45),
        (3, 2, 1, -1),
    ]
    assert np.allclose(
        sorted(find_nearest_neighbours(vectors_df, vectors_df).collect()), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])]])
def test_returns_no_neighbours_without_other_rows(spark, rows):
    assert (
        find_nearest_neighbours(
            table(spark, rows), table(spark, [(1, [1.0, 2.0]), (2, [1.0])])
        ).collect()
        == []
    )


def test_neighbours_have_same_dimension_as_query(spark):
    rng = np.random.default_rng(3)
    vectors = [
        rng.normal(size=3 if vec_id % 10 else 5).tolist() for vec_id in range(100)
    ]
    vectors_df = table(spark, enumerate(vectors))
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 2")
    ).collect()
    assert len(actual) == 10 and all(
        len(vectors[row.query_id]) == len(vectors[row.vec_id]) for row in actual
    )


def test_candidates_per_query_stay_bounded_when_data_exceeds_sample_size(spark):
    def estimate_candidates_per_query(num_vectors: int) -> float:
        rng = np.random.default_rng(num_vectors)
        vectors = rng.normal(size=(num_vectors // 20, 16)).repeat(
            20, axis=0
        ) + rng.normal(0, 0.05, (num_vectors, 16))
        vectors_df = table(spark, enumerate(vectors.tolist()))
        index = NeighbourIndex(
            vectors_df, sample_numbers=16 * 1000, branching=8, leaf_size=30
        )
        calibration = index.calibrate(vectors_df, 5, 0.9, max_probes=100)
        bin_sizes = [size for _, size in index.rows.groupBy("bin").count().collect()]
        assert (
            sum(bin_sizes) == num_vectors
            and max(bin_sizes) <= 60
            and calibration.recall >= 0.9
        )
        return calibration.visits * np.average(bin_sizes, weights=bin_sizes)

    assert estimate_candidates_per_query(10_000) < 1.5 * estimate_candidates_per_query(
        1000
    )
