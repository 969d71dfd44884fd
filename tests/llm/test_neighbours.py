import math
from collections import defaultdict

import numpy as np

from footfall.llm.kmeans_tree import KMeansTree
from footfall.llm.neighbours import build_index, calibrate, search
from tests.llm.support import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
ALL_LEAVES = 10**6


def exact_neighbours(rows, query_ids, k: int) -> dict:
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], float)
    expected = {}
    for query_id in query_ids:
        scores = np.cumsum(points * points[ids == query_id][0], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected[query_id] = [(ids[i], scores[i]) for i in top_k]
    return expected


def collect_neighbours(result_df) -> dict:
    neighbours = defaultdict(list)
    for row in sorted(result_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return dict(neighbours)


def recall(actual: dict, expected: dict) -> float:
    return np.mean(
        [
            len(set(actual[query_id]) & set(top_k)) / len(top_k)
            for query_id, top_k in expected.items()
        ]
    )


def test_traversal_visits_each_leaf_once_and_duplicates_share_a_leaf():
    points = np.vstack(
        [np.random.default_rng(1).normal(size=(500, 4)), np.full((300, 4), 0.1)]
    )
    tree = KMeansTree(points, 4, 10)
    leaves = tree.leaves_of(points)
    assert sorted(tree.best_bins(points[0])) == sorted(set(leaves))
    assert len(set(leaves)) > 50 and len(set(leaves[500:])) == 1


def test_calibrated_search_meets_target_recall_with_few_leaves(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.3, (4000, 12)
    )
    rows = list(enumerate((points * rng.uniform(0.5, 2, (4000, 1))).tolist()))
    vectors = table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors, sample_values=12 * 1500, leaf_points=12)
    queries = vectors.filter("vec_id % 20 = 0")
    calibration = calibrate(index, queries, 10, recall=0.92, trials=80)
    assert index.leaf_sizes.sum() == len(rows)
    assert (
        calibration.recall >= 0.92
        and calibration.visits < np.count_nonzero(index.leaf_sizes) / 4
    )
    actual = collect_neighbours(search(index, queries, 10, calibration.visits))
    assert recall(actual, exact_neighbours(rows, range(0, 4000, 20), 10)) >= 0.9


def test_exhaustive_search_is_exact_with_many_duplicate_vectors(
    spark, without_broadcasts
):
    points = np.random.default_rng(3).normal(size=(600, 9))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = table(spark, VECTORS_SCHEMA, rows)
    index = build_index(vectors, leaf_points=8)
    queries = vectors.filter("vec_id % 5 = 0")
    assert collect_neighbours(
        search(index, queries, 7, ALL_LEAVES, tile_rows=50)
    ) == exact_neighbours(rows, range(0, 600, 5), 7)
    assert {
        len(neighbours)
        for neighbours in collect_neighbours(search(index, queries, 30, 1)).values()
    } == {30}


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (-3, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors = with_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "vector", "leaf", "shard", "score", "rank"
    )
    index = build_index(vectors)
    actual = collect_neighbours(
        search(index, vectors, 20, calibrate(index, vectors, 20).visits)
    )
    assert actual == exact_neighbours(valid_rows, [1, 2, -3, 4], 20)
    assert actual[1] == [(-3, 2.0), (2, 2.0), (2, 2.0), (4, -1.0)]


def test_handles_empty_index(spark):
    index = build_index(table(spark, VECTORS_SCHEMA, []))
    queries = table(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert (
        search(index, queries, 5, calibrate(index, queries, 5).visits).collect() == []
    )
