"""Tests the k-means tree nearest-neighbor search against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import make_df, rows_of
from tests.llm.helpers import read_sample_rows, with_conflicting_columns
from trigraph.llm import queries
from trigraph.llm.kmeans_tree import KMeansTree
from trigraph.llm.neighbors import VectorIndex, nearest_neighbors


def make_vectors_df(spark, rows):
    return make_df(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbors(rows, query_id, k):
    query = dict(rows)[query_id]
    return sorted(
        (math.dist(query, vector), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    )[:k]


def compute_recall(result_df, rows, k):
    neighbors_by_query = defaultdict(list)
    vectors = dict(rows)
    for query_id, rank, vec_id, score, *_ in rows_of(result_df):
        neighbors_by_query[query_id].append((score, vec_id))
        assert rank == len(neighbors_by_query[query_id])
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert all(
        len(neighbors) == k and neighbors == sorted(neighbors)
        for neighbors in neighbors_by_query.values()
    )
    hits = [
        {vec_id for _, vec_id in neighbors}
        & {x for _, x in brute_force_neighbors(rows, query, k)}
        for query, neighbors in neighbors_by_query.items()
    ]
    return sum(map(len, hits)) / (k * len(neighbors_by_query))


def test_best_bins_starts_at_assigned_leaf_and_visits_every_leaf():
    points = np.random.default_rng(0).normal(size=(500, 4))
    tree = KMeansTree.fit(points, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    for point, leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == leaves


def test_recall_calibrated_on_sample_holds_for_all_queries(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 8))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.5, (3000, 8)
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = VectorIndex.build(vectors_df, sample_values=8000)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    calibration = index.calibrate(queries_df, k=10, recall=0.96, probes=50)
    assert (
        sum(index.leaf_sizes.values()) == 3000
        and calibration.visits < len(index.leaf_sizes) / 3
    )
    assert (
        compute_recall(index.search(queries_df, 10, calibration.visits), rows, 10)
        >= 0.9
    )


def test_heavily_duplicated_vectors_are_tiled_and_ties_break_by_id(spark):
    points = np.random.default_rng(2).normal(size=(1500, 3))
    points[::3] = [1e4, 1, 1]
    rows = list(enumerate(points.tolist()))
    result_df = VectorIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows[:900]), k=3, visits=10_000
    )
    assert compute_recall(result_df, rows, 3) == 1


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 3.0]), (3, [1.0, -3.0])]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(
            spark,
            [
                *valid_rows,
                *valid_rows,
                (None, [1.0, 1.0]),
                *enumerate(invalid_embeddings, 10),
            ],
        )
    )
    assert [
        row[:4]
        for row in rows_of(
            nearest_neighbors(vectors_df, vectors_df.filter("vec_id != 3"))
        )
    ] == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 6.0),
    ]


def test_empty_tables(spark):
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbors(single_row_df.limit(0), single_row_df).count()
        == nearest_neighbors(single_row_df, single_row_df.limit(0)).count()
        == 0
    )


def test_job_recall_is_at_least_90_percent(spark, larger_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(larger_dir, "embeddings")
    ]
    result_df = queries.embedding_neighbors(spark, larger_dir)
    assert result_df.count() == 10 * sum(vec_id % 100 == 0 for vec_id, _ in rows)
    assert compute_recall(result_df, rows, 10) >= 0.9
