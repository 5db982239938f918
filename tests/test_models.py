"""Tests for the ML models. Classifiers are evaluated on held-out labels."""

from __future__ import annotations

import statistics

import numpy as np
import pytest

from tests.brute_force import roc_auc
from tests.helpers import clique, make_graph, rows_of, make_table_df
from trigraph.operators import models
from trigraph.queries import models as jobs
from trigraph.sources.tables import read_table


def test_spam_scores_outperform_single_feature_baselines(
    spark, larger_dir, larger_truth
):
    labels = dict(
        models.spam_verdicts(read_table(spark, larger_dir, "vertex_labels")).collect()
    )
    rows = rows_of(jobs.spam_vertex_scores(spark, larger_dir))
    split_by_vertex = {vertex: "train" if vertex % 5 else "test" for vertex in labels}
    assert [row[:2] for row in rows] == [
        (x, split_by_vertex.get(x, "unlabeled")) for x in sorted(larger_truth.degree)
    ]
    assert all(0 <= score <= 1 for *_, score in rows)
    test_scores = {vertex: score for vertex, split, score in rows if split == "test"}
    model_auc = roc_auc((score, labels[x]) for x, score in test_scores.items())
    for feature in (
        larger_truth.degree.get,
        larger_truth.triangles_at.__getitem__,
        larger_truth.clustering,
    ):
        feature_auc = roc_auc((feature(x), labels[x]) for x in test_scores)
        assert model_auc > max(feature_auc, 1 - feature_auc)


def test_held_out_labels_do_not_leak_into_scores(spark, tangled):
    train_labels = [
        (vertex, int(vertex > 62)) for vertex in range(1, 120) if vertex % 5
    ]

    def compute_scores(held_out_label):
        labels_df = make_table_df(
            spark,
            "vertex_labels",
            train_labels + [(vertex, held_out_label) for vertex in range(0, 120, 5)],
        )
        return dict(
            models.spam_scores(tangled, labels_df).select("vertex", "score").collect()
        )

    assert compute_scores(0) == pytest.approx(compute_scores(1), abs=1e-9)


def test_link_scores_are_calibrated_and_outperform_common_neighbors(
    spark, larger_dir, larger_truth
):
    candidates_df = read_table(spark, larger_dir, "candidate_pairs")
    rows = (
        jobs.link_acceptance_scores(spark, larger_dir)
        .join(candidates_df, "pair_id")
        .collect()
    )
    assert len(rows) == candidates_df.filter("src != dst").count()
    train_rows, test_rows = (
        [row for row in rows if row.split == split] for split in ("train", "test")
    )
    assert abs(statistics.mean(row.score - row.accepted for row in train_rows)) < 0.01
    baseline_auc = roc_auc(
        (len(larger_truth.common(row.src, row.dst)), row.accepted) for row in test_rows
    )
    assert roc_auc((row.score, row.accepted) for row in test_rows) > baseline_auc
    pairs = [frozenset((row.src, row.dst)) for row in rows]
    assert len(set(zip(pairs, (row.score for row in rows)))) == len(set(pairs))


def test_single_class_training_set_scores_one_half(spark):
    rows = [
        (1, 1, 2, 1),
        (2, 2, 9, 1),
        (-5, 1, 3, 0),
        (6, 1, 3, 7),
        (7, 3, 1, None),
        (8, 4, 4, 0),
        (9, None, 1, 0),
    ]
    scored_df = models.link_acceptance_scores(
        make_graph(spark, clique([1, 2, 3])),
        make_table_df(spark, "candidate_pairs", rows),
    )
    expected_splits = [
        (-5, "test"),
        (1, "train"),
        (2, "train"),
        (6, "unlabeled"),
        (7, "unlabeled"),
    ]
    assert rows_of(scored_df) == [(*split, 0.5) for split in expected_splits]


def test_role_clusters_have_lower_inertia_than_degree_quantiles(
    spark, larger_dir, larger_truth
):
    role_by_vertex = dict(jobs.vertex_role_clusters(spark, larger_dir).collect())
    assert role_by_vertex.keys() == larger_truth.degree.keys()
    vertex_stats = sorted(
        (degree, larger_truth.triangles_at[x], x)
        for x, degree in larger_truth.degree.items()
    )
    features = np.array(
        [
            (np.log(degree), np.log1p(count), larger_truth.clustering(x))
            for degree, count, x in vertex_stats
        ]
    )
    roles = np.array([role_by_vertex[x] for *_, x in vertex_stats])
    centroids = np.array([features[roles == role].mean(axis=0) for role in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(features, 5)
    )
    assert ((features - centroids[roles]) ** 2).sum() < baseline_inertia
    assert (squared_distances.argmin(axis=1) == roles).mean() >= 0.98
    assert len(
        {(degree, count, role_by_vertex[x]) for degree, count, x in vertex_stats}
    ) == len({row[:2] for row in vertex_stats})


def test_many_leaf_vertices_form_single_role_cluster(spark):
    clique_edges = [
        edge for size in (3, 6, 20) for edge in clique(range(100 * size, 101 * size))
    ]
    roles_df = models.vertex_roles(
        make_graph(spark, [*clique_edges, *((0, -leaf) for leaf in range(1, 500))])
    )
    assert sorted(size for _, size in rows_of(roles_df.groupBy("role").count())) == [
        1,
        3,
        6,
        20,
        499,
    ]


def test_regular_graph_has_one_role_and_constant_anomaly_scores(spark):
    graph = make_graph(spark, clique(range(4)) + clique(range(4, 8)))
    assert {role for _, role in rows_of(models.vertex_roles(graph))} == {0}
    assert [row[3:] for row in rows_of(models.anomaly_scores(graph))] == [
        pytest.approx((4, 1))
    ] * 8
