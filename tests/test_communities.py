"""Tests for connected components, communities, shards and rankings."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest

from tests.brute_force import SmallGraph
from tests.helpers import clique, make_graph, rows_of
from trigraph.operators import communities, components, ranking


def expected_component_counts(reference):
    labels = reference.components()
    vertex_counts = Counter(labels.values())
    edge_counts, triangle_counts = (
        Counter(labels[group[0]] for group in groups)
        for groups in (reference.edges, reference.triangles)
    )
    return sorted(
        (label, vertex_counts[label], edge_counts[label], triangle_counts[label])
        for label in vertex_counts
    )


def expected_structural_roles(reference):
    similarity_graph = SmallGraph(
        (u, v)
        for (u, v), support in reference.support.items()
        if 4 * (support + 2) ** 2
        >= (reference.degree[u] + 1) * (reference.degree[v] + 1)
    )
    cores = {
        vertex for vertex, degree in similarity_graph.degree.items() if degree >= 3
    }
    core_subgraph = SmallGraph(
        edge for edge in similarity_graph.edges if set(edge) <= cores
    )
    cluster_by_core = {core: core for core in cores} | core_subgraph.components()
    roles = dict.fromkeys(reference.degree, ("unassigned", None))
    for vertex, neighbors in similarity_graph.around.items():
        if vertex in cores:
            roles[vertex] = ("core", cluster_by_core[vertex])
        elif neighbors & cores:
            roles[vertex] = (
                "border",
                min(cluster_by_core[core] for core in neighbors & cores),
            )
    return sorted((vertex, *role) for vertex, role in roles.items())


def intra_partition_triangles(reference, partition_by_vertex):
    return [
        triangle
        for triangle in reference.triangles
        if len({partition_by_vertex[vertex] for vertex in triangle}) == 1
    ]


def test_component_counts_with_multiple_contraction_rounds(
    spark, tight_limits, tangled_truth
):
    edges = [*tangled_truth.edges, *pairwise(range(1000, 1080))]
    assert rows_of(
        components.component_triangle_counts(make_graph(spark, edges))
    ) == expected_component_counts(SmallGraph(edges))


def test_shared_vertex_does_not_merge_triangle_communities(spark):
    left, right = clique([1, 2, 3]), clique([3, 4, 5])
    result_df = communities.triangle_communities(
        make_graph(spark, [*left, *right, (5, 6)])
    )
    assert rows_of(result_df) == [(*edge, 1, 2) for edge in left] + [
        (*edge, 3, 4) for edge in right
    ]


def test_structural_clusters_with_shuffle_plan(tight_limits, tangled, tangled_truth):
    assert rows_of(
        communities.structural_clusters(tangled)
    ) == expected_structural_roles(tangled_truth)


def test_recovers_planted_communities_despite_hub_and_bridges(spark, tight_limits):
    planted_groups = [range(start, start + 6) for start in range(0, 200, 10)]
    hub, leaf = 1000, 2000
    edges = [edge for group in planted_groups for edge in clique([*group, hub])]
    edges += [(first[0], second[1]) for first, second in pairwise(planted_groups)] + [
        (leaf, 3)
    ]
    labels = dict(
        communities.cohesive_communities(make_graph(spark, edges))
        .select("vertex", "community")
        .collect()
    )
    del labels[hub]
    assert labels == {
        vertex: group[0] for group in planted_groups for vertex in group
    } | {leaf: leaf}


def test_pagerank_with_split_hubs(tight_limits, tangled, tangled_truth):
    weighted_degree = {
        vertex: 2 * count for vertex, count in tangled_truth.triangles_at.items()
    }
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(5):
        contributions = {x: scores[x] / weighted_degree[x] for x in weighted_degree}
        scores = {
            x: 0.15 / len(weighted_degree)
            + 0.85
            * sum(
                contributions.get(y, 0) * len(tangled_truth.common(x, y))
                for y in tangled_truth.around[x]
            )
            for x in weighted_degree
        }
    assert dict(
        ranking.triangle_pagerank(tangled, iterations=5).collect()
    ) == pytest.approx(scores)


def test_top_vertices_with_shuffle_plan(tight_limits, tangled, tangled_truth):
    ranked = sorted(
        tangled_truth.triangles_at,
        key=lambda vertex: (-tangled_truth.triangles_at[vertex], vertex),
    )
    remaining, expected = tangled_truth.triangles, []
    for rank, vertex in enumerate(ranked[:20], 1):
        remaining = {triangle for triangle in remaining if vertex not in triangle}
        expected.append(
            (rank, vertex, tangled_truth.triangles_at[vertex], len(remaining))
        )
    assert rows_of(ranking.top_triangle_vertices(tangled, size=20)) == expected
