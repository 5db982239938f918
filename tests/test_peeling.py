"""Tests for k-core, k-truss and densest subgraph, checked against a sequential peeling reference."""

from __future__ import annotations

from itertools import combinations, pairwise
from unittest.mock import Mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import SmallGraph
from tests.helpers import clique, make_graph, rows_of, session_settings
from trigraph.operators import _levels, peeling
from trigraph.operators._blocks import label_components, settle_levels
from trigraph.plans import limits

small_graphs = st.sets(st.sampled_from(clique(range(-3, 9))), min_size=1).map(
    SmallGraph
)


def expected_core_rows(reference):
    return sorted(
        (vertex, reference.degree[vertex], core)
        for vertex, core in reference.core_numbers.items()
    )


def flatten_edge_values(values_by_edge):
    return sorted((*edge, value) for edge, value in values_by_edge.items())


@settings(deadline=None)
@given(small_graphs)
def test_single_block_converges_to_core_numbers(reference):
    directed_edges = [
        (vertex, neighbor)
        for vertex, neighbors in reference.around.items()
        for neighbor in neighbors
    ]
    rows = [
        {
            "item": x,
            "partner1": y,
            "cap": min(reference.degree[x], reference.degree[y]),
            "weight": 1,
        }
        for x, y in directed_edges
    ]
    levels = settle_levels(pa.Table.from_pylist(rows)).to_pydict()
    assert dict(zip(levels["item"], levels["settled"])) == reference.core_numbers


@settings(deadline=None)
@given(small_graphs)
def test_single_block_labels_connected_components(reference):
    labels = label_components(
        pa.Table.from_pylist([{"u": u, "v": v} for u, v in reference.edges])
    ).to_pydict()
    assert dict(zip(labels["vertex"], labels["label"])) == reference.components()


def test_core_numbers_with_hubs_and_split_level_ranges(
    tight_limits, tangled, tangled_truth
):
    assert rows_of(peeling.core_numbers(tangled)) == expected_core_rows(tangled_truth)


def test_k_truss_with_hot_edge_and_split_level_ranges(
    tight_limits, tangled, tangled_truth
):
    assert rows_of(peeling.k_truss(tangled, k=5)) == flatten_edge_values(
        tangled_truth.k_truss(5).support
    )


def test_multi_block_truss_numbers_converge_without_reshuffling_triangles(
    tight_limits, tangled, tangled_truth, monkeypatch
):
    monkeypatch.setattr(
        _levels,
        "_settle",
        Mock(side_effect=AssertionError("a pass over all triangles")),
    )
    assert rows_of(peeling.truss_numbers(tangled)) == flatten_edge_values(
        tangled_truth.truss_numbers
    )


def test_oversized_hub_limits_global_passes_to_higher_cores(spark, monkeypatch):
    clique_edges = clique(range(-9, -1))
    edges = [
        *clique_edges,
        (-1, -2),
        *((-1, x) for x in range(400)),
        *((x, x + 1) for x in range(0, 300, 2)),
    ]
    original_open_groups = _levels._open_groups
    group_counts = []

    def open_groups_spy(items, groups, members):
        group_counts.append(groups.count())
        return original_open_groups(items, groups, members)

    monkeypatch.setattr(_levels, "_open_groups", open_groups_spy)
    with session_settings(
        spark, {limits.TASK_ROWS.key: "200", limits.BROADCAST_ROWS.key: "50"}
    ):
        assert rows_of(
            peeling.core_numbers(make_graph(spark, edges))
        ) == expected_core_rows(SmallGraph(edges))
    assert group_counts == [len(clique_edges) + 1]


def test_long_path_attached_to_hub_converges_in_global_passes(spark, tight_limits):
    edges = [*pairwise(range(200)), *((-1, vertex) for vertex in range(200))]
    assert rows_of(
        peeling.core_numbers(make_graph(spark, edges))
    ) == expected_core_rows(SmallGraph(edges))


def test_multi_block_k_truss_computes_support_without_rescanning_triangles(
    tight_limits, tangled, tangled_truth, monkeypatch
):
    monkeypatch.setattr(
        _levels,
        "_final_levels",
        Mock(side_effect=AssertionError("a second look at the triangles")),
    )
    assert rows_of(peeling.k_truss(tangled, k=4)) == flatten_edge_values(
        tangled_truth.k_truss(4).support
    )


def test_k_truss_can_drop_edge_whose_support_exceeds_block_size(spark):
    bipartite_edges = [(hub, neighbor) for hub in (-1, -2) for neighbor in range(100)]
    edges = [*bipartite_edges, *clique([-1, -2, -3]), *clique(range(-8, -2))]
    with session_settings(spark, {limits.TASK_ROWS.key: "50"}):
        assert rows_of(
            peeling.k_truss(make_graph(spark, edges), k=4)
        ) == flatten_edge_values(SmallGraph(edges).k_truss(4).support)


def test_multi_block_path_converges_in_few_passes_with_shrinking_input(
    spark, monkeypatch
):
    edges = [*pairwise(range(600)), *clique(range(-8, 0))]
    settle_spy = Mock(wraps=_levels._settle)
    monkeypatch.setattr(_levels, "_settle", settle_spy)
    with session_settings(spark, {limits.TASK_ROWS.key: "400"}):
        assert rows_of(
            peeling.core_numbers(make_graph(spark, edges))
        ) == expected_core_rows(SmallGraph(edges))
    items_per_pass = [call.args[0].size for call in settle_spy.call_args_list]
    assert len(items_per_pass) < 25
    assert all(before > after for before, after in pairwise(items_per_pass))


def test_group_with_converged_member_is_counted_once(spark):
    """Each path vertex is adjacent to a clique that converges several passes before the path is fully peeled."""
    edges = [
        *pairwise(range(14)),
        *clique(range(-8, 0)),
        *((vertex, -1 - vertex % 8) for vertex in range(14)),
    ]
    with session_settings(spark, {limits.TASK_ROWS.key: "8"}):
        assert rows_of(
            peeling.core_numbers(make_graph(spark, edges))
        ) == expected_core_rows(SmallGraph(edges))


def test_very_long_path_converges_within_single_block(spark):
    graph = make_graph(spark, [*pairwise(range(5000)), *clique([0, -1, -2])])
    assert rows_of(peeling.core_numbers(graph).groupBy("core").count()) == [
        (1, 4999),
        (2, 3),
    ]


def test_triangle_free_graph_has_trivial_trusses_and_empty_densest_subgraph(spark):
    graph = make_graph(spark, [(1, 2), (2, 3)])
    assert rows_of(peeling.truss_numbers(graph)) == [(1, 2, 2), (2, 3, 2)]
    assert rows_of(peeling.densest_subgraph(graph)) == []


def test_densest_subgraph_finds_clique_among_sparse_triangles(spark, tight_limits):
    clique_vertices = range(-12, 0)
    triangle_edges = [edge for x in range(1, 600, 2) for edge in clique([0, x, x + 1])]
    actual = rows_of(
        peeling.densest_subgraph(
            make_graph(
                spark, [*combinations(clique_vertices, 2), *triangle_edges, (0, -1)]
            )
        )
    )
    assert actual == [(vertex, 55) for vertex in clique_vertices]
