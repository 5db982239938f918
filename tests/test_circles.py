"""Tests for circles (connected components of a vertex's neighborhood), checked against a brute-force search."""

from __future__ import annotations

from collections import Counter

from tests.brute_force import SmallGraph
from tests.helpers import (
    clique,
    make_graph,
    rows_of,
    session_settings,
    make_mixed_edges,
)
from trigraph.operators.circles import neighbor_circles
from trigraph.plans import limits
from trigraph.plans.scratch import materialize


def reference_circles(reference):
    rows = []
    for vertex, neighbors in reference.around.items():
        neighborhood = SmallGraph(
            (x, y) for x in neighbors for y in reference.common(vertex, x)
        )
        circle_by_vertex = {x: x for x in neighbors} | neighborhood.components()
        edge_counts = Counter(circle_by_vertex[x] for x, _ in neighborhood.edges)
        rows += [
            (vertex, circle, size, edge_counts[circle])
            for circle, size in Counter(circle_by_vertex.values()).items()
        ]
    return sorted(rows)


def test_large_hub_circles_are_merged_across_blocks(spark, tight_limits):
    path_edges = [
        (vertex, vertex + 1) for vertex in range(1000, 1500) if vertex != 1200
    ]
    edges = [
        *make_mixed_edges(),
        *path_edges,
        *((-99, vertex) for vertex in range(1000, 1503)),
    ]
    assert rows_of(neighbor_circles(make_graph(spark, edges))) == reference_circles(
        SmallGraph(edges)
    )


def test_handles_triangle_free_graphs(spark):
    assert rows_of(neighbor_circles(make_graph(spark, [(1, 2), (3, 3)]))) == [
        (1, 2, 1, 0),
        (2, 1, 1, 0),
    ]
    assert rows_of(neighbor_circles(make_graph(spark, []))) == []


def test_only_hub_arcs_are_materialized_for_merging(spark, monkeypatch):
    tables = []

    def materialize_spy(df):
        tables.append(materialize(df))
        return tables[-1]

    monkeypatch.setattr("trigraph.operators.circles.materialize", materialize_spy)
    graph = make_graph(
        spark, [edge for x in range(0, 400, 2) for edge in clique([-1, x, x + 1])]
    )
    with session_settings(spark, {limits.HOT_KEY_ROWS.key: "40"}):
        actual = rows_of(neighbor_circles(graph))
    assert actual == [(-1, x, 2, 1) for x in range(0, 400, 2)] + [
        (x, -1, 2, 1) for x in range(400)
    ]
    assert {table.count for table in tables if "arc" in table.rows.columns} == {400}
