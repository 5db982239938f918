"""Test against hand-computed results for one small graph.

The graph consists of the clique {0, 2, 4, 5}, the triangle {1, 3, 5} and leaf 6 attached to vertex 0.
Vertices are colored by parity, so the triangles {0, 2, 4} and {1, 3, 5} are monochromatic.
"""

from __future__ import annotations

import pytest

from tests.helpers import clique, make_df, make_graph, rows_of, write_files
from trigraph.functions.coloring import LinearColoring, Runs
from trigraph.functions.literals import explode_parameters
from trigraph.graph import Graph
from trigraph.jobs.report import CountSettings, report_datasets
from trigraph.operators import clustering, color_groups, estimates
from trigraph.operators.coloring_table import ColoringTable
from trigraph.operators.merging import merged_triangle_count
from trigraph.sources.edge_files import DatasetFolders

EDGES = [*clique([0, 2, 4, 5]), *clique([1, 3, 5]), (6, 0)]
PARITY = LinearColoring(2, a=1, b=0)
ALL_ALIKE = LinearColoring(2, a=2, b=0)


@pytest.fixture
def graph(spark):
    return make_graph(spark, EDGES)


def test_color_groups(graph):
    assert [
        color for _, color in rows_of(color_groups.vertex_colors(graph, PARITY))
    ] == [0, 1, 0, 1, 0, 1, 0]
    assert rows_of(color_groups.color_edges(graph, PARITY))[2:5] == [
        (0, 5, 0, 1),
        (0, 6, 0, 0),
        (1, 3, 1, 1),
    ]
    even_edges = [(0, 0, 2), (0, 0, 4), (0, 0, 6), (0, 2, 4)]
    odd_edges = [(1, 1, 3), (1, 1, 5), (1, 3, 5)]
    assert (
        rows_of(color_groups.monochrome_edges(graph, PARITY)) == even_edges + odd_edges
    )
    assert rows_of(color_groups.triangles_by_color(graph, PARITY)) == [(0, 1), (1, 1)]
    assert rows_of(color_groups.color_group_sizes(graph, Runs([PARITY]))) == [
        (1, 2, 7, 4, 4, 7)
    ]


def test_estimates(graph):
    runs = Runs([PARITY, ALL_ALIKE])
    assert rows_of(estimates.approx_triangle_count(graph, PARITY)) == [(8,)]
    assert [
        value for _, value in rows_of(estimates.approx_vertex_triangles(graph, runs))
    ] == [8, 4, 8, 4, 8, 10, 0]
    accuracy_df = estimates.estimate_accuracy(
        graph, ColoringTable(explode_parameters(graph.spark, runs.parameters))
    )
    assert rows_of(accuracy_df) == [pytest.approx((2, 8191, 2, 5, 14, 72**0.5, 1.8, 3))]
    assert rows_of(estimates.hash_collision_audit(graph)) == [(5, 0, 0, 2)]
    assert rows_of(estimates.hash_collision_audit(graph, p=2)) == [(5, 2, 3, 0)]


def test_clustering_and_strongest_ties(graph):
    expected_bins = [
        (1, 1, 0, 0, 0),
        (2, 4, 4, 8, 1),
        (4, 2, 2, 7, pytest.approx(0.45)),
    ]
    assert rows_of(clustering.clustering_by_degree(graph)) == expected_bins
    ties_df = (
        clustering.strongest_ties(graph)
        .filter("vertex IN (1, 5, 6)")
        .select("vertex", "neighbor", "support")
    )
    assert rows_of(ties_df) == [(1, 3, 1), (1, 5, 1), (5, 0, 2), (5, 2, 2), (5, 4, 2)]


def test_merged_sources(spark):
    rows = [("a", *edge) for edge in EDGES[:7]] + [
        ("b", *edge) for edge in [EDGES[0], *EDGES[7:]]
    ]
    source_graphs = Graph.from_edges(
        make_df(spark, rows, "source string, src int, dst int"), by=["source"]
    )
    assert rows_of(merged_triangle_count(source_graphs)) == [(10, 1, 5, 1)]


@pytest.mark.parametrize(("mode", "triangles"), [("approx", 14), ("exact", 5)])
def test_dataset_reports(spark, tmp_path, mode, triangles):
    # The header line is synthetic malformed input.
    contents = {
        "good/1": "".join(f"{u},{v}\n" for u, v in EDGES),
        "good/2": "2,0",
        "loop/1": "7,7",
        "bad/1": "src,dst",
    }
    settings = CountSettings.of(2, 2, mode, coefficients=[(1, 0), (2, 0)])
    report_df = report_datasets(
        DatasetFolders(spark, write_files(tmp_path, contents)), settings
    ).drop("mean_run_ms")
    assert rows_of(report_df) == [
        ("good", 11, 2, 2, mode, triangles),
        ("loop", 1, 2, 2, mode, 0),
    ]
