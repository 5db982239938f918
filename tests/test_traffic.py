"""Test shuffle and output volume when tables are too large to broadcast."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from tests.helpers import (
    clique,
    make_graph,
    measure_shuffle_and_output_bytes,
    rows_of,
    session_settings,
    measure_shuffle_rows,
    make_table_df,
    write_files,
)
from trigraph.functions.coloring import LinearColoring
from trigraph.graph import Graph
from trigraph.jobs.color_units import count_within_budget
from trigraph.operators import color_groups, communities, components, links, ranking
from trigraph.operators.triangles import triangle_count_in_colors
from trigraph.plans import limits
from trigraph.sources.edge_files import DatasetFolders
from trigraph.sources.store import TableStore
from trigraph.streaming import growing_graph

CIRCLES = [range(start, start + 30) for start in range(0, 1600, 100)]
EDGES = [edge for members in CIRCLES for edge in clique(members)]
TRIANGLES = len(CIRCLES) * 4060
TRIANGLES_AT_A_VERTEX = 406


@pytest.fixture
def circles(spark):
    with session_settings(
        spark,
        {
            limits.BROADCAST_ROWS.key: "200",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield make_graph(spark, EDGES)


def test_cohesive_communities_do_not_shuffle_triangles(spark, circles):
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: rows_of(communities.cohesive_communities(circles))
    )
    assert actual == [
        (x, members[0], TRIANGLES_AT_A_VERTEX, TRIANGLES_AT_A_VERTEX)
        for members in CIRCLES
        for x in members
    ]
    assert shuffle_rows < TRIANGLES / 10


def test_pagerank_iterations_do_not_shuffle_edges_or_vertices(spark, circles):
    scores, shuffle_rows = measure_shuffle_rows(
        spark, lambda: dict(ranking.triangle_pagerank(circles, iterations=5).collect())
    )
    assert scores == pytest.approx(
        {vertex: 1 / 480 for members in CIRCLES for vertex in members}
    )
    assert shuffle_rows < 2 * len(scores)


def test_work_unit_searches_only_its_own_color_triple(spark, circles):
    coloring = LinearColoring(4, a=1, b=0)
    replicated_df = color_groups.replicate_edges(circles.stored(), coloring)
    with session_settings(spark, {limits.BROADCAST_ROWS.key: "1000"}):
        units, total_bytes = measure_shuffle_and_output_bytes(
            spark,
            lambda: rows_of(
                color_groups.count_in_triple_subgraphs(replicated_df, coloring)
            ),
        )
    assert sum(unit[-1] for unit in units) == TRIANGLES and total_bytes < 50 * len(
        EDGES
    )


def test_triangle_communities_merge_locally_before_shuffle(spark, circles):
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: rows_of(communities.triangle_communities(circles))
    )
    assert actual == [
        (*edge, *members[:2]) for members in CIRCLES for edge in clique(members)
    ]
    assert shuffle_rows < len(EDGES)


def test_triangle_communities_merge_across_blocks(tight_limits, tangled, tangled_truth):
    expected = sorted(
        (*edge, *root) for edge, root in tangled_truth.triangle_communities().items()
    )
    assert rows_of(communities.triangle_communities(tangled)) == expected


def test_edge_replication_does_not_turn_every_vertex_into_hub(spark, circles):
    grouped_graph = Graph(
        circles.pairs.withColumn("dataset", lit("circles")), ("dataset",)
    )
    args = (
        grouped_graph,
        grouped_graph.pairs,
        LinearColoring(1, a=1, b=0),
        lit(1),
        range(9, 10),
    )
    result, shuffle_rows = measure_shuffle_rows(
        spark, lambda: count_within_budget(*args).first()
    )
    assert (result.num_colors, result.triangles) == (
        9,
        TRIANGLES,
    ) and shuffle_rows < 3 * len(EDGES)


def test_closure_candidates_are_verified_without_shuffling_row_per_neighbor(
    spark, circles
):
    graph = circles.subgraph(circles.pairs.filter("(u + v) % 4 != 0"))
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: rows_of(links.triadic_closure_candidates(graph))
    )
    assert [row[:2] for row in actual] == [edge for edge in EDGES if sum(edge) % 4 == 0]
    assert shuffle_rows < 6 * len(EDGES)


def test_exact_count_does_not_shuffle_row_per_adjacency_slice(spark, circles):
    actual, shuffle_rows = measure_shuffle_rows(
        spark,
        lambda: rows_of(triangle_count_in_colors(circles, LinearColoring(4, 1, 0))),
    )
    assert actual == [(TRIANGLES,)] and shuffle_rows < len(EDGES) / 4


def test_only_small_file_batches_are_counted_incrementally(
    spark, circles, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        growing_graph, "_grow", grow_spy := Mock(wraps=growing_graph._grow)
    )

    def ingest_files(edges_by_file):
        contents = {
            name: "".join(f"{v},{u}\n" for u, v in edges)
            for name, edges in edges_by_file.items()
        }
        folders = DatasetFolders(spark, write_files(tmp_path / "files", contents))
        job = growing_graph.EdgeFileStream(TableStore(spark, str(tmp_path / "store")))
        return (
            rows_of(job.catch_up(folders.line_stream(files_per_batch=10))),
            grow_spy.call_count,
        )

    expected_b = ("b", 3, 0, 1)
    assert ingest_files({"a/1": EDGES[1:435], "b/1": clique([1, 2, 3])}) == (
        [("a", 434, 0, 4060 - 28), expected_b],
        0,
    )
    assert ingest_files({"a/2": EDGES[:2]}) == ([("a", 436, 0, 4060), expected_b], 1)
    assert ingest_files({"a/3": EDGES[400:]}) == (
        [("a", len(EDGES) + 36, 0, TRIANGLES), expected_b],
        1,
    )


def test_component_counts_do_not_shuffle_row_per_edge(spark, circles):
    actual, shuffle_rows = measure_shuffle_rows(
        spark, lambda: rows_of(components.component_triangle_counts(circles))
    )
    assert actual == [
        (members[0], 30, 435, 4060) for members in CIRCLES
    ] and shuffle_rows < len(EDGES)
