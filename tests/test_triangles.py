"""Test graph construction, triangle enumeration and triangle counting."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws

from tests.brute_force import SmallGraph, vertex_color
from tests.helpers import (
    HUB,
    LARGEST_ID,
    SMALLEST_ID,
    clique,
    get_executed_plan,
    make_df,
    make_graph,
    rows_of,
    session_settings,
    measure_shuffle_bytes,
    make_table_df,
)
from trigraph.functions.coloring import LinearColoring, Runs
from trigraph.graph import Graph
from trigraph.operators import color_groups, structure
from trigraph.operators.cliques import four_clique_count
from trigraph.operators.clustering import (
    edge_support,
    global_clustering,
    triangles_by_label,
    vertex_triangles,
)
from trigraph.operators.estimates import run_estimates
from trigraph.operators.triangles import (
    triangle_count,
    triangle_count_in_colors,
    triangles,
    triangles_by_third_color,
)
from trigraph.plans import limits
from trigraph.queries import counting

PARITY_COLORING = LinearColoring(2, a=1, b=0)
# Graph name -> (edges, exact triangle count, estimate under PARITY_COLORING).
KNOWN_GRAPHS = {
    "loop": ([(7, 7)], 0, 0),
    "path": ([(0, 1), (1, 2), (2, 3)], 0, 0),
    "triangle": (clique(range(3)), 1, 0),
    "dirty": ([(0, 2), (2, 0), (0, 2), (2, 4), (4, 0), (4, 4)], 1, 4),
    "diamond": ([(0, 2), (0, 4), (2, 4), (2, 5), (4, 5)], 2, 4),
    "bipartite": (list(product(range(3), range(3, 6))), 0, 0),
    "six": (clique(range(6)), 20, 8),
    "twenty": (clique(range(20)), 1140, 960),
    "negative": (clique([-5, -3, 2]), 1, 4),
    "wide": (clique([LARGEST_ID, LARGEST_ID - 2, LARGEST_ID - 4]), 1, 4),
    "congruent": (clique([1, 8192, 16383]), 1, 4),
    "wheel": (
        [edge for i in range(1, 1001) for edge in ((0, i), (i, i % 1000 + 1))],
        1000,
        0,
    ),
}

vertex_ids = st.sampled_from([None, SMALLEST_ID, LARGEST_ID, *range(-2, 6)])
edge_lists = st.lists(st.tuples(vertex_ids, vertex_ids), min_size=10, max_size=40)


def make_grouped_graph(spark, edges_by_name):
    rows = [(str(name), *edge) for name, edges in edges_by_name for edge in edges]
    return Graph.from_edges(
        make_df(spark, rows, "name string, src bigint, dst bigint"), by=["name"]
    )


def test_grouped_graphs_are_counted_independently(spark):
    graphs = make_grouped_graph(
        spark, ((name, edges) for name, (edges, *_) in KNOWN_GRAPHS.items())
    )
    names_df = make_df(spark, [(name,) for name in KNOWN_GRAPHS], "name string")
    assert dict(triangle_count(graphs).collect()) == {
        name: n for name, (_, n, _) in KNOWN_GRAPHS.items() if n
    }
    estimates_df = run_estimates(graphs, Runs([PARITY_COLORING]), names_df).select(
        "name", "estimate"
    )
    assert dict(estimates_df.collect()) == {
        name: estimate for name, (*_, estimate) in KNOWN_GRAPHS.items()
    }


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    graphs=st.lists(edge_lists, min_size=15, max_size=15), partitions=st.integers(1, 5)
)
def test_triangles_match_brute_force(spark, graphs, partitions):
    graph = make_grouped_graph(spark, enumerate(graphs))
    expected = [
        (str(name), *triangle)
        for name, edges in enumerate(graphs)
        for triangle in SmallGraph(edges).triangles
    ]
    assert rows_of(
        triangles(graph.subgraph(graph.pairs.repartition(partitions)))
    ) == sorted(expected)


def test_empty_graph_returns_zero_counts(spark):
    edges_df = make_table_df(spark, "raw_edges", [])
    assert rows_of(triangle_count(Graph.from_edges(edges_df))) == [(0,)]
    assert rows_of(global_clustering(Graph.from_edges(edges_df))) == [(0,) * 6]
    assert rows_of(structure.edge_count(edges_df)) == [(0,) * 6]
    assert rows_of(structure.approx_graph_size(edges_df)) == [(0,) * 3]


def test_from_edges_accepts_any_two_integer_columns(spark):
    calls_df = make_df(
        spark,
        [(2, 1, "x"), (1, 2, "y"), (3, 3, "z")],
        "`from id` int, callee smallint, note string",
    )
    edges_df = Graph.from_edges(calls_df, "from id", "callee").edges
    assert (edges_df.dtypes, rows_of(edges_df)) == (
        [("u", "bigint"), ("v", "bigint")],
        [(1, 2)],
    )
    assert rows_of(Graph.from_edges(edges_df, "u", "v").edges) == [(1, 2)]
    with pytest.raises(ValueError, match="note is string"):
        Graph.from_edges(calls_df, "callee", "note")
    with pytest.raises(ValueError, match="rename it"):
        Graph.from_edges(
            calls_df.withColumnRenamed("note", "id"), "from id", "callee", by=["id"]
        )
    with pytest.raises(ValueError, match="expected a single graph"):
        four_clique_count(Graph.from_edges(calls_df, "from id", "callee", by=["note"]))


def test_triangle_count_plan_scans_once_and_avoids_slow_operators(spark, sample_dir):
    plan = get_executed_plan(counting.triangle_count(spark, sample_dir))
    assert plan.count("FileScan parquet [src") == 1
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop", "SortMergeJoin")
    )


def test_salted_search_preserves_edge_attributes(tight_limits, tangled, tangled_truth):
    graph = tangled.subgraph(tangled.pairs.withColumn("name", concat_ws("-", "u", "v")))
    assert graph.hubs and not graph.sketch.heavy.fits_broadcast
    actual = [
        (row[:3], sorted(row[3:])) for row in rows_of(triangles(graph, carry="name"))
    ]
    assert actual == [
        (t, sorted(f"{u}-{v}" for u, v in combinations(t, 2)))
        for t in sorted(tangled_truth.triangles)
    ]


def test_dense_graph_counts_correctly_with_adjacency_list_suffixes(spark):
    edges = [(u, v) for u, v in clique(range(150)) if (u * v + u) % 11 > u % 3] + [
        (-1, 3),
        (-1, 4),
        (-2, 4),
    ]
    graph = make_graph(spark, edges)
    reference = SmallGraph(edges)
    assert graph.sketch.dense
    assert rows_of(triangle_count(graph)) == [(len(reference.triangles),)]
    assert rows_of(vertex_triangles(graph)) == sorted(
        (x, n, reference.triangles_at[x]) for x, n in reference.degree.items()
    )


def test_salted_counts_per_vertex_and_edge(tight_limits, tangled, tangled_truth):
    per_vertex = [
        (x, degree, tangled_truth.triangles_at[x])
        for x, degree in tangled_truth.degree.items()
    ]
    assert rows_of(vertex_triangles(tangled)) == sorted(per_vertex)
    per_edge = [(*edge, support) for edge, support in tangled_truth.support.items()]
    assert rows_of(edge_support(tangled).select("u", "v", "support")) == sorted(
        per_edge
    )


def test_salted_counts_per_label(spark, tight_limits, tangled, tangled_truth):
    labels = {HUB: "hub", **dict.fromkeys(range(0, 200, 2), "even")}
    counts_df = triangles_by_label(
        tangled, make_df(spark, labels.items(), "vertex bigint, label string"), "other"
    )
    expected = Counter(
        tuple(sorted(labels.get(x, "other") for x in triangle))
        for triangle in tangled_truth.triangles
    )
    assert rows_of(counts_df) == sorted(
        (*triple, count) for triple, count in expected.items()
    )


def test_hub_adjacency_list_is_sliced_and_reassembled(
    tight_limits, tangled, tangled_truth
):
    slices = (
        structure.adjacency_slices(tangled, max_length=40)
        .filter(col("vertex") == HUB)
        .collect()
    )
    assert len(slices) > 1
    assert sorted(x for row in slices for x in row.neighbors) == sorted(
        tangled_truth.around[HUB]
    )
    expected = [
        (x, len(neighbors), sorted(neighbors))
        for x, neighbors in tangled_truth.around.items()
    ]
    assert rows_of(structure.adjacency(tangled)) == sorted(expected)


def test_slices_list_every_neighbor_once(spark, larger_dir, larger_truth):
    actual = [
        (row.vertex, x)
        for row in counting.adjacency_slices(spark, larger_dir).collect()
        for x in row.neighbors
    ]
    assert sorted(actual) == sorted(
        (x, y) for x, neighbors in larger_truth.around.items() for y in neighbors
    )


@pytest.mark.parametrize("hot_key_rows", ["100", "50000"])
def test_slices_respect_max_length_with_thousands_of_hubs(spark, hot_key_rows):
    graph = Graph.from_edges(
        spark.range(2500 * 120).selectExpr("id % 2500 AS src", "-1 - id AS dst")
    )
    with session_settings(spark, {limits.HOT_KEY_ROWS.key: hot_key_rows}):
        lengths_df = structure.adjacency_slices(graph, max_length=50).selectExpr(
            "slice", "size(neighbors) AS length"
        )
        assert rows_of(lengths_df.groupBy("slice", "length").count()) == [
            (0, 1, 300_000),
            (0, 50, 2500),
            (1, 50, 2500),
            (2, 20, 2500),
        ]


def test_too_many_heavy_vertices_raise_degree_threshold_instead_of_adding_shuffles(
    spark,
):
    graph = make_graph(
        spark, [*clique(range(90)), *((-1, leaf) for leaf in range(3000))]
    )
    with session_settings(spark, {limits.BROADCAST_ROWS.key: "1"}):
        assert graph.sketch.heavy.stored.count > 20 and rows_of(
            graph.sketch.heavy.rows.select("vertex")
        ) == [(-1,)]
        assert rows_of(triangle_count(graph)) == [(math.comb(91, 3),)]


def test_counts_billions_of_four_cliques_without_enumeration(spark):
    counts = rows_of(four_clique_count(make_graph(spark, clique(range(500)))))
    assert counts == [(math.comb(500, 3), math.comb(500, 4), math.comb(500, 3))]


def test_four_cliques_with_three_hubs(spark, tight_limits):
    edges = clique([-1, -2, -3]) + [
        (hub, leaf) for hub in (-1, -2, -3) for leaf in range(300) if leaf != -hub
    ]
    assert rows_of(four_clique_count(make_graph(spark, edges))) == [
        (1 + 3 * 297 + 3, 297, 1 + 3 * 297)
    ]


@pytest.mark.parametrize("colors", [1, 4, 17, 32])
def test_splitting_adjacency_lists_by_color_preserves_count(
    tight_limits, tangled, tangled_truth, colors
):
    count_df = triangle_count_in_colors(tangled, LinearColoring(colors, a=1237, b=4567))
    assert rows_of(count_df) == [(len(tangled_truth.triangles),)]


def test_prunes_most_adjacency_slices_without_triangles(spark):
    # Odd offsets form no triangles, but both endpoints of an edge have an adjacency slice for nearly every color.
    edges = [(vertex, vertex + step) for vertex in range(1000) for step in (1, 3, 5)]
    joined_rows = triangles_by_third_color(
        make_graph(spark, edges), Runs([LinearColoring(3, a=1, b=0)])
    ).collect()
    assert len(joined_rows) < len(edges) / 10 and not any(
        row.triangles for row in joined_rows
    )


def test_four_cliques_inside_larger_clique(spark):
    assert rows_of(
        four_clique_count(make_graph(spark, clique(range(6)) + clique([5, 6, 7])))
    ) == [(21, 15, 20)]


def test_exact_count_is_independent_of_num_colors(spark):
    runs = Runs(
        [LinearColoring(num_colors, a=1, b=0) for num_colors in (1, 16, 17, 20, 8191)]
    )
    totals = color_groups.exact_triangle_count(
        make_graph(spark, clique(range(20))), runs
    ).collect()
    assert {row.triangles for row in totals} == {1140}
    assert {row.num_colors: row.largest_count for row in totals} == {
        1: 1140,
        16: 8,
        17: 8,
        20: 1,
        8191: 1,
    }


def test_accepts_unsorted_color_triples(spark):
    triples = [(1, 0, 0), (0, 1, 0), (1, 1, 1), (0, 1, 2)]
    counts_df = color_groups.triangle_count_for_triples(
        make_graph(spark, clique(range(6))), PARITY_COLORING, triples
    )
    assert rows_of(counts_df) == [(0, 0, 1, 9), (0, 1, 2, 0), (1, 1, 1, 1)]


def test_color_triple_subgraph_contains_all_its_triangles(tangled, tangled_truth):
    coloring = LinearColoring(19, a=1237, b=4567)
    replicated_df = color_groups.replicate_edges(tangled, coloring)
    assert replicated_df.count() == 19 * len(tangled_truth.edges)
    triple_counts = Counter(
        tuple(sorted(vertex_color(x, coloring) for x in triangle))
        for triangle in tangled_truth.triangles
    )
    subset_df = color_groups.count_in_triple_subgraphs(
        replicated_df.filter("c1 > 2"), coloring
    ).filter("triangles > 0")
    assert rows_of(subset_df.drop("edges")) == sorted(
        (*triple, n) for triple, n in triple_counts.items() if triple[0] > 2
    )


def test_count_by_triples_joins_on_color_without_enumerating_triangles(
    tight_limits, tangled, tangled_truth
):
    runs = Runs(
        [LinearColoring(num_colors, a=1237, b=4567) for num_colors in (1, 3, 17)]
    )
    result_df = color_groups.exact_triangle_count(tangled, runs)
    expected = []
    for run, coloring in enumerate(runs.colorings, 1):
        triple_counts = Counter(
            tuple(sorted(vertex_color(x, coloring) for x in triangle))
            for triangle in tangled_truth.triangles
        )
        expected.append(
            (
                run,
                coloring.num_colors,
                len(triple_counts),
                max(triple_counts.values()),
                triple_counts.total(),
            )
        )
    assert rows_of(result_df) == expected
    plan = get_executed_plan(result_df)
    assert (
        re.search(r"Join \[run#\d+, color#\d+, b#", plan) and "explode(if" not in plan
    )


def test_count_by_triples_shuffles_only_candidate_neighbor_ids(spark):
    hubs, leaves = range(-60, 0), range(400)
    graph = make_graph(
        spark,
        [
            *((hub, leaf) for hub in hubs for leaf in leaves),
            *zip(hubs[::2], hubs[1::2]),
        ],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = color_groups.exact_triangle_count(
            graph, Runs([LinearColoring(1, a=1, b=0)])
        )
        assert measure_shuffle_bytes(result_df) < 250 * len(hubs) * len(leaves)
    assert result_df.first().triangles == 30 * len(leaves)


def test_edge_count_sizes_partitions_by_task_row_limit(spark):
    rows = [(x, x + 1) for x in range(1000)] + [(1, 0)] * 1000 + [(5, 5), (None, 3)]
    with session_settings(spark, {limits.TASK_ROWS.key: "300"}):
        result_df = structure.edge_count(make_df(spark, rows, "src bigint, dst bigint"))
    assert re.search(
        r"hashpartitioning\(u#\d+L, v#\d+L, 20\)", get_executed_plan(result_df)
    )
    assert rows_of(result_df) == [(2002, 1, 1, 1000, 1000, 1001)]
