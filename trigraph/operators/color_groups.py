"""Group a graph's edges, subgraphs and triangles by vertex color.

Every triangle belongs to exactly one color triple: its three colors in ascending order. Counts per
triple are computed by running one triangle search and then coloring the results. This shuffles each
edge once instead of once per color, and the number of colors does not limit parallelism.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    element_at,
    expr,
    greatest,
    inline,
    least,
    struct,
)

from trigraph.functions.coloring import Coloring, Runs
from trigraph.functions.literals import explode_parameters, struct_array
from trigraph.functions.measures import sorted_triple
from trigraph.graph import DegreeSketch, Graph
from trigraph.operators.triangles import (
    CORNERS,
    triangle_count_by_colors,
    triangles,
    triangles_by_third_color,
)
from trigraph.plans.aggregates import union_and_sum, count_by

TRIPLE_COLUMNS = ("c1", "c2", "c3")


def vertex_colors(graph: Graph, coloring: Coloring) -> DataFrame:
    """Return each ``vertex`` with its ``color``."""
    return graph.endpoints.distinct().withColumn("color", coloring.color("vertex"))


def color_edges(graph: Graph, coloring: Coloring) -> DataFrame:
    """Label each edge ``u < v`` with ``color_u`` and ``color_v``."""
    return graph.edges.withColumns(
        {"color_u": coloring.color("u"), "color_v": coloring.color("v")}
    )


def monochrome_edges(graph: Graph, coloring: Coloring) -> DataFrame:
    """Return the edges whose endpoints have the same ``color``, about one in ``num_colors``."""
    return _monochrome_subgraph(graph, coloring).edges.select(
        *graph.by, coloring.color("u").alias("color"), "u", "v"
    )


def replicate_edges(graph: Graph, coloring: Coloring) -> DataFrame:
    """Replicate each edge to the ``num_colors`` triples ``c1 <= c2 <= c3`` that contain its two colors.

    The rows of one triple form a subgraph that contains all triangles of that triple, so the
    subgraphs can be stored or processed independently. If ``graph.by`` includes a ``num_colors``
    column, it overrides the coloring's number of colors for each graph.
    """
    num_colors_expr = (
        "num_colors" if "num_colors" in graph.by else str(coloring.num_colors)
    )
    endpoint_colors = {
        f"color_{endpoint}": coloring.color(endpoint, num_colors_expr)
        for endpoint in "uv"
    }
    replicated = graph.edges.withColumns(endpoint_colors).withColumn(
        "third", expr(f"explode(sequence(0, {num_colors_expr} - 1))")
    )
    return replicated.select(
        *graph.by,
        *sorted_triple(("color_u", "color_v", "third"), TRIPLE_COLUMNS),
        "u",
        "v",
    )


def count_in_triple_subgraphs(
    copies: DataFrame,
    coloring: Coloring,
    by: Sequence[str] = (),
    sketch: DegreeSketch | None = None,
) -> DataFrame:
    """Count the ``edges`` and ``triangles`` of some or all subgraphs from :func:`replicate_edges`.

    A triangle is counted only in the subgraph whose triple matches its colors exactly. Subgraphs
    are independent, so a graph that is too large for one job can be processed in batches of
    triples and the results summed.

    Pass the original graph's ``sketch``, because replication makes every vertex look like a hub.
    """
    keys = (*by, *TRIPLE_COLUMNS)
    num_colors_col = "num_colors" if "num_colors" in by else None
    third_color = (
        expr("bigint(c1) + c2 + c3")
        - coloring.color("a", num_colors_col)
        - coloring.color("id", num_colors_col)
    )
    subgraphs = Graph(copies, keys)
    counts = triangle_count_by_colors(
        subgraphs,
        coloring.color("id", num_colors_col),
        third_color,
        sketch or subgraphs.sketch,
    )
    return union_and_sum(counts, by=keys)


def triangles_by_color(graph: Graph, coloring: Coloring) -> DataFrame:
    """Count the monochrome ``triangles`` per ``color``, omitting colors that have none."""
    triangles_df = triangles(_monochrome_subgraph(graph, coloring))
    return count_by(
        triangles_df, [*graph.by, coloring.color("u").alias("color")], "triangles"
    )


def triangles_by_color_triple(graph: Graph, coloring: Coloring) -> DataFrame:
    """Count the ``triangles`` per triple ``c1 <= c2 <= c3``, omitting triples that have none."""
    triple = sorted_triple(
        [coloring.color(corner) for corner in CORNERS], TRIPLE_COLUMNS
    )
    return count_by(triangles(graph), [*graph.by, *triple], "triangles")


def triangle_count_for_triples(
    graph: Graph, coloring: Coloring, triples: Iterable[Sequence[int]]
) -> DataFrame:
    """Count the ``triangles`` of each requested triple, including zero counts. Order within a triple is ignored.

    Edges whose color pair is not in any requested triple are filtered out at the scan.
    """
    graph.require_single()
    unique_triples = sorted({tuple(sorted(triple)) for triple in triples})
    if any(len(triple) != 3 for triple in unique_triples):
        raise ValueError(f"a triple has three colors, got {unique_triples}")
    color_pairs = sorted(
        {pair for triple in unique_triples for pair in combinations(triple, 2)}
    )
    allowed_pairs = struct_array(
        [dict(zip(TRIPLE_COLUMNS, pair)) for pair in color_pairs], "c1 int, c2 int"
    )
    requested_triples = struct_array(
        [dict(zip(TRIPLE_COLUMNS, triple)) for triple in unique_triples],
        "c1 int, c2 int, c3 int",
    )

    endpoint_colors = [coloring.color("u"), coloring.color("v")]
    pair = struct(
        least(*endpoint_colors).alias("c1"), greatest(*endpoint_colors).alias("c2")
    )
    counts = triangles_by_color_triple(
        graph.subgraph(graph.pairs.filter(array_contains(allowed_pairs, pair))),
        coloring,
    )
    matches = counts.filter(array_contains(requested_triples, struct(*TRIPLE_COLUMNS)))
    return union_and_sum(
        explode_parameters(graph.spark, requested_triples), matches, by=TRIPLE_COLUMNS
    )


def exact_triangle_count(graph: Graph, runs: Runs) -> DataFrame:
    """Count triangles exactly for each ``run`` by partitioning the work by color and summing over triples.

    An edge's two colors and the color of a neighbor-list partition determine a triple, so triangles are
    never enumerated. ``triples`` is the number of triples with a triangle, and ``largest_count`` is the
    maximum count of any triple. More colors give smaller partitions and per-triple counts; the total,
    ``triangles``, is the same for every coloring.
    """
    graph.require_single()
    run_keys = ["run", "num_colors"]
    edge_counts = triangles_by_third_color(graph, runs).withColumn(
        "coloring", element_at(runs.parameters, col("run"))
    )
    edge_counts = edge_counts.selectExpr(
        "a AS u", "b AS v", "color", "triangles", "coloring.*"
    )
    triple = sorted_triple([runs.color("u"), runs.color("v"), "color"], TRIPLE_COLUMNS)
    triple_counts = (
        edge_counts.groupBy(*run_keys, *triple)
        .agg(expr("sum(triangles) AS share"))
        .filter("share > 0")
    )
    totals = triple_counts.groupBy(*run_keys).agg(
        expr("count(1) AS triples"),
        expr("max(share) AS largest_count"),
        expr("sum(share) AS triangles"),
    )
    return union_and_sum(
        explode_parameters(graph.spark, runs.parameters).select(*run_keys),
        totals,
        by=run_keys,
    )


def color_group_sizes(graph: Graph, runs: Runs) -> DataFrame:
    """Compute the sizes of each ``run``'s monochrome and color-triple subgraphs without building them.

    Edges are pre-aggregated per color pair, and only those counts are replicated to the triples.
    If the table holds several graphs, those without edges are omitted.
    """
    run_keys = [*graph.by, "run", "num_colors"]
    run_edges = graph.edges.select(*graph.by, "u", "v", inline(runs.parameters))
    pair_counts = run_edges.groupBy(
        *run_keys, runs.color("u").alias("color_u"), runs.color("v").alias("color_v")
    ).count()
    replicated = pair_counts.withColumn(
        "third", expr("explode(sequence(0, num_colors - 1))")
    )
    triple_counts = replicated.groupBy(
        *run_keys, *sorted_triple(("color_u", "color_v", "third"), TRIPLE_COLUMNS)
    ).agg(expr("sum(count) AS edges"))
    # A triple with c1 = c3 has only one color, so it contains exactly that color's monochrome edges.
    sizes = triple_counts.groupBy(*run_keys).agg(
        expr("sum(if(c1 = c3, edges, 0)) AS monochrome_edges"),
        expr("max(if(c1 = c3, edges, 0)) AS largest_color_group"),
        expr("count(1) AS triple_groups"),
        expr("max(edges) AS largest_triple_group"),
    )
    return (
        sizes
        if graph.by
        else union_and_sum(
            explode_parameters(graph.spark, runs.parameters).select(*run_keys),
            sizes,
            by=run_keys,
        )
    )


def _monochrome_subgraph(graph: Graph, coloring: Coloring) -> Graph:
    return graph.subgraph(graph.pairs.filter(coloring.same_color("u", "v")))
