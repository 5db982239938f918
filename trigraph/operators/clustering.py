"""Per-vertex and per-edge triangle counts, and the clustering metrics derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, expr, lit, row_number

from trigraph.functions.measures import (
    clustering_coefficient,
    degree_bucket,
    ratio,
    sorted_triple,
    count_wedges,
)
from trigraph.graph import Graph
from trigraph.operators._triangle_blocks import packed_degrees
from trigraph.operators.triangles import (
    CORNERS,
    triangle_corners,
    triangle_fans,
    triangles,
)
from trigraph.plans.aggregates import union_and_sum, count_by
from trigraph.plans.skew import LookupTable


def vertex_triangles(graph: Graph, packed: bool = False) -> DataFrame:
    """Return each ``vertex`` with its ``degree`` and the number of ``triangles`` that contain it.

    ``packed`` has the same meaning as in :func:`triangles` and requires a single graph.
    """
    if packed:
        corners = triangle_corners(triangles(graph, packed=True)).withColumn(
            "triangles", lit(1)
        )
        return union_and_sum(packed_degrees(graph), corners, by=["vertex"])
    # Each fan (an edge and the third vertices that close it) adds 1 to the degree of both endpoints.
    # The endpoints are in all of the fan's triangles, and each third vertex is in one.
    fan_vertices = triangle_fans(graph).selectExpr(
        *graph.by,
        "size(thirds) AS closed",
        "posexplode(concat(array(a, b), thirds)) AS (place, vertex)",
    )
    keys = [*graph.by, "vertex"]
    return union_and_sum(
        fan_vertices.selectExpr(
            *keys, "int(place < 2) AS degree", "if(place < 2, closed, 1) AS triangles"
        ),
        by=keys,
    )


def local_clustering(graph: Graph) -> DataFrame:
    """Add each vertex's ``clustering`` coefficient: the fraction of its neighbor pairs that are adjacent."""
    return vertex_triangles(graph).withColumn(
        "clustering", clustering_coefficient("triangles", "degree")
    )


def global_clustering(graph: Graph) -> DataFrame:
    """Return graph-level counts, ``transitivity`` and ``mean_clustering``.

    Transitivity is the fraction of two-edge paths (``wedges``) that are closed, and is dominated by hubs.
    Mean clustering weights all vertices equally.
    """
    per_vertex = local_clustering(graph).withColumns(
        {"vertices": lit(1), "wedges": count_wedges("degree")}
    )
    return union_and_sum(per_vertex.drop("vertex"), by=graph.by).select(
        *graph.by,
        "vertices",
        expr("degree DIV 2 AS edges"),
        "wedges",
        expr("triangles DIV 3 AS triangles"),
        ratio("triangles", "wedges").alias("transitivity"),
        ratio("clustering", "vertices").alias("mean_clustering"),
    )


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Aggregate vertex counts, triangle counts and mean clustering by power-of-two degree bucket."""
    buckets = local_clustering(graph).groupBy(
        *graph.by, degree_bucket("degree").alias("degree_from")
    )
    return buckets.agg(
        expr("count(1) AS vertices"),
        expr("count_if(triangles > 0) AS in_triangles"),
        expr("sum(triangles) AS triangle_corners"),
        expr("avg(clustering) AS mean_clustering"),
    )


def edge_support(graph: Graph) -> DataFrame:
    """Return each edge with its ``support`` (triangle count), ``degree_u`` and ``degree_v``.

    ``overlap`` is the Jaccard similarity of the endpoints' other neighbors: 0 for a local bridge,
    and 1 when the endpoints share all their other neighbors.
    """
    edges = graph.degrees.join_each(
        _edge_support_from_fans(triangle_fans(graph), graph.by), ("u", "v")
    )
    overlap = ratio("support", expr("degree_u + degree_v - 2 - support"))
    return edges.select(
        *graph.by, "u", "v", "support", overlap.alias("overlap"), "degree_u", "degree_v"
    )


def supported_edges(graph: Graph, triangles_df: DataFrame | None = None) -> Graph:
    """Return the subgraph of edges that belong to a triangle, with their ``support`` as an attribute.

    Pass ``triangles_df`` to reuse precomputed triangles and skip the search.
    """
    explode_edges_expr = (
        "inline(array(struct(u, v), struct(u, w AS v), struct(v AS u, w AS v)))"
    )
    triangle_edges = (
        triangles(graph) if triangles_df is None else triangles_df
    ).selectExpr(*graph.by, explode_edges_expr)
    return Graph(count_by(triangle_edges, [*graph.by, "u", "v"], "support"), graph.by)


def strongest_ties(graph: Graph, per_vertex: int = 3) -> DataFrame:
    """Return the top ``per_vertex`` neighbors of each ``vertex`` by shared triangles, breaking ties by smaller id.

    Spark applies the limit within each task before the shuffle, so hubs do not cause partition skew.
    """
    rank_window = Window.partitionBy(*graph.by, "vertex").orderBy(
        desc("support"), "neighbor"
    )
    ranked = supported_edges(graph).arcs.withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= per_vertex).select(
        *graph.by, "vertex", "place", "neighbor", "support"
    )


def triangles_by_label(graph: Graph, labels: DataFrame, default: str) -> DataFrame:
    """Count the ``triangles`` per sorted triple of vertex labels.

    ``labels`` has at most one ``vertex, label`` row per vertex. Unlabeled vertices get ``default``.
    """
    label_lookup = LookupTable(labels.select("vertex", "label"), ["vertex"])
    labeled = label_lookup.join_each(triangles(graph), CORNERS, "left", hot=graph.hubs)
    corner_labels = [coalesce(f"label_{corner}", lit(default)) for corner in CORNERS]
    triple = sorted_triple(corner_labels, ("label1", "label2", "label3"))
    return count_by(labeled, [*graph.by, *triple], "triangles")


def _edge_support_from_fans(fans: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Sum edge support: a fan adds its triangle count to its base edge, and 1 to both edges to each third vertex."""
    exploded = fans.selectExpr(
        *by,
        "a",
        "b",
        "size(thirds) AS closed",
        "posexplode(concat(array(b), thirds, thirds)) AS (place, y)",
    )
    edges = exploded.selectExpr(
        *by,
        "if(place <= closed, a, b) AS x",
        "y",
        "if(place = 0, closed, 1) AS support",
    )
    return union_and_sum(
        edges.selectExpr(*by, "least(x, y) AS u", "greatest(x, y) AS v", "support"),
        by=[*by, "u", "v"],
    )
