"""Find dense subgraphs by iterative peeling: k-cores, k-trusses and the triangle-densest subgraph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trigraph.graph import Graph
from trigraph.operators._levels import peeling_levels, surviving_items
from trigraph.operators.triangles import (
    CORNERS,
    numbered_triangles,
    triangle_corners,
    triangles,
)
from trigraph.plans.aggregates import count_by
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable


def core_numbers(graph: Graph) -> DataFrame:
    """Return each ``vertex`` with its ``degree`` and ``core``, the largest ``k`` whose k-core contains it."""
    graph.require_single()
    levels = peeling_levels(graph.stored().edges.select("u", "v"))
    return levels.selectExpr("item AS vertex", "size AS degree", "int(level) AS core")


def truss_numbers(graph: Graph) -> DataFrame:
    """Return each edge with its ``truss``, the largest ``k`` whose k-truss contains it (at least 2)."""
    edges, triangle_edges = numbered_triangles(graph)
    levels = peeling_levels(triangle_edges).selectExpr("item AS edge", "level")
    return edges.join(levels, "edge", "left").selectExpr(
        "u", "v", "int(coalesce(level, 0) + 2) AS truss"
    )


def k_truss(graph: Graph, k: int) -> DataFrame:
    """Return the edges of the maximal subgraph in which each edge's triangle ``support`` is at least ``k - 2``."""
    if k < 3:
        raise ValueError(f"k must be at least 3, got {k}")
    edges, triangle_edges = numbered_triangles(graph)
    support = surviving_items(triangle_edges, floor=k - 2).toDF("edge", "support")
    return edges.join(support, "edge").select("u", "v", "support")


def densest_subgraph(graph: Graph, epsilon: float = 0.1) -> DataFrame:
    """Find a vertex set with at least ``1 / (3 + 3 * epsilon)`` of the optimal triangles per vertex.

    Returns each member ``vertex`` with its ``triangles`` within the set. Each pass drops the vertices
    whose count is at most ``1 + epsilon`` times the best mean so far, so the set shrinks geometrically
    (Tsourakakis, 2015). The densest set across all passes is returned.
    """
    if epsilon <= 0:
        raise ValueError(f"slack must be positive, got {epsilon}")
    graph.require_single()
    remaining = materialize(triangles(graph))
    best, best_mean = None, 0.0
    while best is None or remaining.count:
        counts = count_by(triangle_corners(remaining.rows), ["vertex"], "triangles")
        members = LookupTable(
            counts,
            ["vertex"],
            load="triangles",
            mean=expr("coalesce(avg(triangles), 0)"),
        )
        if members.stored.metrics["mean"] >= best_mean:
            best, best_mean = members, members.stored.metrics["mean"]
        retained = members.view(
            lambda df: df.filter(col("triangles") > (1 + epsilon) * best_mean)
        )
        previous = remaining
        remaining = materialize(
            retained.join_each(remaining.rows, CORNERS, "left_semi")
        )
        previous.discard()
    return best.rows
