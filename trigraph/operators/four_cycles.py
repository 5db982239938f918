"""Count 4-cycles, which measure cohesion in triangle-free graphs (Chiba and Nishizeki, 1985).

Vertices are ranked by degree, then id. A 4-cycle consists of two distinct wedges (two-edge paths) from
its highest-ranked vertex to the opposite one, so wedges are counted per endpoint pair and cycles are
never enumerated. Only wedges whose first vertex outranks the other two are expanded. A hub is therefore
the center only of wedges to the few higher-ranked hubs, and the total cost is the sum of the smaller
endpoint degree over all edges. The same wedges also yield the triangle count: each triangle appears
as two wedges with adjacent endpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trigraph.functions.measures import ratio, count_wedges
from trigraph.graph import Graph
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize


def four_cycle_census(graph: Graph, groups: DataFrame | None = None) -> DataFrame:
    """Count the ``edges``, the simple three-edge ``paths`` and the ``four_cycles``.

    Cycles are counted whether or not they have chords. ``closure`` is the fraction of paths that close
    into a 4-cycle, or 0 if there are no paths. For a table of multiple graphs, ``groups`` may list
    values of ``graph.by`` to include in the result even if they have no edges.
    """
    graph, by = graph.stored(), list(graph.by)
    edge_degrees = materialize(graph.degrees.join_each(graph.edges, ("u", "v"))).rows
    arcs = edge_degrees.selectExpr(
        *by,
        "stack(2, u, v, degree_v, degree_u <= degree_v, v, u, degree_u, degree_v < degree_u) AS (x, y, degree, up)",
    )
    # These lists are bounded: a vertex has at most about sqrt(2 * edges) higher-ranked neighbors.
    higher = (
        arcs.filter("up")
        .groupBy(*by, "x")
        .agg(expr("collect_list(struct(degree AS weight, y AS id)) AS ids"))
    )
    wedges = graph.degrees.hot.join(
        arcs.drop("up"), higher, [*by, "x"], size=graph.degrees.size
    )
    wedges = wedges.selectExpr(*by, "y", "degree", "inline(ids)").filter(
        "weight > degree OR weight = degree AND id > y"
    )
    closing_edges = arcs.filter("up").selectExpr(
        *by, "y AS id", "x AS y", "1 AS linked"
    )
    pair_counts = union_and_sum(
        wedges.selectExpr(*by, "id", "y", "1 AS support"),
        closing_edges,
        by=[*by, "id", "y"],
    )
    totals = union_and_sum(
        edge_degrees.selectExpr(
            *by, "1 AS edges", "(degree_u - 1) * (degree_v - 1) AS paths"
        ),
        pair_counts.select(
            *by,
            count_wedges("support").alias("four_cycles"),
            expr("linked * support AS closed"),
        ),
        *([] if groups is None else [groups.select(*by)]),
        by=by,
    )
    # Subtract closed walks: each edge of a triangle is the middle edge of one, which is not a simple path.
    totals = totals.withColumn("paths", expr("paths - 3 * (closed DIV 2)")).drop(
        "closed"
    )
    return totals.withColumn("closure", ratio(4.0 * col("four_cycles"), "paths"))
