"""Count 4-cliques without enumerating them.

Each 4-clique is a triangle among the forward neighbors of its lowest-ranked vertex. A vertex has at
most about ``sqrt(2 * edges)`` forward neighbors, even next to a hub, so their adjacency fits in a bit
matrix. The cliques containing a triangle are found by intersecting two rows of that matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trigraph.graph import Graph
from trigraph.operators._blocks import count_cliques
from trigraph.operators.triangles import triangle_fans
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize


def four_clique_count(graph: Graph) -> DataFrame:
    """Return one row with the counts of ``triangles``, four-vertex ``cliques`` and ``triangles_in_cliques``."""
    graph.require_single()
    fans = materialize(triangle_fans(graph).filter("size(thirds) > 0")).rows
    neighborhoods = fans.groupBy("a").agg(
        expr("collect_list(struct(b, thirds)) AS fans")
    )
    schema = "a bigint, triangles bigint, cliques bigint, lone array<struct<b: bigint, c: bigint>>"
    clique_counts = materialize(neighborhoods.mapInArrow(count_cliques, schema)).rows
    extended_triangles = _triangles_with_lower_ranked_extension(
        graph, fans, clique_counts.selectExpr("a", "inline(lone)")
    )
    return union_and_sum(
        clique_counts.selectExpr(
            "triangles", "cliques", "triangles - size(lone) AS triangles_in_cliques"
        ),
        extended_triangles.selectExpr("1 AS triangles_in_cliques"),
    )


def _triangles_with_lower_ranked_extension(
    graph: Graph, fans: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidate triangles ``a, b, c`` that form a 4-clique with a vertex ranked below all three.

    Each candidate is checked by intersecting the apex lists of its edges ``a, b`` and ``a, c``.
    """
    apexes = fans.selectExpr("a AS apex", "b AS a", "explode(thirds) AS b")
    salted_apexes = graph.hubs.scatter(apexes, ["a"], "slice", by=["apex"])
    edge_apexes = (
        salted_apexes.groupBy("a", "b", "slice")
        .agg(expr("collect_list(apex) AS apexes"))
        .hint("merge")
    )
    joined = graph.hubs.replicate(candidates, ["a"], "slice").join(
        edge_apexes, ["a", "b", "slice"]
    )
    joined = joined.join(
        edge_apexes.toDF("a", "c", "slice", "other_apexes"), ["a", "c", "slice"]
    )
    return (
        joined.filter("arrays_overlap(apexes, other_apexes)")
        .select("a", "b", "c")
        .distinct()
    )
