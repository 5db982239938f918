"""Triangle enumeration, the basis for all triangle counts.

Vertices are ranked by approximate degree, then id, and every edge is oriented toward its
higher-ranked endpoint. A triangle ``a, b, c`` in rank order is then found exactly once, as a common
out-neighbor ``c`` of ``a`` and ``b``. Hubs rank last, so a vertex's out-degree is at most about
``sqrt(2 * edges)`` regardless of its total degree (Suri and Vassilvitskii, 2011).

The search takes two shuffles: one builds each vertex's deduplicated forward adjacency list, the
other joins each list to those of its out-neighbors. The second is salted for hubs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
)

from trigraph.functions.coloring import Coloring, Runs
from trigraph.functions.measures import sorted_triple
from trigraph.graph import DegreeSketch, Graph
from trigraph.operators._packed_search import ANY_COLOR, closed_wedges
from trigraph.plans.aggregates import union_and_sum, count_by, union_by_name
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable, shuffled

CORNERS = ("u", "v", "w")

_LIGHT_IDS, _HEAVY_IDS = (
    f"sort_array(collect_set(if(weight {op} 0, id, NULL)))" for op in "=>"
)
# The number of ids in a list known not to rank above the one at ``position``, and whether any other id may.
_SKIPPED_COUNT_SQL = "least(position + 1, _ranked)"
_CAN_CLOSE_SQL = "size(ids) - least(position, _ranked) > 1"
# Spark builds a hash set from the second array, so pass the shorter one second.
_SHARED_IDS_SQL = "if(size(ids_a) < size(ids_b), array_intersect(ids_b, ids_a), array_intersect(ids_a, ids_b))"
# With many colors most sublists hold a single id, which can be checked without building a hash set.
_SHARED_COUNT_SQL = (
    "CASE WHEN size(ids_a) = 1 THEN int(array_contains(ids_b, ids_a[0])) "
    f"WHEN size(ids_b) = 1 THEN int(array_contains(ids_a, ids_b[0])) ELSE size({_SHARED_IDS_SQL}) END"
)
# Each id sets one of 64 bits, so lists whose signatures don't overlap are disjoint.
_SIGNATURE_BIT_SQL = "shiftleft(1L, int(xxhash64(id) & 63))"
_SIGNATURE_SQL = f"bit_or({_SIGNATURE_BIT_SQL})"


def triangles(
    graph: Graph, carry: str | None = None, packed: bool = False
) -> DataFrame:
    """List every triangle once, as ``u < v < w``.

    ``carry`` names an edge attribute to include. Its values on the three edges are returned, in
    no particular order, with the suffixes ``_1``, ``_2`` and ``_3``.

    With ``packed`` and no ``carry``, adjacency lists are shuffled as compressed messages. That
    shuffles far fewer bytes, but takes more stages and runs Python on the executors.
    """
    if packed and not carry:
        arcs = _forward_arcs(graph).withColumns(
            {"color": lit(0), "third": lit(ANY_COLOR)}
        )
        triangles_df = _packed_search(arcs, graph.by, graph.sketch.pairs)
        return triangles_df.select(*graph.by, *sorted_triple(("a", "b", "c"), CORNERS))
    triangles_df = _join_forward_lists(graph, carry).withColumn(
        "c", expr(f"explode({_SHARED_IDS_SQL})")
    )
    edge_values = []
    if carry:
        edge_values = [
            col("value_ab").alias(f"{carry}_1"),
            expr(f"values_a[array_position(ids_a, c) - 1] AS {carry}_2"),
            expr(f"values_b[array_position(ids_b, c) - 1] AS {carry}_3"),
        ]
    return triangles_df.select(
        *graph.by, *sorted_triple(("a", "b", "c"), CORNERS), *edge_values
    )


def triangle_count(graph: Graph) -> DataFrame:
    """Return the exact ``triangles`` count: one row, or one per ``graph.by`` group that has triangles."""
    return count_by(triangles(graph), graph.by, "triangles")


def triangle_count_in_colors(graph: Graph, coloring: Coloring) -> DataFrame:
    """Count ``triangles`` exactly using :func:`triangles_by_third_color`. The count is the same for every coloring."""
    counts = triangles_by_third_color(graph, Runs([coloring]), packed=True)
    return union_and_sum(counts.select(*graph.by, "triangles"), by=graph.by)


def triangles_by_third_color(
    graph: Graph, runs: Runs, packed: bool = False
) -> DataFrame:
    """Count ``triangles`` per ``run``, edge ``a, b`` and ``color`` of the higher-ranked third vertex.

    Every forward adjacency list is split into one sublist per color, and only sublists of the same
    color are intersected. With ``C`` colors the longest array that is built, shuffled or hashed is
    about ``C`` times shorter, at the cost of up to ``C`` rows per edge. Each run counts every triangle
    once, from its own sublists, without enumerating the triangles.

    Most of those rows would yield no triangle. To prune them, each edge is first joined to a summary of
    ``b``'s full list (minimum rank and bit signature), and only the ids of ``a`` that could match are shuffled.

    With ``packed``, sublists are shuffled as compressed messages, so many short ones cost little more than
    a few long ones. Only positive counts are then returned, and a count may be split across several rows.
    """
    if packed:
        return _packed_by_third_color(graph, runs)
    # A single shuffle by vertex is reused for all runs, the sublists and the summaries.
    vertex_keys = [*graph.by, "vertex"]
    num_pairs = graph.sketch.pairs
    arcs = _forward_arcs(graph).selectExpr(
        *graph.by, "a AS vertex", "coalesce(id, 0) AS id", "weight"
    )
    arcs = arcs.repartition(*vertex_keys).distinct()
    colored = arcs.select("*", inline(runs.parameters)).withColumn(
        "color", coalesce(runs.color("id"), lit(0))
    )
    sublists = colored.groupBy(*vertex_keys, "run", "color").agg(
        expr("collect_list(id) AS ids"),
        expr("max(weight) AS top"),
        expr(f"{_SIGNATURE_SQL} AS offered"),
    )

    summaries = arcs.groupBy(*vertex_keys).agg(
        expr("min(weight) AS bottom"), expr(f"{_SIGNATURE_SQL} AS wanted")
    )
    summaries = summaries.withColumnRenamed("vertex", "b")
    edges = graph.hubs.join(
        arcs.withColumnRenamed("id", "b"),
        summaries,
        ["b"],
        also=graph.by,
        size=num_pairs,
    )
    probes = sublists.join(shuffled(edges, num_pairs), vertex_keys)
    probes = probes.filter(
        "offered & wanted != 0 AND top >= bottom AND (top > weight OR array_max(ids) > b)"
    )
    candidate_ids_sql = (
        f"filter(ids, id -> id != b AND {_SIGNATURE_BIT_SQL} & wanted != 0) AS ids_a"
    )
    probes = probes.selectExpr(
        *graph.by, "vertex AS a", "b", "run", "color", candidate_ids_sql
    )
    targets = sublists.selectExpr(
        *graph.by, "vertex AS b", "run", "color", "ids AS ids_b"
    )
    joined = graph.hubs.join(
        probes,
        targets,
        ["b"],
        also=[*graph.by, "run", "color"],
        size=num_pairs * len(runs),
    )
    return joined.selectExpr(
        *graph.by, "run", "a", "b", "color", f"{_SHARED_COUNT_SQL} AS triangles"
    )


def _packed_by_third_color(graph: Graph, runs: Runs) -> DataFrame:
    arcs = (
        _forward_arcs(graph)
        .withColumnRenamed("a", "vertex")
        .select("*", inline(runs.parameters))
    )
    color_cols = runs.color("id").alias("color"), lit(ANY_COLOR).alias("third")
    arcs = arcs.select(
        *graph.by, "run", col("vertex").alias("a"), "id", "weight", *color_cols
    )
    counts = _packed_search(
        arcs, [*graph.by, "run"], graph.sketch.pairs * len(runs), counted=True
    )
    return counts.selectExpr(
        *graph.by, "run", "a", "b", "int(color) AS color", "int(triangles) AS triangles"
    )


def triangle_count_by_colors(
    graph: Graph, color: Column, third_color: Column, sketch: DegreeSketch
) -> DataFrame:
    """Return partial counts of each simple graph's ``edges`` and of its ``triangles`` with the requested colors.

    ``color`` is the color of vertex ``id``, and ``third_color`` is the color required of the third vertex of a
    triangle on the edge ``a, id``. Other triangles are not searched for. ``sketch`` ranks the vertices.
    """
    arcs = _forward_arcs(graph, sketch=sketch).withColumns(
        {"color": color, "third": third_color}
    )
    graph_ids = _numbered_graphs(arcs, graph.by)
    triangle_counts = _search_numbered_graphs(arcs, graph_ids, counted=True).select(
        *graph.by, "triangles"
    )
    return union_by_name(
        graph_ids.rows.selectExpr(*graph.by, "_arcs AS edges"), triangle_counts
    )


def triangle_fans(graph: Graph) -> DataFrame:
    """Return each edge once, from ``a`` to the higher-ranked ``b``, with its fan of triangles.

    ``thirds`` holds the common neighbors that rank above both, so every triangle is in exactly one fan.
    Per-vertex and per-edge counts build on this result, because it provides both the deduplicated
    edges and the triangles without another shuffle.
    """
    fans = _join_forward_lists(graph, every_edge=True)
    return fans.selectExpr(
        *graph.by, "a", "b", f"coalesce({_SHARED_IDS_SQL}, array()) AS thirds"
    )


def triangle_corners(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into three rows, one per ``vertex``, keeping its other columns."""
    return triangles_df.withColumn("vertex", explode(array(*CORNERS))).drop(*CORNERS)


def numbered_triangles(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Materialize the edges, each with a unique ``edge`` id, and the triangles as triples of edge ids.

    The ids are written before anything reads them, so a retried task can't reassign them.
    """
    edges, triangles_df = ranked_triangles(graph)
    edges = edges.selectExpr("least(a, b) AS u", "greatest(a, b) AS v", "edge")
    return (
        edges,
        materialize(
            triangles_df.selectExpr("ab AS edge_1", "ac AS edge_2", "bc AS edge_3")
        ).rows,
    )


def ranked_triangles(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the materialized edges ``a, b, edge`` and the triangles ``a, b, c`` with edge ids ``ab, ac, bc``.

    Vertices are in rank order. The edges of a forward adjacency list get consecutive ids, so the
    search only needs one edge id per list instead of one per neighbor.
    """
    graph.require_single()
    exploded_ids = expr("posexplode(ids) AS (position, b)")
    indexed = (
        _forward_lists(graph)
        .select("*", exploded_ids)
        .withColumn("start", monotonically_increasing_id())
    )
    adjacency = materialize(indexed.filter("position = 0").drop("position", "b")).rows
    edges = adjacency.select("*", exploded_ids).withColumn(
        "edge", expr("start + position")
    )
    probes = edges.filter(_CAN_CLOSE_SQL).selectExpr(
        "a",
        "b",
        "edge AS ab",
        f"{_SKIPPED_COUNT_SQL} - position - 1 AS shift",
        f"slice(ids, {_SKIPPED_COUNT_SQL} + 1, size(ids)) AS ids_a",
    )
    targets = adjacency.selectExpr("a AS b", "ids AS ids_b", "start")
    triangles_df = graph.hubs.join(probes, targets, ["b"], size=graph.sketch.pairs)
    triangles_df = triangles_df.withColumn("c", expr(f"explode({_SHARED_IDS_SQL})"))
    edge_ids = [
        "ab",
        "ab + shift + array_position(ids_a, c) AS ac",
        "start + array_position(ids_b, c) - 1 AS bc",
    ]
    return edges.select("a", "b", "edge"), triangles_df.selectExpr(
        "a", "b", "c", *edge_ids
    )


def _packed_search(
    arcs: DataFrame, by: Sequence[str], num_arcs: int, counted: bool = False
) -> DataFrame:
    """Run :func:`closed_wedges` on a single graph of about ``num_arcs`` arcs, or on each graph keyed by ``by``."""
    if not by:
        return closed_wedges(arcs.withColumn("_graph", lit(0)), num_arcs, counted)
    return _search_numbered_graphs(arcs, _numbered_graphs(arcs, by), counted)


def _numbered_graphs(arcs: DataFrame, by: Sequence[str]) -> LookupTable:
    graph_ids = count_by(arcs, by, "_arcs").withColumn(
        "_graph", monotonically_increasing_id()
    )
    return LookupTable(
        graph_ids, by, load="_arcs", arcs=expr("coalesce(sum(_arcs), 0)")
    )


def _search_numbered_graphs(
    arcs: DataFrame, graph_ids: LookupTable, counted: bool
) -> DataFrame:
    triangles_df = closed_wedges(
        graph_ids.join(arcs), graph_ids.stored.metrics["arcs"], counted
    )
    return LookupTable(graph_ids.rows, ["_graph"], load="_arcs").join(triangles_df)


def _forward_lists(graph: Graph, carry: str | None = None) -> DataFrame:
    """Collect the out-neighbor ``ids`` of each vertex ``a``; the first ``_ranked`` are the lowest, in rank order.

    Light vertices rank by id alone. Sorting heavy vertices by rank is only worthwhile when the lists
    are long or include an edge attribute.
    """
    arcs_by_source = _forward_arcs(graph, carry).groupBy(*graph.by, "a")
    if not (carry or graph.sketch.dense):
        ids = expr(f"concat({_LIGHT_IDS}, {_HEAVY_IDS}) AS ids")
        return arcs_by_source.agg(ids, expr(f"size({_LIGHT_IDS}) AS _ranked"))
    neighbor_sql = "struct(weight, id, value)" if carry else "struct(weight, id)"
    adjacency = arcs_by_source.agg(
        expr(f"sort_array(collect_set({neighbor_sql})) AS heads")
    )
    value_cols = ["heads.value AS values"] if carry else []
    return adjacency.selectExpr(
        *graph.by, "a", "heads.id AS ids", "size(heads) AS _ranked", *value_cols
    )


def _join_forward_lists(
    graph: Graph, carry: str | None = None, every_edge: bool = False
) -> DataFrame:
    """Join each edge from ``a`` to ``b`` with the forward adjacency lists of both endpoints.

    Edges that can't form a triangle are dropped unless ``every_edge`` is set. Only the part of
    ``a``'s list that may rank above ``b`` is shuffled.
    """
    array_cols = ["ids", "values"] if carry else ["ids"]
    adjacency = _forward_lists(graph, carry)
    edges = adjacency.selectExpr("*", "posexplode(ids) AS (position, b)")
    probes = (edges if every_edge else edges.filter(_CAN_CLOSE_SQL)).selectExpr(
        *graph.by,
        "a",
        "b",
        *(
            f"slice({name}, {_SKIPPED_COUNT_SQL} + 1, size(ids)) AS {name}_a"
            for name in array_cols
        ),
        *(["values[position] AS value_ab"] if carry else []),
    )
    targets = adjacency.selectExpr(
        *graph.by, "a AS b", *(f"{name} AS {name}_b" for name in array_cols)
    )
    return graph.hubs.join(
        probes,
        targets,
        ["b"],
        "left" if every_edge else "inner",
        graph.by,
        graph.sketch.pairs,
    )


def _forward_arcs(
    graph: Graph, carry: str | None = None, sketch: DegreeSketch | None = None
) -> DataFrame:
    """Orient each pair from its lower-ranked endpoint ``a``; ``id`` and ``weight`` describe the other endpoint."""
    heavy = (sketch or graph.sketch).heavy
    # Duplicate rows get the same salt, so deduplicate before a shuffle join.
    weighted = heavy.join_each(
        graph.pairs if heavy.fits_broadcast else graph.edges, ("u", "v"), "left"
    )
    ascending = "coalesce(weight_u, 0) <= coalesce(weight_v, 0)"
    return weighted.selectExpr(
        *graph.by,
        *([f"{carry} AS value"] if carry else []),
        # Declaring the key non-null keeps the optimizer from adding a null filter to just one of
        # the two consumers of the adjacency lists, which would shuffle the edges twice.
        f"coalesce(if({ascending}, u, v), 0) AS a",
        f"if({ascending}, v, u) AS id",
        "greatest(weight_u, weight_v, 0) AS weight",
    )
