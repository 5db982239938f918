"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

In each iteration, every vertex merges into the member of its neighborhood with the smallest hash. This
removes a constant fraction of the vertices regardless of topology, so long chains take a logarithmic
number of iterations, and each iteration processes a smaller graph than the previous one.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trigraph.graph import Graph, symmetrize_edges
from trigraph.operators._blocks import label_components, map_blocks
from trigraph.operators._packed_components import packed_component_labels
from trigraph.operators.clustering import vertex_triangles
from trigraph.plans.limits import BROADCAST_ROWS, FINISH_LINKS
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import HotKeys, LookupTable


def component_labels(
    graph: Graph, num_pairs: int = 0, hubs: HotKeys | None = None
) -> DataFrame:
    """Assign each ``vertex`` a ``label``: the id of a representative vertex of its connected component.

    If the estimated ``num_pairs`` exceeds the broadcast threshold, edges are shuffled in compressed
    batches. Vertices then merge into any ``hubs`` first, which saves iterations but may change the labels.
    """
    graph.require_single()
    if num_pairs > BROADCAST_ROWS.of(graph.pairs):
        return packed_component_labels(
            graph.pairs.select("u", "v"), num_pairs, hubs.pieces if hubs else ()
        )
    merges: list[LookupTable] = []
    edges = graph.pairs.select("u", "v")
    checkpoint = None
    for iteration in itertools.count():
        merges.append(_choose_merges(edges, iteration))
        contracted = Graph.from_edges(
            merges[-1].join_each(edges, ("u", "v")), "label_u", "label_v"
        )
        previous_checkpoint = checkpoint
        checkpoint = materialize(contracted.edges)
        edges = checkpoint.rows
        if previous_checkpoint:
            previous_checkpoint.discard()
        if checkpoint.count <= FINISH_LINKS.of(edges):
            break

    # The remaining edges are known to fit in one task. Label them there, then propagate back through the merges.
    labels = map_blocks(
        edges.coalesce(1), label_components, "vertex bigint, label bigint"
    )
    for merge in reversed(merges):
        label_lookup = LookupTable(labels, ["vertex"])
        members = merge.rows.selectExpr("vertex", "label AS leader")
        labels = label_lookup.join(members, "leader", "left", hot=merge.hot).selectExpr(
            "vertex", "coalesce(label_leader, leader) AS label"
        )
    return labels


def component_triangle_counts(graph: Graph) -> DataFrame:
    """Count ``vertices``, ``edges`` and ``triangles`` per ``component``, identified by its smallest vertex id."""
    labels = component_labels(graph, graph.sketch.pairs, graph.hubs)
    components = (
        vertex_triangles(graph, packed=True).join(labels, "vertex").groupBy("label")
    )
    return components.agg(
        expr("min(vertex) AS component"),
        expr("count(1) AS vertices"),
        expr("sum(degree) DIV 2 AS edges"),
        expr("sum(triangles) DIV 3 AS triangles"),
    ).drop("label")


def _choose_merges(edges: DataFrame, iteration: int) -> LookupTable:
    """Map each ``vertex`` to the ``label`` it merges into: itself or a neighbor, whichever has the smallest hash."""
    min_hash_neighbors = (
        symmetrize_edges(edges)
        .groupBy("vertex")
        .agg(
            expr(f"min_by(neighbor, xxhash64({iteration}, neighbor)) AS best"),
            expr("count(1) AS degree"),
        )
    )
    label_expr = f"if(xxhash64({iteration}, best) < xxhash64({iteration}, vertex), best, vertex) AS label"
    return LookupTable(
        min_hash_neighbors.selectExpr("vertex", label_expr, "degree"),
        ["vertex"],
        load="degree",
    )
