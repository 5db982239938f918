"""Find each vertex's circles: the connected components of its ego network (Epasto et al., 2017).

An *arc* is a (vertex, neighbor) pair, and a triangle links the two arcs at each of its corners.
Circles are the connected components of these links. The links of many non-hub vertices share a
bounded block, in which one task computes all their circles. A hub's links are spread across several
blocks, and its partial circles are then merged by contraction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trigraph.graph import Graph
from trigraph.operators._blocks import label_components_with_degrees, map_blocks
from trigraph.operators.components import component_labels
from trigraph.operators.triangles import ranked_triangles
from trigraph.plans.limits import TASK_ROWS
from trigraph.plans.scratch import ScratchTable, materialize
from trigraph.plans.skew import HotKeys, LookupTable


def neighbor_circles(graph: Graph) -> DataFrame:
    """Return one row per ``vertex`` and ``circle``. A circle's id is its smallest member.

    ``members`` counts the vertex's neighbors in the circle and ``triangles`` the edges between them. A neighbor
    that is not linked to any other forms a singleton circle.
    """
    circles = circle_members(graph).groupBy("vertex", "label")
    return circles.agg(
        expr("min(neighbor) AS circle"),
        expr("count(1) AS members"),
        expr("sum(support) DIV 2 AS triangles"),
    ).drop("label")


def circle_members(graph: Graph) -> DataFrame:
    """Return each ``vertex, neighbor`` with an arbitrary circle ``label`` and its ``support`` (triangle count)."""
    edges, triangles_df = ranked_triangles(graph)
    arcs = edges.selectExpr(
        "stack(2, a, b, 2 * edge, b, a, 2 * edge + 1) AS (vertex, neighbor, arc)"
    )
    return arcs.join(
        _labeled_arcs(materialize(triangles_df)), "arc", "left"
    ).selectExpr(
        "vertex",
        "neighbor",
        "coalesce(label, arc) AS label",
        "coalesce(support, 0) AS support",
    )


def _corner_arc_pairs(found: DataFrame) -> DataFrame:
    """Return the two arcs ``u, v`` at each corner (``center``) of each triangle."""
    corners = "a, 2 * ab, 2 * ac, b, 2 * ab + 1, 2 * bc, c, 2 * ac + 1, 2 * bc + 1"
    return found.selectExpr(f"stack(3, {corners}) AS (center, x, y)").toDF(
        "center", "u", "v"
    )


def _labeled_arcs(found: ScratchTable) -> DataFrame:
    """Return the ``label`` and ``support`` of each ``arc`` that is part of a triangle."""
    hubs = HotKeys.from_sample(found.rows, ["center"], _corner_arc_pairs)
    shuffle_partitions = int(
        found.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = max(
        shuffle_partitions, math.ceil(3 * found.count / TASK_ROWS.of(found.rows))
    )
    links = _corner_arc_pairs(found.rows)
    is_hub = hubs.holds(["center"])

    def label_per_block(df: DataFrame, *partition_keys: str) -> DataFrame:
        schema = "vertex bigint, label bigint, degree bigint"
        labels = map_blocks(
            df.repartition(num_blocks, *partition_keys),
            label_components_with_degrees,
            schema,
        )
        return labels.toDF("arc", "label", "support")

    non_hub_labels = label_per_block(links.filter(~is_hub), "center")
    if not hubs:
        return non_hub_labels

    # When an arc appears in several blocks, its partial labels all belong to one circle and must be merged.
    partial_labels = materialize(
        label_per_block(
            hubs.scatter(links.filter(is_hub), ["center"], "piece"), "center", "piece"
        )
    ).rows
    arcs = materialize(
        partial_labels.groupBy("arc").agg(
            expr("min(label) AS lead"), expr("sum(support) AS support")
        )
    ).rows
    label_graph = Graph.from_edges(
        partial_labels.join(arcs, "arc"), "label", "lead"
    ).stored()
    joined = LookupTable(component_labels(label_graph), ["vertex"]).join(
        arcs, "lead", "left"
    )
    return non_hub_labels.union(
        joined.selectExpr("arc", "coalesce(label_lead, lead) AS label", "support")
    )
