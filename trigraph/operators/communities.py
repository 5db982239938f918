"""Triangle-based community detection for vertices and edges."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import IntegralType

from trigraph.graph import Graph
from trigraph.operators._blocks import label_components
from trigraph.operators._triangle_blocks import (
    Found,
    gathered_triangles,
    send_home,
    spread,
    triangle_blocks,
)
from trigraph.operators.clustering import edge_support
from trigraph.operators.cohesion import community_labels
from trigraph.operators.components import component_labels
from trigraph.plans.aggregates import count_by, union_by_name
from trigraph.plans.arrays import find_rows, factorize, sum_by_index
from trigraph.plans.blocks import Batches, Block
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def triangle_communities(graph: Graph) -> DataFrame:
    """Group edges that are triangle-connected, that is, linked by a chain of triangles with shared edges.

    Every edge in a triangle is labeled with its community's smallest edge as ``root_u, root_v``. A vertex
    may belong to several communities.

    Each block first merges its own triangles into local components, so only the links between those
    components need distributed contraction.
    """
    blocks, block_triangles = gathered_triangles(graph)
    linked = blocks.run(
        _link_local_components,
        blocks.deliver(blocks.run(_find_local_components, block_triangles)),
    )
    linked = materialize(
        linked, links=expr("coalesce(sum(if(topic = 'links', size, 0)), 0)")
    )
    links = Graph.from_edges(blocks.unpack(linked.rows, "links", ["src", "dst"]))
    labels = component_labels(links, linked.metrics["links"]).withColumnRenamed(
        "vertex", "piece"
    )
    local_components = blocks.unpack(
        linked.rows, "pieces", ["piece", "u", "v", "edges"]
    ).join(labels, "piece", "left")
    local_components = _relabel_by_min_member(
        local_components.withColumn("label", coalesce("label", "piece")),
        "struct(u, v)",
        "root",
    )
    roots = local_components.selectExpr(
        "piece", "edges", "root.u AS root_u", "root.v AS root_v"
    )
    edges = blocks.unpack(linked.rows, "edges", ["u", "v", "piece"])
    return (
        LookupTable(roots, ["piece"], load="edges")
        .join(edges)
        .select("u", "v", "root_u", "root_v")
    )


def _find_local_components(block: Block) -> Batches:
    """Label the block's triangle-connected components and send each edge's label to the block that owns the edge."""
    corners = np.sort(block.read("triangles", 3), axis=0)
    u = corners[[0, 0, 1]].ravel()
    v = corners[[1, 2, 2]].ravel()
    first_idx, edge_ids = factorize(u, v)
    u = u[first_idx]
    v = v[first_idx]
    triangle_edges = edge_ids.reshape(3, -1)
    edge_labels = label_components(
        pa.table({"u": np.tile(triangle_edges[0], 2), "v": triangle_edges[1:].ravel()})
    )
    min_edge_idx, component_ids = factorize(edge_labels["label"].to_numpy())
    global_ids = np.arange(len(min_edge_idx)) * block.blocks.count + block.number
    yield block.keep(
        "pieces",
        global_ids,
        u[min_edge_idx],
        v[min_edge_idx],
        np.bincount(component_ids),
        ascending=True,
    )
    yield block.send("sides", block.home(u, v), u, v, component_ids)


def _link_local_components(block: Block) -> Batches:
    u, v, component_ids = block.read("sides", 3)
    component_ids = component_ids * block.blocks.count + block.senders("sides")
    first_idx, edge_ids = factorize(u, v)
    links = np.stack([component_ids[first_idx][edge_ids], component_ids])
    links = links[:, links[0] != links[1]]
    yield block.keep("links", *links[:, factorize(*links)[0]], ascending=True)
    yield block.keep(
        "edges", u[first_idx], v[first_idx], component_ids[first_idx], ascending=True
    )
    yield block.keep("pieces", *block.read("pieces", 4), ascending=True)


def structural_clusters(
    graph: Graph, min_similarity: float = 0.5, min_strong_edges: int = 3
) -> DataFrame:
    """Assign each ``vertex`` a ``role`` and ``cluster_id`` using SCAN structural clustering (Xu et al., 2007).

    An edge is strong if the cosine similarity of its endpoints' closed neighborhoods is at least
    ``min_similarity``. Vertices with at least ``min_strong_edges`` strong edges are ``core``, and cores
    connected by strong edges form a cluster identified by its smallest core. Non-core vertices with a
    strong edge to a core are ``border`` and take the smallest such cluster id. Hubs and outliers
    are ``unassigned``.
    """
    graph.require_single()
    is_strong = (
        f"pow(support + 2, 2) >= {min_similarity**2}D * (degree_u + 1) * (degree_v + 1)"
    )
    strong_graph = Graph(
        edge_support(graph).filter(is_strong).select("u", "v")
    ).stored()
    cores = strong_graph.degrees.view(
        lambda df: df.filter(col("degree") >= min_strong_edges).select("vertex")
    )

    core_graph = Graph(
        cores.join_each(strong_graph.edges, ("u", "v"), "left_semi")
    ).stored()
    labeled = cores.rows.join(component_labels(core_graph), "vertex", "left")
    labeled = labeled.withColumn("label", coalesce("label", "vertex"))
    clusters = LookupTable(
        _relabel_by_min_member(labeled, "vertex", "cluster_id"), ["vertex"]
    )

    core_neighbors = clusters.join(
        strong_graph.arcs, hot=strong_graph.degrees.hot
    ).selectExpr("neighbor AS vertex", "cluster_id")
    candidates = union_by_name(
        graph.degrees.rows.select("vertex"),
        core_neighbors,
        clusters.rows.withColumn("is_core", lit(True)),
    )
    role = (
        when(F.max("is_core"), "core")
        .when(count("cluster_id") > 0, "border")
        .otherwise("unassigned")
    )
    return candidates.groupBy("vertex").agg(
        role.alias("role"), F.min("cluster_id").alias("cluster_id")
    )


def cohesive_communities(graph: Graph) -> DataFrame:
    """Partition the vertices into disjoint communities that retain as many of each member's triangles as possible.

    Returns each ``vertex`` with its ``community`` (the smallest member id), its ``triangles``
    and the ``triangles_inside`` the community. A vertex without triangles forms a singleton community.
    """
    with triangle_blocks(graph) as block_triangles:
        members = _relabel_by_min_member(
            community_labels(graph, block_triangles), "vertex", "community"
        )
        assignments = members.unionByName(
            block_triangles.loose_vertices().withColumn("community", col("vertex"))
        )
        return with_internal_triangle_counts(
            graph, block_triangles, assignments, "community"
        )


def with_internal_triangle_counts(
    graph: Graph, block_triangles: Found | None, assignments: DataFrame, group_col: str
) -> DataFrame:
    """Add to each ``vertex, <group_col>`` row its ``triangles`` and the ``triangles_inside`` its group.

    Uses ``block_triangles`` if given. A triangle is counted only if all its vertices appear in ``assignments``.
    """
    df = assignments.select("vertex", group_col)
    vertex_type, group_type = (field.dataType for field in df.schema)
    if not isinstance(group_type, IntegralType):
        df = materialize(df).rows
        encoded = count_by(df, [group_col], "_size").withColumn(
            "_number", monotonically_increasing_id()
        )
        encoded = LookupTable(encoded, [group_col], load="_size").join(df, how="left")
        counts = with_internal_triangle_counts(
            graph, block_triangles, encoded, "_number"
        ).drop("_number")
        return df.join(counts, "vertex", "left").fillna(
            0, ["triangles", "triangles_inside"]
        )
    select_exprs = [
        template.format(name)
        for name in df.columns
        for template in ("coalesce({}, 0)", "int({} IS NOT NULL)")
    ]
    with triangle_blocks(graph, block_triangles, degrees=False) as state:
        scattered = state.run(
            _scatter_assignments,
            state.blocks.deal(df.selectExpr(*select_exprs), "rows"),
        )
        schema = "vertex bigint, part bigint, triangles bigint, triangles_inside bigint"
        counts = materialize(
            state.run(
                _sum_internal_triangles,
                state.run(_count_internal_triangles, scattered),
                schema=schema,
            )
        ).rows
    casts = {
        "vertex": col("vertex").cast(vertex_type),
        "part": col("part").cast(group_type),
    }
    return counts.withColumns(casts).withColumnRenamed("part", group_col)


def _scatter_assignments(block: Block) -> Batches:
    rows = block.read("rows", 4)
    non_null_rows = rows[:, rows[1] == 1]
    row_idx = find_rows(block.read("own", 2)[:1], non_null_rows[:1])
    yield spread(
        block, "parts", *(np.append(column, 0)[row_idx] for column in non_null_rows[1:])
    )
    yield block.keep("rows", *rows, ascending=True)


def _count_internal_triangles(block: Block) -> Batches:
    corners, (has_row, group, has_group) = block.read("corners", 3), block.read(
        "parts", 3
    )
    is_internal = has_group[corners].all(axis=0) & (
        group[corners] == group[corners[0]]
    ).all(axis=0)
    masks = has_row[corners].all(axis=0), is_internal
    yield send_home(
        block,
        "counts",
        *(
            np.bincount(corners[:, mask].ravel(), minlength=len(group))
            for mask in masks
        ),
    )
    yield block.keep("rows", *block.read("rows", 4), ascending=True)


def _sum_internal_triangles(block: Block) -> Batches:
    vertex, has_vertex, group, has_group = block.read("rows", 4)
    owned_vertices = block.read("own", 2)[0]
    requested_idx = block.read("askers", 2)[0]
    vertex_idx = np.where(
        has_vertex, find_rows([vertex], [owned_vertices]), len(owned_vertices)
    )
    counts = [
        sum_by_index(requested_idx, column, len(owned_vertices) + 1)[vertex_idx]
        for column in block.read("counts", 2)
    ]
    columns = [
        pa.array(vertex, mask=has_vertex == 0),
        pa.array(group, mask=has_group == 0),
        *counts,
    ]
    yield pa.record_batch(columns, ["vertex", "part", "triangles", "triangles_inside"])


def _relabel_by_min_member(
    labeled: DataFrame, member_expr: str, output_col: str
) -> DataFrame:
    """Replace each row's arbitrary ``label`` with ``output_col``, the minimum ``member_expr`` for that label."""
    materialized = materialize(labeled).rows
    min_members = materialized.groupBy("label").agg(
        expr(f"min({member_expr}) AS {output_col}"), expr("count(1) AS size")
    )
    return (
        LookupTable(min_members, ["label"], load="size")
        .join(materialized)
        .drop("label", "size")
    )
