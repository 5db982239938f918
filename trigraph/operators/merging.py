"""Merge overlapping edge sources into a single graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trigraph.graph import Graph
from trigraph.operators.triangles import triangles
from trigraph.plans.aggregates import union_and_sum


def merged_triangle_count(sources: Graph) -> DataFrame:
    """Count ``edges`` and ``triangles`` in the union of the graphs identified by ``sources.by``.

    ``shared_edges`` occur in multiple sources; ``merged_only`` triangles exist in no single source.
    """
    if len(sources.by) != 1:
        raise ValueError(f"expected one column that names the source, got {sources.by}")
    (source_col,) = sources.by
    sources = sources.stored()
    merged = Graph(
        sources.edges.groupBy("u", "v").agg(
            (F.min(source_col) < F.max(source_col)).alias("shared")
        )
    ).stored()
    return union_and_sum(
        merged.edges.selectExpr("1 AS edges", "int(shared) AS shared_edges"),
        triangles(merged).selectExpr("1 AS triangles", "1 AS merged_only"),
        triangles(sources).drop(source_col).distinct().selectExpr("-1 AS merged_only"),
    )
