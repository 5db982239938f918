"""Rank vertices by triangle participation."""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit, row_number

from trigraph.graph import Graph
from trigraph.operators._triangle_blocks import send_home, spread, triangle_blocks
from trigraph.operators.triangles import CORNERS, triangle_corners, triangles
from trigraph.plans.aggregates import union_and_sum, count_by
from trigraph.plans.blocks import Batches, Block
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of iterations between checkpoints. This bounds both the query plan depth and the work
# that must be recomputed after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 4


def top_triangle_vertices(graph: Graph, size: int) -> DataFrame:
    """Return the top ``size`` vertices by ``triangles`` with their rank, ``place``; ties go to the smaller id.

    ``triangles_left`` counts the triangles that remain after removing the vertex and all ranked above it.
    """
    graph.require_single()
    all_triangles = materialize(triangles(graph))
    rank_order = [desc("triangles"), asc("vertex")]
    top_vertices = (
        count_by(triangle_corners(all_triangles.rows), ["vertex"], "triangles")
        .orderBy(*rank_order)
        .limit(size)
        .withColumn("place", row_number().over(Window.orderBy(*rank_order)))
    )
    top_vertices = LookupTable(top_vertices, ["vertex"], load="triangles")

    # Attribute each triangle's removal to its highest-ranked vertex.
    ranked_triangles = top_vertices.join_each(all_triangles.rows, CORNERS, "left")
    removed = ranked_triangles.selectExpr(
        "least(place_u, place_v, place_w) AS place", "1 AS removed"
    ).dropna()
    totals = union_and_sum(top_vertices.rows, removed, by=["place"])
    remaining = lit(all_triangles.count) - F.sum("removed").over(
        Window.orderBy("place")
    )
    return totals.select(
        "place", "vertex", "triangles", remaining.alias("triangles_left")
    )


def triangle_pagerank(
    graph: Graph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex`` in a triangle, weighting edges by triangle count.

    Equivalently, every triangle passes an equal share of each vertex's score to its other two vertices.
    Triangles stay in their blocks, so an iteration shuffles only the score shares and their sums.
    """
    with triangle_blocks(graph, degrees=False) as blocks:
        even_share = 1 / max(blocks.members, 1)
        scores, messages, checkpoint = partial(_compute_scores, even_share, 0), [], None
        for iteration in range(1, iterations + 1):
            messages = [
                blocks.run(
                    _send_contributions,
                    blocks.run(partial(_scatter_score_shares, scores), *messages),
                )
            ]
            scores = partial(_compute_scores, even_share, damping)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                previous, checkpoint = checkpoint, materialize(
                    blocks.run(_store_totals, *messages)
                )
                messages = [checkpoint.rows]
                if previous:
                    previous.discard()
        result = blocks.run(
            partial(_emit_scores, scores),
            *messages,
            schema="vertex bigint, score double",
        )
        return materialize(result).rows


def _sum_contributions(block: Block) -> np.ndarray:
    """Sum the last iteration's contributions to each vertex the block owns. Floats are sent bit-cast to int64."""
    if (stored_totals := block.read("totals", 1)[0]).size:
        return stored_totals.view(float)
    return np.bincount(block.read("askers", 2)[0], block.read("sums", 1)[0].view(float))


def _store_totals(block: Block) -> Batches:
    yield block.keep("totals", _sum_contributions(block).view(np.int64))


def _compute_scores(even_share: float, damping: float, block: Block) -> np.ndarray:
    contributions = (
        _sum_contributions(block)
        if damping
        else np.zeros(block.read("own", 2).shape[1])
    )
    return (1 - damping) * even_share + damping * contributions


def _scatter_score_shares(scores: partial, block: Block) -> Batches:
    yield spread(
        block, "parts", (scores(block) / (2 * block.read("own", 2)[1])).view(np.int64)
    )


def _send_contributions(block: Block) -> Batches:
    corners = block.read("corners", 3)
    u, v, w = block.read("parts", 1)[0].view(float)[corners]
    yield send_home(
        block,
        "sums",
        np.bincount(corners.ravel(), np.concatenate([v + w, u + w, u + v])).view(
            np.int64
        ),
    )


def _emit_scores(scores: partial, block: Block) -> Batches:
    yield pa.record_batch({"vertex": block.read("own", 2)[0], "score": scores(block)})
