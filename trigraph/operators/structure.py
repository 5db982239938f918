"""Edge table size statistics and adjacency lists."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from trigraph.graph import Graph, symmetrize_edges
from trigraph.plans.aggregates import count_by, with_offsets
from trigraph.plans.limits import TASK_ROWS
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import estimate_key_counts

# A sketch of 2**14 hashes is exact up to that many values and has a standard error of 0.8% beyond.
_SKETCH_LOG_SIZE = 14


def edge_count(edges: DataFrame) -> DataFrame:
    """Return a single-row breakdown of the ``src, dst`` rows in a raw edge table.

    ``num_edges = null_rows + loops + repeats + simple_edges``, and ``vertices`` counts the
    distinct endpoints of the simple edges.
    """
    counts = edges.selectExpr(
        "count(1)", "count_if(src IS NULL OR dst IS NULL)", "count_if(src = dst)"
    ).first()
    num_edges, null_rows, self_loops = counts
    valid_rows = num_edges - null_rows - self_loops
    pairs = edges.filter("src != dst").selectExpr(
        "least(src, dst) AS u", "greatest(src, dst) AS v"
    )
    degrees = count_by(
        Graph(_deduplicate_pairs(pairs, valid_rows)).endpoints, ["vertex"], "degree"
    )
    return degrees.selectExpr(
        "coalesce(sum(degree), 0) DIV 2 AS simple_edges", "count(1) AS vertices"
    ).selectExpr(
        f"{num_edges}L AS num_edges",
        f"{null_rows}L AS null_rows",
        f"{self_loops}L AS loops",
        f"{valid_rows}L - simple_edges AS repeats",
        "*",
    )


def _deduplicate_pairs(pairs: DataFrame, num_rows: int) -> DataFrame:
    """Deduplicate ``num_rows`` rows of ``u, v``, using partitions sized independently of the input files."""
    # Each task hash-aggregates its pairs and then up to twice as many endpoints.
    rows_per_task = max(TASK_ROWS.of(pairs) // 3, 1)
    if num_rows <= rows_per_task:
        return pairs.distinct()
    # Pairs with enough duplicates to fill a task bypass the shuffle. There are fewer such pairs than tasks.
    hot_pairs = materialize(
        estimate_key_counts(pairs, ["u", "v"], rows_per_task)
        .filter(col("size") > rows_per_task)
        .drop("size")
    ).rows
    other_pairs = pairs.join(broadcast(hot_pairs), ["u", "v"], "left_anti")
    return (
        other_pairs.repartition(math.ceil(num_rows / rows_per_task), "u", "v")
        .distinct()
        .union(hot_pairs)
    )


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Count the ``src, dst`` rows and estimate the graph's distinct ``vertices`` and ``edges``.

    A single scan builds two mergeable sketches per task, and only the sketches are shuffled.
    """
    src_struct = "struct(1 AS row, if(src != dst, src, NULL) AS vertex, if(src != dst, edge, NULL) AS edge)"
    dst_struct = (
        "struct(0 AS row, if(src != dst, dst, NULL) AS vertex, bigint(NULL) AS edge)"
    )
    hashed = edges.selectExpr(
        "src", "dst", "xxhash64(least(src, dst), greatest(src, dst)) AS edge"
    )

    def estimate_distinct(column: str) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_LOG_SIZE))

    return hashed.selectExpr(f"inline(array({src_struct}, {dst_struct}))").agg(
        expr("coalesce(sum(row), 0) AS num_edges"),
        estimate_distinct("vertex").alias("vertices"),
        estimate_distinct("edge").alias("edges"),
    )


def adjacency_slices(graph: Graph, max_length: int = 10_000) -> DataFrame:
    """Return each ``vertex``'s ``neighbors``, split into the fewest rows of at most ``max_length`` ids.

    A vertex's rows are numbered by ``slice`` from 0, are disjoint, and are each sorted in ascending
    order. Use this for graphs whose largest adjacency list doesn't fit in a single row.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be at least 1, got {max_length}")
    graph, key = graph.stored(), [*graph.by, "vertex"]
    arcs = graph.degrees.join(graph.arcs)
    is_long = col("degree") > max_length
    # Number long lists in hash buckets of about one slice each, so no single task processes a whole list.
    bucket = pmod(xxhash64("neighbor"), ceil(col("degree") / max_length))
    long_lists = arcs.filter(is_long).withColumns({"slice": bucket, "weight": lit(1)})
    numbered = with_offsets(long_lists, "slice", ["neighbor"], "weight", within=key)
    sliced = numbered.selectExpr(
        *key, "neighbor", f"int(offset DIV {max_length}) AS slice"
    )
    return _collect_sorted_neighbors(
        sliced.union(arcs.filter(~is_long).selectExpr(*key, "neighbor", "0")), key
    )


def adjacency(graph: Graph) -> DataFrame:
    """Return each ``vertex`` with its ``degree`` and all its ``neighbors`` in ascending order.

    A hub's list is built in parallel slices, and only the aggregated slices are merged in one task. The
    list must fit in a single row, which holds about 250 million ids; see :func:`adjacency_slices`.
    """
    key = [*graph.by, "vertex"]
    arcs = symmetrize_edges(graph.pairs.select(*graph.by, "u", "v"))
    neighbor_lists = _collect_sorted_neighbors(
        graph.hubs.scatter(arcs, ["vertex"], "slice"), key
    )
    if graph.hubs:
        neighbor_lists = neighbor_lists.groupBy(*key).agg(
            expr("sort_array(flatten(collect_list(neighbors))) AS neighbors")
        )
    return neighbor_lists.selectExpr(
        *key, "bigint(size(neighbors)) AS degree", "neighbors"
    )


def _collect_sorted_neighbors(arcs: DataFrame, key: list[str]) -> DataFrame:
    return arcs.groupBy(*key, "slice").agg(
        expr("sort_array(collect_set(neighbor)) AS neighbors")
    )
