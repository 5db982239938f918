"""Sample edges, triangles and wedges (two-edge paths).

Sampling uses a seeded hash of each item, so a sample is reproducible for a given seed and doesn't
depend on row order, partitioning, duplicates or task retries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from trigraph.functions.measures import degree_bucket, ratio, uniform_hash
from trigraph.graph import Graph
from trigraph.operators.triangles import triangle_count, triangles
from trigraph.plans.aggregates import union_and_sum, count_by
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable, with_join_hint
from trigraph.sources.tables import write_table


def store_edge_sample(graph: Graph, path: str, one_in: int, seed: int = 0) -> Graph:
    """Sample each edge independently with probability ``1 / one_in`` and write a new table at ``path``."""
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    sample = graph.subgraph(
        graph.pairs.filter(uniform_hash(seed, "u", "v") <= 1 / one_in)
    )
    return Graph(write_table(sample.edges, path), graph.by)


def estimate_from_edge_sample(sample: Graph, one_in: int) -> DataFrame:
    """Count the ``sampled_edges`` and scale their triangle count by ``one_in**3`` to get an ``estimate``."""
    return union_and_sum(
        sample.edges.selectExpr(*sample.by, "1 AS sampled_edges"),
        triangle_count(sample).selectExpr(
            *sample.by, f"triangles * {one_in**3} AS estimate"
        ),
        by=sample.by,
    )


def sample_triangles(graph: Graph, size: int, seed: int = 0) -> DataFrame:
    """Sample ``size`` triangles uniformly without replacement, or return all if there are fewer.

    The triangles with the smallest hashes are selected, so each task emits only its local top ``size``.
    """
    graph.require_single()
    return (
        triangles(graph)
        .orderBy(uniform_hash(seed, "u", "v", "w"), "u", "v", "w")
        .limit(size)
    )


def approx_clustering_by_degree(
    graph: Graph, error: float = 0.02, failure_odds: float = 1e-6, seed: int = 0
) -> DataFrame:
    """Estimate ``mean_clustering`` per degree bucket by wedge sampling.

    Degree-1 vertices are excluded. The sample size per bucket comes from Hoeffding's bound and is
    independent of graph size: the estimate is off by more than ``error`` with probability about
    ``failure_odds`` (Seshadhri, Pinar and Kolda, 2013).
    """
    graph.require_single()
    num_samples = math.ceil(math.log(2 / failure_odds) / (2 * error**2))
    graph = graph.stored()
    candidates = graph.degrees.rows.filter("degree >= 2").withColumn(
        "degree_from", degree_bucket("degree")
    )
    buckets = LookupTable(
        count_by(candidates, ["degree_from"], "vertices"),
        ["degree_from"],
        load="vertices",
    )
    # Small buckets use all their vertices as wedge centers; large ones are downsampled to about num_samples.
    centers = buckets.join(candidates).filter(
        uniform_hash(seed, "vertex") * col("vertices") <= num_samples
    )

    # Pairs drawn from a random subset of the neighbors are still uniform, so a hub's
    # neighbor list can be downsampled to a bounded pool.
    neighbor_pools = (
        LookupTable(centers, ["vertex"], load="degree")
        .join(graph.arcs)
        .filter(
            uniform_hash(seed, "vertex", "neighbor") * col("degree") <= 4 * num_samples
        )
        .groupBy("degree_from", "vertices", "vertex")
        .agg(expr("sort_array(collect_list(neighbor)) AS pool"))
    )
    wedges = materialize(
        count_by(
            _sample_wedges(neighbor_pools, num_samples, seed),
            ["degree_from", "u", "v"],
            "tested",
        )
    )
    closed_wedges = graph.edges.join(
        with_join_hint(wedges.rows, wedges.count), ["u", "v"]
    )
    totals = union_and_sum(
        buckets.rows,
        wedges.rows.select("degree_from", "tested"),
        closed_wedges.selectExpr("degree_from", "tested AS closed"),
        by=["degree_from"],
    )
    return totals.select(
        "degree_from", "vertices", ratio("closed", "tested").alias("mean_clustering")
    )


def _sample_wedges(neighbor_pools: DataFrame, num_samples: int, seed: int) -> DataFrame:
    """Split each bucket's samples evenly across its centers, drawing two distinct neighbors ``u < v`` per sample."""
    draws = neighbor_pools.selectExpr(
        "*", f"explode(sequence(1, int(ceil({num_samples} / vertices)))) AS draw"
    )
    first_index = f"pmod(xxhash64({seed}, vertex, draw), size(pool))"
    second_index = f"({first_index} + 1 + pmod(xxhash64({seed}, vertex, -draw), size(pool) - 1)) % size(pool)"
    endpoints = draws.selectExpr(
        "degree_from", f"pool[{first_index}] AS x", f"pool[{second_index}] AS y"
    )
    return endpoints.selectExpr(
        "degree_from", "least(x, y) AS u", "greatest(x, y) AS v"
    )
