"""Approximate triangle counting by sampling monochrome edges (Pagh and Tsourakakis, 2012).

With ``C`` colors, one edge in ``C`` and one triangle in ``C**2`` is monochrome, so ``C**2`` times
the monochrome triangle count estimates the total.

All runs share one triangle search. With few runs, each run's edges are searched as a separate graph.
With many, the search covers the edges that are monochrome in any run, so it never scans or shuffles
more than one exact count does, regardless of the number of runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    inline,
    lit,
    median,
    sqrt,
    stddev_samp,
    try_divide,
)

from trigraph.functions.coloring import DEFAULT_MODULUS, Coloring, Runs
from trigraph.functions.literals import single_row_df
from trigraph.functions.measures import sorted_triple
from trigraph.graph import Graph
from trigraph.operators.clustering import supported_edges
from trigraph.operators.color_groups import triangles_by_color
from trigraph.operators.coloring_table import (
    MIN_DROPPED_SHARE,
    Colorings,
    ColoringTable,
    LiteralColorings,
)
from trigraph.operators.links import common_neighbors
from trigraph.operators.triangles import CORNERS, triangle_corners, triangles
from trigraph.plans.aggregates import union_and_sum, count_by, union_by_name
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable, with_join_hint

# Up to this many colorings are inlined as literals in the plan. More are stored in a table and joined.
MAX_PLANNED_RUNS = 256
# Approximate number of vertex ids that the search shuffles per edge of an unsampled graph.
_WEDGES_PER_EDGE = 4
_SCALE = "bigint(num_colors) * num_colors AS estimate"


def build_colorings(spark: SparkSession, runs: Runs) -> Colorings:
    """Return literal colorings for up to ``MAX_PLANNED_RUNS`` runs, and a materialized table otherwise."""
    return (
        ColoringTable.of(spark, runs)
        if len(runs) > MAX_PLANNED_RUNS
        else LiteralColorings(spark, runs)
    )


def sparsify_graph(graph: Graph, runs: Runs) -> Graph:
    """Return a subgraph that contains the monochrome triangles of every run."""
    should_filter = (
        len(runs) <= MAX_PLANNED_RUNS
        and _dropped_edge_fraction(runs) >= MIN_DROPPED_SHARE
    )
    return (
        graph.subgraph(LiteralColorings(graph.spark, runs).needed_rows(graph.pairs))
        if should_filter
        else graph
    )


def single_color_triangles(graph: Graph, runs: Runs) -> DataFrame:
    """List the monochrome triangles of each ``run``, along with its ``num_colors``."""
    if len(runs) > MAX_PLANNED_RUNS:
        return _stored_run_triangles(graph, ColoringTable.of(graph.spark, runs))
    kept_fractions = [1 / coloring.num_colors for coloring in runs.colorings]
    if len(runs) < 2 or not _cheaper_apart(
        sum(kept_fractions),
        sum(fraction**2 for fraction in kept_fractions),
        _dropped_edge_fraction(runs),
    ):
        return (
            triangles(sparsify_graph(graph, runs))
            .select("*", inline(runs.parameters))
            .filter(runs.same_color(*CORNERS))
        )
    run_edges = (
        sparsify_graph(graph, runs)
        .pairs.select("*", inline(runs.parameters))
        .filter(runs.same_color("u", "v"))
    )
    triangles_df = triangles(
        Graph(
            run_edges.select(*graph.by, "run", "u", "v"),
            (*graph.by, "run"),
            graph.repeats,
        )
    )
    with_parameters = triangles_df.withColumn(
        "coloring", element_at(runs.parameters, col("run"))
    )
    return with_parameters.select(*graph.by, *CORNERS, "coloring.*")


def approx_triangle_count(graph: Graph, coloring: Coloring) -> DataFrame:
    """Return the triangle count ``estimate`` for one coloring. It is exact if there is only one color."""
    estimate = (col("triangles") * coloring.num_colors**2).alias("estimate")
    return union_and_sum(
        triangles_by_color(graph, coloring).select(*graph.by, estimate), by=graph.by
    )


def run_estimates(
    graph: Graph, runs: Runs, groups: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``run`` with its coloring parameters and ``estimate``, including zero estimates.

    For a table of several graphs, ``groups`` lists the distinct values of ``graph.by``, so that a
    graph whose edges were all removed during cleaning still appears in the output.
    """
    if len(runs) > MAX_PLANNED_RUNS:
        return table_estimates(graph, ColoringTable.of(graph.spark, runs), groups)
    keys = [*graph.by, "run"]
    all_runs = (
        _distinct_groups(graph, groups)
        .select(*graph.by, inline(runs.parameters))
        .select(*keys)
    )
    totals = union_and_sum(
        all_runs, single_color_triangles(graph, runs).selectExpr(*keys, _SCALE), by=keys
    )
    with_parameters = totals.withColumn(
        "coloring", element_at(runs.parameters, col("run"))
    )
    return with_parameters.select(*graph.by, "coloring.*", "estimate")


def table_estimates(
    graph: Graph, colorings: ColoringTable, groups: DataFrame | None = None
) -> DataFrame:
    """Return the output of :func:`run_estimates` for any number of stored colorings, using one search."""
    all_runs = (
        colorings.every_run(_distinct_groups(graph, groups))
        if graph.by
        else colorings.rows
    )
    return _scale_to_estimates(
        _stored_run_triangles(graph, colorings), all_runs, graph.by
    )


def median_estimate(estimates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of ``runs`` and the exact median ``estimate``, averaging the middle two for an even count."""
    return estimates.groupBy(*by).agg(
        expr("count(1) AS runs"), median("estimate").alias("estimate")
    )


def estimate_accuracy(graph: Graph, colorings: ColoringTable) -> DataFrame:
    """Compare the stored colorings' estimates with the exact count, per ``num_colors`` and ``p``.

    Errors are relative to ``triangles``, and are null if the graph has no triangles.
    """
    graph.require_single()
    all_triangles = materialize(triangles(graph))
    estimates = _scale_to_estimates(
        colorings.single_color_runs(all_triangles.rows, *CORNERS), colorings.rows
    )
    with_exact_count = estimates.withColumn(
        "triangles", lit(all_triangles.count).cast("bigint")
    )
    return with_exact_count.groupBy("num_colors", "p").agg(
        expr("count(1) AS runs"),
        expr("max(triangles) AS triangles"),
        expr("avg(estimate) AS mean_estimate"),
        expr("stddev_samp(estimate) AS std_estimate"),
        expr(
            "try_divide(abs(median(estimate) - max(triangles)), max(triangles)) AS median_error"
        ),
        expr("max(try_divide(abs(estimate - triangles), triangles)) AS worst_error"),
    )


def predicted_errors(
    graph: Graph, pilot: Coloring, color_counts: Sequence[int], target: float
) -> DataFrame:
    """Predict the estimation error for each of ``color_counts`` from one pilot run.

    With independent colors, one run's variance is ``T * (C**2 - 1) + S * (C - 1)``, where ``T``
    counts triangles and ``S`` the ordered pairs of triangles that share an edge. Both are estimated
    from the pilot sample. A few edges between hubs can dominate ``S`` and a sample would miss them,
    so edges whose endpoints both have degree above ``sqrt(vertices)`` are counted exactly.

    ``run_error`` is one run's standard deviation relative to ``T``, and ``runs_needed`` is the number of
    runs required to reduce the error of their mean to ``target``. Both are null if no triangle is found.
    """
    graph.require_single()
    graph = graph.stored()
    hubs = LookupTable(
        graph.degrees.rows.filter(col("degree") > math.sqrt(graph.degrees.size)),
        ["vertex"],
        "degree",
    )
    heavy_edges = materialize(hubs.join_each(graph.edges, ("u", "v")))
    heavy_edge_triangles = materialize(
        common_neighbors(graph, heavy_edges.rows).select(*CORNERS)
    ).rows
    exact_triangles = heavy_edge_triangles.select(
        *sorted_triple(CORNERS, CORNERS)
    ).distinct()
    sampled_triangles = materialize(
        triangles(sparsify_graph(graph, Runs([pilot])))
    ).rows
    light_edges = supported_edges(graph, sampled_triangles).edges.join(
        with_join_hint(heavy_edges.rows, heavy_edges.count), ["u", "v"], "left_anti"
    )
    overlaps_expr = "double(support) * (support - 1)"
    totals = union_and_sum(
        exact_triangles.selectExpr("1 AS triangles"),
        sampled_triangles.join(exact_triangles, list(CORNERS), "left_anti").selectExpr(
            f"{pilot.num_colors**2}L AS triangles"
        ),
        count_by(heavy_edge_triangles, ["u", "v"], "support").selectExpr(
            f"{overlaps_expr} AS overlaps"
        ),
        light_edges.selectExpr(f"{overlaps_expr} * {pilot.num_colors**3} AS overlaps"),
    )
    variance = expr(
        "triangles * (pow(num_colors, 2) - 1) + overlaps * (num_colors - 1)"
    )
    error = try_divide(sqrt(variance), "triangles")
    return totals.withColumn("num_colors", explode(lit(list(color_counts)))).select(
        "num_colors",
        error.alias("run_error"),
        (floor((error / target) ** 2) + 1).alias("runs_needed"),
    )


def adaptive_estimate(
    graph: Graph,
    colorings: DataFrame,
    tolerance: float = 0.02,
    min_runs: int = 3,
    first_wave: int = 8,
) -> DataFrame:
    """Evaluate runs in order until the relative standard error of the mean is within ``tolerance``.

    ``colorings`` are the rows of a :class:`ColoringTable`, with runs numbered from 1.
    Returns the running ``mean_estimate`` and ``std_error`` up to the first ``converged`` run, or
    for all runs if none converges. Runs are evaluated in batches that start at size ``first_wave``
    and grow fourfold, stopping after the batch that converges.
    """
    graph.require_single()
    # There is only one row per run, so an unpartitioned window is cheap.
    running_window = Window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    mean = col("mean_estimate")
    error = col("std_error")
    running_stats = {
        "mean_estimate": avg("estimate").over(running_window),
        "std_error": stddev_samp("estimate").over(running_window) / sqrt("run"),
    }
    converged = coalesce(
        (col("run") >= min_runs) & (mean > 0) & (error <= tolerance * mean), lit(False)
    )

    materialized = materialize(colorings)
    batches = []
    offset = 0
    batch_size = first_wave
    while True:
        batch = table_estimates(
            graph,
            ColoringTable(
                materialized.rows.filter(
                    col("run").between(offset + 1, offset + batch_size)
                )
            ),
        )
        batches.append(materialize(batch.select("run", "estimate")).rows)
        offset = offset + batch_size
        batch_size = batch_size * 4
        estimates = (
            union_by_name(*batches)
            .withColumns(running_stats)
            .withColumn("converged", converged)
        )
        converged_run = estimates.agg(expr("min(if(converged, run, NULL))")).first()[0]
        if converged_run or offset >= materialized.count:
            return estimates.filter(col("run") <= (converged_run or offset))


def approx_vertex_triangles(graph: Graph, runs: Runs) -> DataFrame:
    """Return each ``vertex`` with the ``estimate`` of its triangle count, averaged over all runs."""
    keys = [*graph.by, "vertex"]
    corners = triangle_corners(single_color_triangles(graph, runs)).selectExpr(
        *keys, _SCALE
    )
    return union_and_sum(graph.endpoints, corners, by=keys).withColumn(
        "estimate", col("estimate") / len(runs)
    )


def hash_collision_audit(graph: Graph, p: int = DEFAULT_MODULUS) -> DataFrame:
    """Count all ``triangles`` and those that a linear coloring modulo ``p`` oversamples.

    Oversampled triangles have residues that are ``all_equal``, ``two_equal``, or distinct but ``evenly_spaced``.
    If they are a large fraction, linear estimates are biased upward and a mixing hash should be used instead.
    """
    residues = triangles(graph).selectExpr(
        *graph.by, *(f"pmod({corner}, {p}) AS {corner}" for corner in CORNERS)
    )
    equal_pairs = "int(u = v) + int(v = w) + int(u = w)"
    has_midpoint = " OR ".join(
        f"pmod(u + v + w - 3 * {corner}, {p}) = 0" for corner in CORNERS
    )
    collision_flags = residues.selectExpr(
        *graph.by,
        "1 AS triangles",
        f"int({equal_pairs} = 3) AS all_equal",
        f"int({equal_pairs} = 1) AS two_equal",
        f"int({equal_pairs} = 0 AND ({has_midpoint})) AS evenly_spaced",
    )
    return union_and_sum(collision_flags, by=graph.by)


def _stored_run_triangles(graph: Graph, colorings: ColoringTable) -> DataFrame:
    if colorings.dropped_share >= MIN_DROPPED_SHARE:
        pairs = graph.pairs.select(*graph.by, "u", "v")
        run_edges = colorings.single_color_runs(pairs, "u", "v")
        if _cheaper_apart(
            colorings.kept_share, colorings.kept_share_squared, colorings.dropped_share
        ):
            return triangles(
                Graph(run_edges, (*graph.by, "run", "num_colors"), graph.repeats)
            )
        graph = Graph(run_edges.select(*pairs.columns), graph.by, repeats=True)
    return colorings.single_color_runs(triangles(graph), *CORNERS)


def _distinct_groups(graph: Graph, groups: DataFrame | None) -> DataFrame:
    """Return one row per distinct value of ``graph.by``."""
    if not graph.by:
        return single_row_df(graph.spark)
    return (
        graph.pairs.select(*graph.by).distinct()
        if groups is None
        else groups.select(*graph.by)
    )


def _scale_to_estimates(
    triangles_df: DataFrame, all_runs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add an ``estimate`` to each row of ``all_runs`` by scaling its monochrome triangle count in ``triangles_df``."""
    run_counts = all_runs.join(
        count_by(triangles_df, [*by, "run"], "found"), [*by, "run"], "left"
    )
    return run_counts.withColumn(
        "estimate", expr("coalesce(found, 0) * num_colors * num_colors")
    ).drop("found")


def _dropped_edge_fraction(runs: Runs) -> float:
    return math.prod(1 - 1 / coloring.num_colors for coloring in runs.colorings)


def _cheaper_apart(
    kept_fraction: float, kept_fraction_squared: float, dropped_fraction: float
) -> bool:
    """Return whether per-run graphs are cheaper to search than their union, where wedges also form across runs."""
    union_fraction = 1 - dropped_fraction
    return (
        kept_fraction + _WEDGES_PER_EDGE * kept_fraction_squared
        < union_fraction + _WEDGES_PER_EDGE * union_fraction**2
    )
