"""Queries for approximate counts, sampling and estimation error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.functions.coloring import draw_linear_runs, draw_mixed_runs
from trigraph.jobs.run_series import run_series
from trigraph.operators import estimates, sampling, structure
from trigraph.operators.coloring_table import (
    ColoringTable,
    numbered_coefficients,
    valid_colorings,
)
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import scratch_path
from trigraph.queries.inputs import (
    DATASET_GRAPH_CTES,
    SEED,
    SOCIAL_GRAPH_CTES,
    STANDARD_COLORING,
    STANDARD_RUNS,
    STANDARD_RUNS_CTE,
    dataset_graphs,
    create_scratch_store,
    single_color_sql,
    social_graph,
)
from trigraph.sources.tables import read_table

_STORED_RUNS_CTES = f"""{SOCIAL_GRAPH_CTES},
usable AS MATERIALIZED (SELECT * FROM colorings WHERE num_colors BETWEEN 1 AND p),
results AS (
    SELECT coloring_id, num_colors, p,
        count(*) FILTER ({single_color_sql("num_colors", p="p")}) * num_colors * num_colors AS n
    FROM usable LEFT JOIN tri ON true GROUP BY coloring_id, num_colors, p)"""


def _read_coloring_table(spark: SparkSession, data_dir: str) -> ColoringTable:
    return ColoringTable(valid_colorings(read_table(spark, data_dir, "colorings")))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count from the monochromatic edges of one coloring."""
    return estimates.approx_triangle_count(
        social_graph(spark, data_dir), STANDARD_COLORING
    )


APPROX_TRIANGLE_COUNT_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT 16 * count(*) AS estimate FROM tri WHERE {single_color_sql(a="1237", b="4567")}"""


def triangle_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an estimate for each valid row of ``colorings``, so that an interrupted series can resume."""
    return run_series(
        create_scratch_store(spark),
        social_graph(spark, data_dir),
        read_table(spark, data_dir, "colorings"),
    )


TRIANGLE_RUNS_SQL = f"WITH {_STORED_RUNS_CTES} SELECT coloring_id, num_colors, n AS triangles FROM results"


def median_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median estimate over the stored colorings, grouped by color count and modulus."""
    estimates_df = estimates.table_estimates(
        social_graph(spark, data_dir), _read_coloring_table(spark, data_dir)
    )
    return estimates.median_estimate(estimates_df, by=["num_colors", "p"])


MEDIAN_TRIANGLE_ESTIMATE_SQL = f"""
WITH {_STORED_RUNS_CTES}
SELECT num_colors, p, count(*) AS runs, median(n)::DOUBLE AS estimate FROM results GROUP BY num_colors, p"""


def random_coloring_runs(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return estimates for seven random eight-color colorings, with the coefficients to reproduce each."""
    runs = draw_linear_runs(num_colors=8, repetitions=7, seed=seed)
    return estimates.run_estimates(social_graph(spark, data_dir), runs).select(
        "run", "a", "b", "estimate"
    )


def estimate_accuracy_by_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored colorings' estimates with the exact count, to help choose the number of colors."""
    return estimates.estimate_accuracy(
        social_graph(spark, data_dir), _read_coloring_table(spark, data_dir)
    )


ESTIMATE_ACCURACY_BY_COLORS_SQL = f"""
WITH {_STORED_RUNS_CTES}, truth AS (SELECT count(*) AS triangles FROM tri)
SELECT num_colors, p, count(*) AS runs, triangles, avg(n) AS mean_estimate, stddev_samp(n) AS std_estimate,
    abs(median(n) - triangles) / nullif(triangles, 0) AS median_error,
    max(abs(n - triangles)) / nullif(triangles, 0) AS worst_error
FROM results, truth GROUP BY num_colors, p, triangles"""


def predicted_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of runs needed for a 1% error with 2 to 64 colors, without an exact count."""
    color_counts = (2, 4, 8, 16, 32, 64)
    return estimates.predicted_errors(
        social_graph(spark, data_dir), STANDARD_COLORING, color_counts, target=0.01
    )


PREDICTED_ESTIMATE_ERRORS_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
hubs AS (SELECT vertex FROM deg WHERE degree > (SELECT sqrt(count(*)) FROM deg)),
marked AS (
    SELECT u, v, third AS w, u IN (FROM hubs) AND v IN (FROM hubs) AS heavy,
        {single_color_sql(a="1237", b="4567")} AS sampled
    FROM sides),
per_triangle AS (
    SELECT if(bool_or(heavy), 1, if(bool_or(sampled), 16, 0)) AS n FROM marked GROUP BY list_sort([u, v, w])),
per_edge AS (SELECT if(heavy, 1, 64) AS scale, count(*) AS n FROM marked WHERE heavy OR sampled GROUP BY u, v, heavy),
pilot AS (SELECT (SELECT nullif(sum(n), 0) FROM per_triangle) AS t, sum(scale * n * (n - 1)) AS s FROM per_edge)
SELECT c AS num_colors, sqrt(t * (c * c - 1) + s * (c - 1)) / t AS run_error,
    floor((run_error / 0.01) ** 2)::BIGINT + 1 AS runs_needed
FROM pilot, (VALUES (2), (4), (8), (16), (32), (64)) settings(c)"""


def adaptive_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the eight-color estimate, stopping once the mean's relative standard error is at most 2%."""
    runs = numbered_coefficients(read_table(spark, data_dir, "colorings")).selectExpr(
        "*", "8 AS num_colors"
    )
    return estimates.adaptive_estimate(
        social_graph(spark, data_dir), runs, tolerance=0.02, min_runs=3
    )


ADAPTIVE_TRIANGLE_ESTIMATE_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
runs AS (SELECT row_number() OVER (ORDER BY coloring_id)::INTEGER AS run, a, b FROM colorings WHERE p = 8191),
results AS (
    SELECT run, 64 * count(*) FILTER ({single_color_sql("8")}) AS estimate
    FROM runs LEFT JOIN tri ON true GROUP BY run),
running AS (
    SELECT *, avg(estimate) OVER so_far AS mean_estimate, stddev_samp(estimate) OVER so_far / sqrt(run) AS std_error
    FROM results WINDOW so_far AS (ORDER BY run)),
judged AS (SELECT *, run >= 3 AND mean_estimate > 0 AND std_error <= 0.02 * mean_estimate AS converged FROM running)
SELECT * FROM judged WHERE run <= coalesce((SELECT min(run) FROM judged WHERE converged), run)"""


def approx_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's triangle count as the mean of five runs on monochromatic edges."""
    return estimates.approx_vertex_triangles(
        social_graph(spark, data_dir), STANDARD_RUNS
    )


APPROX_VERTEX_TRIANGLES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}, {STANDARD_RUNS_CTE},
kept AS (SELECT vertex, run FROM corners, runs WHERE {single_color_sql()})
SELECT vertex, 16 * count(run) / 5 AS estimate FROM deg LEFT JOIN kept USING (vertex) GROUP BY vertex"""


def hash_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the datasets whose congruent or evenly spaced ids inflate the linear color estimate."""
    graphs, datasets = dataset_graphs(spark, data_dir)
    return union_and_sum(
        datasets, estimates.hash_collision_audit(graphs), by=["dataset"]
    )


HASH_COLLISION_AUDIT_SQL = f"""
WITH {DATASET_GRAPH_CTES},
residues AS (
    SELECT dataset, (u % 8191 + 8191) % 8191 AS x, (v % 8191 + 8191) % 8191 AS y, (w % 8191 + 8191) % 8191 AS z,
        len(list_distinct([x, y, z])) AS different
    FROM tri)
SELECT dataset, count(x) AS triangles, count(*) FILTER (different = 1) AS all_equal,
    count(*) FILTER (different = 2) AS two_equal,
    count(*) FILTER (different = 3 AND 0 IN ((x + y - 2 * z) % 8191, (x + z - 2 * y) % 8191, (y + z - 2 * x) % 8191))
        AS evenly_spaced
FROM datasets LEFT JOIN residues USING (dataset) GROUP BY dataset"""


def robust_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of nine estimates per dataset, using colorings that id patterns cannot bias."""
    graphs, datasets = dataset_graphs(spark, data_dir)
    estimates_df = estimates.run_estimates(
        graphs, draw_mixed_runs(num_colors=4, repetitions=9, seed=SEED), datasets
    )
    return estimates.median_estimate(estimates_df, by=["dataset"]).selectExpr(
        "dataset", "bigint(estimate) AS estimate"
    )


def edge_sample_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 25% edge sample and scale up its triangle count, to cross-check the color estimate."""
    sample = sampling.store_edge_sample(
        social_graph(spark, data_dir), scratch_path(spark, "sample"), 4, SEED
    )
    return sampling.estimate_from_edge_sample(sample, one_in=4)


def approx_clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean clustering coefficient per degree bucket to within 0.02 without enumerating triangles."""
    return sampling.approx_clustering_by_degree(
        social_graph(spark, data_dir), error=0.02, seed=SEED
    )


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vertex and edge counts in one scan, to help choose a counting mode."""
    return structure.approx_graph_size(read_table(spark, data_dir, "raw_edges"))


def uniform_triangle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 triangles uniformly for inspection."""
    return sampling.sample_triangles(
        social_graph(spark, data_dir), size=1000, seed=SEED
    )
