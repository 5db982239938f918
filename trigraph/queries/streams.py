"""Queries that run the streaming jobs to completion over the archived input."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from trigraph.plans.scratch import scratch_path
from trigraph.queries.inputs import (
    BATCH_DAYS,
    CHANGE_LOG_CTES,
    DATASET_GRAPH_CTES,
    SEED,
    STANDARD_RUNS,
    STANDARD_RUNS_CTE,
    dataset_folders,
    create_scratch_store,
    single_color_sql,
    social_graph,
    triangles_sql,
)
from trigraph.sources.tables import read_table
from trigraph.streaming.changing_graph import ColorEstimateStream, TriangleCountStream
from trigraph.streaming.fixed_memory import FixedMemoryStream
from trigraph.streaming.growing_graph import (
    DailyTriangleStream,
    EdgeFileStream,
    NewTriangleStream,
    SimpleEdgeStream,
)
from trigraph.streaming.runner import StreamJob

# Number of micro-batches used to process the backlog of input files.
_FILE_BATCHES = 3


def _replay_change_log(job: StreamJob, data_dir: str) -> DataFrame:
    spark = job.store.spark
    return job.replay(
        read_table(spark, data_dir, "edge_changes"),
        scratch_path(spark, "inbox"),
        BATCH_DAYS,
    )


def stream_edge_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dataset directories and maintain an exact triangle count per dataset, quarantining malformed lines."""
    folders = dataset_folders(spark, data_dir)
    files_per_batch = math.ceil(folders.file_count() / _FILE_BATCHES)
    return EdgeFileStream(create_scratch_store(spark)).catch_up(
        folders.line_stream(max(files_per_batch, 1))
    )


STREAM_EDGE_FILE_COUNTS_SQL = f"""
WITH {DATASET_GRAPH_CTES}
SELECT dataset, total_lines - bad_lines AS num_edges, bad_lines, count(u) AS triangles
FROM datasets LEFT JOIN tri USING (dataset) GROUP BY dataset, total_lines, bad_lines"""


def stream_simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and reversed additions into one row per edge, with its earliest timestamp."""
    return _replay_change_log(SimpleEdgeStream(create_scratch_store(spark)), data_dir)


STREAM_SIMPLE_EDGES_SQL = (
    f"WITH {CHANGE_LOG_CTES} SELECT u, v, first_added_at, adds FROM added"
)


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the social graph's exact triangle count as edges are added and removed."""
    return _replay_change_log(
        TriangleCountStream(create_scratch_store(spark), social_graph(spark, data_dir)),
        data_dir,
    )


STREAM_TRIANGLE_COUNT_SQL = f"""
WITH {CHANGE_LOG_CTES}
SELECT (SELECT count(*) FROM base_tri) AS base_triangles, (SELECT count(*) FROM final) AS edges,
    (SELECT count(*) FROM final_tri) AS triangles"""


def stream_color_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five color-sampling estimates and their median, storing only monochromatic pairs."""
    job = ColorEstimateStream(
        create_scratch_store(spark), social_graph(spark, data_dir), STANDARD_RUNS
    )
    return _replay_change_log(job, data_dir)


STREAM_COLOR_ESTIMATE_SQL = f"""
WITH {CHANGE_LOG_CTES}, {STANDARD_RUNS_CTE},
results AS (
    SELECT run, 16 * count(*) FILTER ({single_color_sql()}) AS estimate
    FROM runs LEFT JOIN final_tri ON true GROUP BY run)
SELECT *, (median(estimate) OVER ())::DOUBLE AS median_estimate FROM results"""


def stream_new_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each triangle formed by newly added edges, with the timestamps of its first and last edge."""
    return _replay_change_log(NewTriangleStream(create_scratch_store(spark)), data_dir)


STREAM_NEW_TRIANGLES_SQL = f"""
WITH {CHANGE_LOG_CTES},
sides AS (SELECT *, unnest([u, u, v]) AS x, unnest([v, w, w]) AS y FROM ({triangles_sql("added")}))
SELECT sides.u, sides.v, w, min(first_added_at) AS opened_at, max(first_added_at) AS closed_at
FROM sides JOIN added ON added.u = x AND added.v = y GROUP BY ALL"""


def stream_daily_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles among each day's new edges, excluding events that arrive more than a day late."""
    return _replay_change_log(
        DailyTriangleStream(create_scratch_store(spark)), data_dir
    )


STREAM_DAILY_TRIANGLES_SQL = f"""
WITH {CHANGE_LOG_CTES},
adds AS (
    SELECT u, v, changed_at::DATE AS window_date, arrived_at > changed_at + INTERVAL 24 HOURS AS late
    FROM valid WHERE op = 'add'),
daily AS (SELECT DISTINCT window_date, u, v FROM adds WHERE NOT late),
daily_tri AS ({triangles_sql("daily", "window_date")})
SELECT window_date, (SELECT count(*) FROM daily WHERE window_date = adds.window_date) AS edges,
    (SELECT count(*) FROM daily_tri WHERE g = window_date) AS triangles, count(*) FILTER (late) AS late_changes
FROM adds GROUP BY window_date"""


def stream_fixed_memory_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count of newly added edges in a single pass, for three sample size budgets."""
    job = FixedMemoryStream(
        create_scratch_store(spark), budgets=(5_000, 50_000, 5_000_000), seed=SEED
    )
    return _replay_change_log(job, data_dir)
