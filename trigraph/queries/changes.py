"""Batch queries that apply the change log to the social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.jobs.change_batches import maintain_vertex_triangles, merge_edge_changes
from trigraph.operators import changes
from trigraph.queries.inputs import (
    BATCH_DAYS,
    CHANGE_LOG_CTES,
    create_scratch_store,
    social_graph,
    triangles_sql,
)
from trigraph.sources.tables import read_table


def edge_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge changes into a stored edge table, handling late and duplicate records and quarantining invalid ones."""
    changes_df = read_table(spark, data_dir, "edge_changes")
    return merge_edge_changes(
        create_scratch_store(spark),
        social_graph(spark, data_dir),
        changes_df,
        BATCH_DAYS,
    )


EDGE_CHANGES_MERGE_SQL = (
    f"WITH {CHANGE_LOG_CTES} SELECT u, v, last_change_id FROM final"
)


def triangle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the triangles that the change log creates and destroys."""
    return changes.triangle_changes(
        social_graph(spark, data_dir), read_table(spark, data_dir, "edge_changes")
    )


TRIANGLE_CHANGES_SQL = f"""
WITH {CHANGE_LOG_CTES},
either AS (SELECT *, 'created' AS status FROM final_tri UNION ALL SELECT *, 'destroyed' FROM base_tri),
other AS (SELECT u AS x, v AS y, 'created' AS status FROM base UNION ALL SELECT u, v, 'destroyed' FROM final),
sides AS (SELECT *, unnest([u, u, v]) AS x, unnest([v, w, w]) AS y FROM either)
SELECT u, v, w, status, count(*)::INTEGER AS changed_edges
FROM sides ANTI JOIN other USING (x, y, status) GROUP BY ALL"""


def triangle_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the graph's daily edge and triangle counts from the change log."""
    return changes.triangle_count_by_day(
        social_graph(spark, data_dir), read_table(spark, data_dir, "edge_changes")
    )


TRIANGLE_COUNT_BY_DAY_SQL = f"""
WITH {CHANGE_LOG_CTES},
days AS (SELECT DISTINCT changed_at::DATE AS as_of FROM valid),
so_far AS (
    SELECT as_of, u, v, op FROM days JOIN valid ON changed_at::DATE <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, u, v ORDER BY changed_at DESC, change_id DESC) = 1),
daily AS (
    SELECT as_of, u, v FROM (FROM days, base) FULL JOIN so_far USING (as_of, u, v) WHERE coalesce(op, 'add') = 'add'),
daily_tri AS (SELECT g AS as_of, count(*) AS n FROM ({triangles_sql("daily", "as_of")}) GROUP BY g)
SELECT as_of, (SELECT count(*) FROM daily WHERE as_of = days.as_of) AS edges, coalesce(n, 0) AS triangles
FROM days LEFT JOIN daily_tri USING (as_of)"""


def incremental_vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored table of per-vertex degrees and triangle counts for each change batch."""
    changes_df = read_table(spark, data_dir, "edge_changes")
    return maintain_vertex_triangles(
        create_scratch_store(spark),
        social_graph(spark, data_dir),
        changes_df,
        BATCH_DAYS,
    )


INCREMENTAL_VERTEX_TRIANGLES_SQL = f"""
WITH {CHANGE_LOG_CTES},
deg AS (SELECT vertex, count(*) AS degree FROM (SELECT unnest([u, v]) AS vertex FROM final) GROUP BY vertex),
corners AS (SELECT u, unnest([u, v, w]) AS vertex FROM final_tri)
SELECT vertex, degree, count(u) AS triangles FROM deg LEFT JOIN corners USING (vertex) GROUP BY vertex, degree"""
