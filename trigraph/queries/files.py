"""Queries that ingest, validate and export edge list text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.graph import Graph
from trigraph.jobs.ingest import ingest_lines
from trigraph.operators.merging import merged_triangle_count
from trigraph.plans.scratch import scratch_path
from trigraph.queries.inputs import (
    DATASET_GRAPH_CTES,
    SOCIAL_GRAPH_CTES,
    dataset_folders,
    create_scratch_store,
    social_graph,
    triangles_sql,
)
from trigraph.sources.edge_files import (
    bad_lines,
    export_edge_list,
    parse_lines,
    parse_lines_strictly,
    read_lines,
)
from trigraph.sources.tables import read_table


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the input files into one typed edge per line, rejecting datasets with any malformed line."""
    return dataset_folders(spark, data_dir).clean_edges()


READ_EDGE_LIST_SQL = f"""
WITH {DATASET_GRAPH_CTES}
SELECT dataset, src, dst FROM good JOIN datasets USING (dataset) WHERE bad_lines = 0"""


def edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest clean edges from the input files, quarantine malformed lines and report line counts by outcome."""
    return ingest_lines(
        create_scratch_store(spark), dataset_folders(spark, data_dir).lines()
    )


EDGE_FILE_INGEST_SQL = f"""
WITH {DATASET_GRAPH_CTES},
counted AS (
    SELECT *, (SELECT count(*) FROM good WHERE dataset = d.dataset AND src = dst) AS loops,
        (SELECT count(*) FROM e WHERE dataset = d.dataset) AS edges
    FROM datasets d)
SELECT dataset, total_lines, bad_lines, loops, total_lines - bad_lines - loops - edges AS repeats, edges FROM counted"""


def bad_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the malformed lines that would fail a counting run, with the location and reason for each."""
    lines = read_table(spark, data_dir, "edge_lines")
    return bad_lines(parse_lines(lines)).select(
        "dataset", "file_name", "line_no", "reason"
    )


BAD_EDGE_LINES_SQL = f"""
WITH {DATASET_GRAPH_CTES}
SELECT dataset, file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"""


def edge_list_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the social graph as clean edge list files, then read them back with strict validation."""
    path = scratch_path(spark, "export")
    export_edge_list(social_graph(spark, data_dir), path)
    return parse_lines_strictly(read_lines(spark, path)).selectExpr(
        "src AS u", "dst AS v", "line_text"
    )


EDGE_LIST_EXPORT_SQL = (
    f"WITH {SOCIAL_GRAPH_CTES} SELECT u, v, u || ',' || v AS line_text FROM e"
)


def merged_sources_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all input datasets into one graph and count the triangles that exist only after merging."""
    lines = dataset_folders(spark, data_dir).lines()
    return merged_triangle_count(Graph.from_edges(parse_lines(lines), by=["dataset"]))


MERGED_SOURCES_TRIANGLE_COUNT_SQL = f"""
WITH {DATASET_GRAPH_CTES},
merged AS (SELECT u, v, count(*) AS sources FROM e GROUP BY u, v),
merged_tri AS ({triangles_sql("merged")})
SELECT count(*) AS edges, count(*) FILTER (sources > 1) AS shared_edges,
    (SELECT count(*) FROM merged_tri) AS triangles,
    (SELECT count(*) FROM merged_tri ANTI JOIN tri USING (u, v, w)) AS merged_only
FROM merged"""
