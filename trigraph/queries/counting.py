"""Queries for the social graph's structure, colored subgraphs and exact triangle counts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trigraph.functions.coloring import Runs
from trigraph.jobs.color_units import count_in_waves
from trigraph.operators import cliques, color_groups, structure
from trigraph.operators import triangles as search
from trigraph.queries.inputs import (
    SOCIAL_GRAPH_CTES,
    STANDARD_COLORING,
    color_sql,
    create_scratch_store,
    social_graph,
)
from trigraph.sources.tables import read_table

_TRIPLES_CTE = f"""
triples AS (SELECT list_sort([{color_sql("u")}, {color_sql("v")}, {color_sql("w")}]) AS k FROM tri)"""


def _runs_for_color_counts(*counts: int) -> Runs:
    return Runs([replace(STANDARD_COLORING, num_colors=count) for count in counts])


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated edges as ``u < v``, excluding self-loops and nulls."""
    return social_graph(spark, data_dir).edges


SIMPLE_EDGES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT u, v FROM e"


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows, the dropped rows, and the edges and vertices left after cleaning."""
    return structure.edge_count(read_table(spark, data_dir, "raw_edges"))


EDGE_COUNT_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT count(*) AS num_edges, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
    count(*) FILTER (src = dst) AS loops, count(*) FILTER (src <> dst) - (SELECT count(*) FROM e) AS repeats,
    (SELECT count(*) FROM e) AS simple_edges, (SELECT count(*) FROM deg) AS vertices
FROM raw_edges"""


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree and full, sorted adjacency list."""
    return structure.adjacency(social_graph(spark, data_dir))


ADJACENCY_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT vertex, count(*) AS degree, list(neighbor ORDER BY neighbor) AS neighbors FROM arcs GROUP BY vertex"""


def adjacency_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacency lists in chunks of at most 10,000 ids, for graphs with hubs too large for one row."""
    return structure.adjacency_slices(social_graph(spark, data_dir), max_length=10_000)


def vertex_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vertex one of four colors by hashing its id."""
    return color_groups.vertex_colors(social_graph(spark, data_dir), STANDARD_COLORING)


VERTEX_COLORS_SQL = (
    f"WITH {SOCIAL_GRAPH_CTES} SELECT vertex, {color_sql('vertex')} AS color FROM deg"
)


def color_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each edge with the colors of both endpoints."""
    return color_groups.color_edges(social_graph(spark, data_dir), STANDARD_COLORING)


COLOR_EDGES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT u, v, {color_sql("u")} AS color_u, {color_sql("v")} AS color_v FROM e"""


def monochrome_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the graph to edges whose endpoints have the same color."""
    return color_groups.monochrome_edges(
        social_graph(spark, data_dir), STANDARD_COLORING
    )


MONOCHROME_EDGES_SQL = (
    f"SELECT color_u AS color, u, v FROM ({COLOR_EDGES_SQL}) WHERE color_u = color_v"
)


def replicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate edges into one subgraph per color triple, each containing all triangles of that triple."""
    return color_groups.replicate_edges(
        social_graph(spark, data_dir), STANDARD_COLORING
    )


REPLICATE_EDGES_SQL = f"""
SELECT k[1] AS c1, k[2] AS c2, k[3] AS c3, u, v
FROM (SELECT *, list_sort([color_u, color_v, z::INTEGER]) AS k FROM ({COLOR_EDGES_SQL}), range(4) third(z))"""


def triple_subgraph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the color-triple subgraphs and count triangles in resumable batches; counts sum to the exact total."""
    return count_in_waves(
        create_scratch_store(spark), social_graph(spark, data_dir), STANDARD_COLORING
    )


TRIPLE_SUBGRAPH_COUNTS_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}, {_TRIPLES_CTE}
SELECT c1, c2, c3, count(*) AS edges, (SELECT count(*) FROM triples WHERE k = [c1, c2, c3]) AS triangles
FROM ({REPLICATE_EDGES_SQL}) GROUP BY c1, c2, c3"""


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every triangle once, as ``u < v < w``."""
    return search.triangles(social_graph(spark, data_dir))


TRIANGLES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT u, v, w FROM tri"


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles exactly."""
    return search.triangle_count(social_graph(spark, data_dir))


TRIANGLE_COUNT_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT count(*) AS triangles FROM tri"


def triangles_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles in each monochromatic subgraph."""
    return color_groups.triangles_by_color(
        social_graph(spark, data_dir), STANDARD_COLORING
    )


TRIANGLES_BY_COLOR_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}, {_TRIPLES_CTE}
SELECT k[1] AS color, count(*) AS triangles FROM triples WHERE k[1] = k[3] GROUP BY 1"""


def triangle_count_for_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles for four color triples, one of which has an out-of-range color."""
    color_triples = [(2, 0, 1), (1, 0, 0), (3, 3, 3), (0, 1, 4)]
    return color_groups.triangle_count_for_triples(
        social_graph(spark, data_dir), STANDARD_COLORING, color_triples
    )


TRIANGLE_COUNT_FOR_TRIPLE_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}, {_TRIPLES_CTE},
requests(c1, c2, c3) AS (VALUES (0, 1, 2), (0, 0, 1), (3, 3, 3), (0, 1, 4))
SELECT c1, c2, c3, count(k) AS triangles FROM requests LEFT JOIN triples ON k = [c1, c2, c3] GROUP BY ALL"""


def triangles_by_color_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact triangle counts grouped by the colors of each triangle's vertices."""
    return color_groups.triangles_by_color_triple(
        social_graph(spark, data_dir), STANDARD_COLORING
    )


TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}, {_TRIPLES_CTE}
SELECT k[1] AS c1, k[2] AS c2, k[3] AS c3, count(*) AS triangles FROM triples GROUP BY ALL"""


def exact_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per-triple triangle counts for 1, 4, 17 and 32 colors; more colors give smaller groups but the same total."""
    runs = _runs_for_color_counts(1, 4, 17, 32)
    return color_groups.exact_triangle_count(social_graph(spark, data_dir), runs).drop(
        "run"
    )


EXACT_TRIANGLE_COUNT_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
settings(c) AS (VALUES (1), (4), (17), (32)),
shares AS (
    SELECT c, count(*) AS n FROM tri, settings
    GROUP BY c, list_sort([{color_sql("u", "c")}, {color_sql("v", "c")}, {color_sql("w", "c")}]))
SELECT c AS num_colors, count(n) AS triples, coalesce(max(n), 0) AS largest_count,
    coalesce(sum(n), 0)::BIGINT AS triangles
FROM settings LEFT JOIN shares USING (c) GROUP BY c"""


def color_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of the monochromatic and color-triple subgraphs for 1 to 32 colors."""
    runs = _runs_for_color_counts(1, 2, 4, 8, 16, 32)
    return color_groups.color_group_sizes(social_graph(spark, data_dir), runs).drop(
        "run"
    )


COLOR_GROUP_SIZES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
settings(c) AS (VALUES (1), (2), (4), (8), (16), (32)),
colored AS (SELECT c, {color_sql("u", "c")} AS x, {color_sql("v", "c")} AS y FROM e, settings),
single AS (SELECT c, count(*) AS n FROM colored WHERE x = y GROUP BY c, x),
triple AS (SELECT c, count(*) AS n FROM (SELECT *, unnest(range(c)) AS z FROM colored) GROUP BY c, list_sort([x, y, z]))
SELECT c AS num_colors,
    (SELECT coalesce(sum(n), 0)::BIGINT FROM single WHERE c = s.c) AS monochrome_edges,
    (SELECT coalesce(max(n), 0) FROM single WHERE c = s.c) AS largest_color_group,
    (SELECT count(*) FROM triple WHERE c = s.c) AS triple_groups,
    (SELECT coalesce(max(n), 0) FROM triple WHERE c = s.c) AS largest_triple_group
FROM settings s"""


def four_clique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cliques and the triangles that belong to at least one."""
    return cliques.four_clique_count(social_graph(spark, data_dir))


FOUR_CLIQUE_COUNT_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
cliques AS (
    SELECT a.u, a.v, a.w, b.w AS x FROM tri a JOIN tri b ON a.u = b.u AND a.v = b.v AND a.w < b.w
    SEMI JOIN e ON e.u = a.w AND e.v = b.w),
faces AS (SELECT DISTINCT unnest([[u, v, w], [u, v, x], [u, w, x], [v, w, x]]) FROM cliques)
SELECT (SELECT count(*) FROM tri) AS triangles, (SELECT count(*) FROM cliques) AS cliques,
    (SELECT count(*) FROM faces) AS triangles_in_cliques"""
