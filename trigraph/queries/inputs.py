"""Shared inputs and standard parameters for the predefined Spark jobs and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.functions.coloring import LinearColoring, Runs
from trigraph.graph import Graph
from trigraph.plans.scratch import materialize, scratch_path
from trigraph.sources.edge_files import DatasetFolders, parse_lines
from trigraph.sources.store import TableStore
from trigraph.sources.tables import read_table

# Hash coefficients (a, b) for five runs, fixed so that estimates are comparable across days.
STANDARD_COEFFICIENTS = (
    (1237, 4567),
    (5003, 271),
    (7919, 6007),
    (313, 1999),
    (4099, 8009),
)
STANDARD_COLORS = 4
STANDARD_RUNS = Runs(
    [LinearColoring(STANDARD_COLORS, a, b) for a, b in STANDARD_COEFFICIENTS]
)
STANDARD_COLORING = STANDARD_RUNS.colorings[0]
SEED = 20250301
# Arrival-time window, in days, for applying the change log in batches or replaying it as a stream.
BATCH_DAYS = 14


def social_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the social graph from the ``raw_edges`` table."""
    return Graph.from_edges(read_table(spark, data_dir, "raw_edges"))


def dataset_graphs(spark: SparkSession, data_dir: str) -> tuple[Graph, DataFrame]:
    """Return one graph per dataset from the valid lines of ``edge_lines``, and a DataFrame of all datasets."""
    parsed = parse_lines(read_table(spark, data_dir, "edge_lines"))
    parsed = materialize(parsed.select("dataset", "src", "dst")).rows
    return Graph.from_edges(parsed, by=["dataset"]), parsed.select("dataset").distinct()


def dataset_folders(spark: SparkSession, data_dir: str) -> DatasetFolders:
    """Restore the text files archived in the ``edge_lines`` table to folders in scratch space."""
    return DatasetFolders.restore(
        read_table(spark, data_dir, "edge_lines"), scratch_path(spark, "files")
    )


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in scratch space."""
    return TableStore(spark, scratch_path(spark, "store"))


def triangles_sql(edges: str, by: str = "0") -> str:
    """Build a query for the triangles ``u < v < w`` in a table of simple edges, per ``by`` group (aliased ``g``)."""
    return f"""
    WITH arc AS (SELECT {by} AS g, u AS x, v AS y FROM {edges} UNION ALL SELECT {by}, v, u FROM {edges}),
    place AS (SELECT g, x, row_number() OVER (ORDER BY count(*), x) AS n FROM arc GROUP BY g, x),
    tail AS MATERIALIZED (SELECT arc.*, n AS nx FROM arc JOIN place USING (g, x)),
    up AS (SELECT tail.*, n AS ny FROM tail JOIN place ON place.g = tail.g AND place.x = tail.y WHERE nx < n),
    found AS (
        SELECT a.g, list_sort([a.x, a.y, b.y]) AS t
        FROM up a JOIN up b ON a.nx = b.nx AND a.ny < b.ny SEMI JOIN up c ON c.nx = a.ny AND c.ny = b.ny)
    SELECT g, t[1] AS u, t[2] AS v, t[3] AS w FROM found"""


def color_sql(
    vertex: str,
    num_colors: str = "4",
    a: str = "1237",
    b: str = "4567",
    p: str = "8191",
) -> str:
    """Build a SQL expression for a vertex's linear hash color, using 128-bit arithmetic."""
    return (
        f"((({a} * {vertex}::HUGEINT + {b}) % {p} + {p}) % {p} % {num_colors})::INTEGER"
    )


def single_color_sql(
    num_colors: str = "4", a: str = "a", b: str = "b", p: str = "8191"
) -> str:
    """Build a SQL predicate that is true when ``u``, ``v`` and ``w`` have the same color."""
    u, v, w = (color_sql(vertex, num_colors, a, b, p) for vertex in "uvw")
    return f"{u} = {v} AND {v} = {w}"


STANDARD_RUNS_CTE = """
runs(run, a, b) AS (VALUES (1, 1237, 4567), (2, 5003, 271), (3, 7919, 6007), (4, 313, 1999), (5, 4099, 8009))"""

SOCIAL_GRAPH_CTES = f"""
e AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM raw_edges WHERE src <> dst),
arcs AS (SELECT u AS vertex, v AS neighbor FROM e UNION ALL SELECT v, u FROM e),
deg AS (SELECT vertex, count(*) AS degree FROM arcs GROUP BY vertex),
tri AS (SELECT u, v, w FROM ({triangles_sql("e")})),
corners AS (SELECT *, unnest([u, v, w]) AS vertex FROM tri),
profile AS (
    SELECT vertex, degree, count(u) AS triangles,
        coalesce(count(u) / nullif(degree * (degree - 1) / 2, 0), 0) AS clustering
    FROM deg LEFT JOIN corners USING (vertex) GROUP BY vertex, degree),
sides AS (SELECT u, v, w AS third FROM tri UNION ALL SELECT u, w, v FROM tri UNION ALL SELECT v, w, u FROM tri),
sup AS (SELECT u, v, count(third) AS support FROM e LEFT JOIN sides USING (u, v) GROUP BY u, v),
ties AS (
    SELECT unnest([u, v]) AS vertex, unnest([v, u]) AS neighbor, support FROM sup WHERE support > 0)"""

DATASET_GRAPH_CTES = rf"""
fields AS (
    SELECT *, trim(split_part(line_text, ',', 1), E' \t\r') AS x, trim(split_part(line_text, ',', 2), E' \t\r') AS y
    FROM edge_lines),
checked AS (
    SELECT *, CASE
        WHEN trim(line_text, E' \t\r') = '' THEN 'blank'
        WHEN starts_with(line_text, '#') THEN 'comment'
        WHEN len(string_split(line_text, ',')) <> 2 THEN 'field_count'
        WHEN NOT (regexp_full_match(x, '[+-]?[0-9]+') AND regexp_full_match(y, '[+-]?[0-9]+')) THEN 'not_integer'
        WHEN try_cast(x AS BIGINT) IS NULL OR try_cast(y AS BIGINT) IS NULL THEN 'out_of_range'
    END AS reason FROM fields),
good AS (SELECT dataset, try_cast(x AS BIGINT) AS src, try_cast(y AS BIGINT) AS dst FROM checked WHERE reason IS NULL),
datasets AS (SELECT dataset, count(*) AS total_lines, count(reason) AS bad_lines FROM checked GROUP BY dataset),
e AS (SELECT DISTINCT dataset, least(src, dst) AS u, greatest(src, dst) AS v FROM good WHERE src <> dst),
tri AS (SELECT g AS dataset, u, v, w FROM ({triangles_sql("e", "dataset")}))"""

CHANGE_LOG_CTES = f"""
base AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM raw_edges WHERE src <> dst),
valid AS (
    SELECT DISTINCT change_id, least(src, dst) AS u, greatest(src, dst) AS v, op, changed_at, arrived_at
    FROM edge_changes WHERE src <> dst AND op IN ('add', 'remove') AND changed_at IS NOT NULL),
decided AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY u, v ORDER BY changed_at DESC, change_id DESC) = 1),
final AS (
    SELECT u, v, change_id AS last_change_id FROM base FULL JOIN decided USING (u, v)
    WHERE coalesce(op, 'add') = 'add'),
added AS (SELECT u, v, min(changed_at) AS first_added_at, count(*) AS adds FROM valid WHERE op = 'add' GROUP BY u, v),
base_tri AS (SELECT u, v, w FROM ({triangles_sql("base")})),
final_tri AS (SELECT u, v, w FROM ({triangles_sql("final")}))"""
