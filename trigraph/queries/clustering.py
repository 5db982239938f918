"""Triangle and clustering metrics per vertex, edge and label, and link prediction scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.operators import clustering, links, ranking
from trigraph.operators.models import spam_verdicts
from trigraph.queries.inputs import SOCIAL_GRAPH_CTES, social_graph
from trigraph.sources.tables import read_table


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's degree, triangle count and local clustering coefficient."""
    return clustering.local_clustering(social_graph(spark, data_dir))


LOCAL_CLUSTERING_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT vertex, degree, triangles, clustering FROM profile"


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's triangle and wedge counts, transitivity and mean clustering coefficient."""
    return clustering.global_clustering(social_graph(spark, data_dir))


GLOBAL_CLUSTERING_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
totals AS (
    SELECT count(*) AS vertices, (SELECT count(*) FROM e) AS edges,
        coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges, (SELECT count(*) FROM tri) AS triangles,
        coalesce(avg(clustering), 0) AS mean_clustering
    FROM profile)
SELECT vertices, edges, wedges, triangles, coalesce(3 * triangles / nullif(wedges, 0), 0) AS transitivity,
    mean_clustering
FROM totals"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vertex counts, triangle counts and clustering coefficients by degree bucket."""
    return clustering.clustering_by_degree(social_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT (2 ** floor(log2(degree + 0.5)))::BIGINT AS degree_from, count(*) AS vertices,
    count(*) FILTER (triangles > 0) AS in_triangles, sum(triangles)::BIGINT AS triangle_corners,
    avg(clustering) AS mean_clustering
FROM profile GROUP BY 1"""


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 vertices by triangle count and count the triangles left as each is removed in turn."""
    return ranking.top_triangle_vertices(social_graph(spark, data_dir), size=100)


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
ranked AS (
    SELECT row_number() OVER (ORDER BY triangles DESC, vertex)::INTEGER AS place, vertex, triangles
    FROM profile WHERE triangles > 0),
lost AS (SELECT min(place) AS at_place FROM corners JOIN ranked USING (vertex) GROUP BY u, v, w)
SELECT *, (SELECT count(*) FROM lost WHERE at_place > place) AS triangles_left FROM ranked WHERE place <= 100"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles containing each edge, to distinguish embedded ties from local bridges."""
    return clustering.edge_support(social_graph(spark, data_dir)).select(
        "u", "v", "support", "overlap"
    )


EDGE_SUPPORT_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT u, v, support, coalesce(support / nullif(x.degree + y.degree - 2 - support, 0), 0) AS overlap
FROM sup JOIN deg x ON x.vertex = u JOIN deg y ON y.vertex = v"""


def strongest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's top three neighbors by shared triangle count."""
    return clustering.strongest_ties(social_graph(spark, data_dir), per_vertex=3)


STRONGEST_TIES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES}
SELECT vertex, row_number() OVER (PARTITION BY vertex ORDER BY support DESC, neighbor)::INTEGER AS place,
    neighbor, support
FROM ties QUALIFY place <= 3"""


def triangles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by their vertices' spam labels, to show how spam accounts connect to others."""
    verdicts = spam_verdicts(read_table(spark, data_dir, "vertex_labels"))
    labels = verdicts.selectExpr("vertex", "if(is_spam = 1, 'spam', 'normal') AS label")
    return clustering.triangles_by_label(
        social_graph(spark, data_dir), labels, default="unlabeled"
    )


TRIANGLES_BY_LABEL_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
labeled AS (
    SELECT list_sort(list(CASE
        WHEN vertex IN (SELECT vertex FROM vertex_labels WHERE is_spam = 1) THEN 'spam'
        WHEN vertex IN (SELECT vertex FROM vertex_labels WHERE is_spam = 0) THEN 'normal'
        ELSE 'unlabeled' END)) AS k
    FROM corners GROUP BY u, v, w)
SELECT k[1] AS label1, k[2] AS label2, k[3] AS label3, count(*) AS triangles FROM labeled GROUP BY ALL"""


def triangle_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank with edges weighted by triangle count, so edges in no triangle contribute nothing."""
    return ranking.triangle_pagerank(
        social_graph(spark, data_dir), iterations=20, damping=0.85
    )


TRIANGLE_PAGERANK_SQL = f"""
WITH RECURSIVE {SOCIAL_GRAPH_CTES},
shares AS MATERIALIZED (SELECT vertex, neighbor, support / sum(support) OVER (PARTITION BY vertex) AS share FROM ties),
scores(step, vertex, start, score) AS (
    SELECT 0, vertex, 1 / count(*) OVER (), 1 / count(*) OVER () FROM profile WHERE triangles > 0
    UNION ALL
    SELECT step + 1, neighbor, start, 0.15 * start + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (vertex) WHERE step < 20 GROUP BY step, neighbor, start)
SELECT vertex, score FROM scores WHERE step = 20"""


def candidate_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate pair by common neighbors, Jaccard similarity and Adamic-Adar index."""
    scored = links.with_pair_scores(
        social_graph(spark, data_dir), read_table(spark, data_dir, "candidate_pairs")
    )
    return scored.select(
        "pair_id", "linked", "common_neighbors", "jaccard", "adamic_adar"
    )


CANDIDATE_PAIR_SCORES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
sized AS (
    SELECT pair_id, src, dst, coalesce(x.degree, 0) AS m, coalesce(y.degree, 0) AS n
    FROM candidate_pairs LEFT JOIN deg x ON x.vertex = src LEFT JOIN deg y ON y.vertex = dst WHERE src <> dst),
walked AS MATERIALIZED (
    SELECT pair_id, if(m <= n, dst, src) AS vertex, neighbor
    FROM sized JOIN arcs ON arcs.vertex = if(m <= n, src, dst)),
shared AS (
    SELECT pair_id, degree FROM walked SEMI JOIN arcs USING (vertex, neighbor) JOIN deg ON deg.vertex = neighbor),
scored AS (
    SELECT pair_id, EXISTS (FROM arcs WHERE vertex = src AND neighbor = dst) AS linked,
        count(degree) AS common_neighbors, coalesce(count(degree) / nullif(m + n - count(degree), 0), 0) AS jaccard,
        coalesce(sum(1 / ln(degree)), 0) AS adamic_adar
    FROM sized LEFT JOIN shared USING (pair_id) GROUP BY pair_id, src, dst, m, n)
SELECT pair_id, linked, common_neighbors, jaccard, adamic_adar FROM candidate_pairs LEFT JOIN scored USING (pair_id)"""


def triadic_closure_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all non-adjacent pairs with at least five common neighbors and Jaccard similarity of at least 0.25."""
    return links.triadic_closure_candidates(
        social_graph(spark, data_dir), min_common=5, min_jaccard=0.25
    )


TRIADIC_CLOSURE_CANDIDATES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
eligible AS (SELECT * FROM arcs JOIN deg USING (vertex) WHERE degree >= 5),
pairs AS (
    SELECT x.vertex AS u, y.vertex AS v, count(*) AS common_neighbors,
        count(*) / (x.degree + y.degree - count(*)) AS jaccard
    FROM eligible x JOIN eligible y ON x.neighbor = y.neighbor AND x.vertex < y.vertex
    GROUP BY x.vertex, y.vertex, x.degree, y.degree)
SELECT * FROM pairs ANTI JOIN e USING (u, v) WHERE common_neighbors >= 5 AND jaccard >= 0.25"""
