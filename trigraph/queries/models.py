"""Models trained on the social graph's triangle features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.operators import models
from trigraph.queries.inputs import SOCIAL_GRAPH_CTES, social_graph
from trigraph.sources.tables import read_table


def spam_vertex_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on the triangle features of labeled accounts and score every vertex."""
    return models.spam_scores(
        social_graph(spark, data_dir), read_table(spark, data_dir, "vertex_labels")
    )


def link_acceptance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a link acceptance model on the common neighbors of labeled pairs and score every candidate pair."""
    candidate_pairs = read_table(spark, data_dir, "candidate_pairs")
    return models.link_acceptance_scores(social_graph(spark, data_dir), candidate_pairs)


def vertex_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vertices into five structural roles, such as leaves, brokers and clique members."""
    return models.vertex_roles(social_graph(spark, data_dir), num_roles=5)


def triangle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each vertex's triangle count deviates from the count predicted by its degree."""
    return models.anomaly_scores(social_graph(spark, data_dir))


TRIANGLE_ANOMALY_SCORES_SQL = f"""
WITH {SOCIAL_GRAPH_CTES},
points AS (SELECT *, ln(degree) AS x, ln(1 + triangles) AS y FROM profile WHERE degree >= 2),
fit AS (
    SELECT if(min(degree) = max(degree), 0, covar_pop(x, y) / var_pop(x)) AS beta, avg(y) - beta * avg(x) AS alpha
    FROM points)
SELECT vertex, degree, triangles, exp(alpha + beta * x) AS expected, (1 + triangles) / expected AS ratio
FROM points, fit"""
