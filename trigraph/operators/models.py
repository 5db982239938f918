"""Models trained on triangle features: spam detection, link acceptance, role discovery and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    transform,
)

from trigraph.functions.literals import struct_array
from trigraph.functions.measures import clustering_coefficient
from trigraph.graph import Graph
from trigraph.operators.clustering import local_clustering, vertex_triangles
from trigraph.operators.links import with_pair_scores
from trigraph.plans.aggregates import count_by, with_offsets
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

# Labeled rows whose id is divisible by this are held out for testing and never used for training.
HOLDOUT_MODULUS = 5
# A small ridge penalty keeps the weights finite when the classes are separable.
_L2_PENALTY = 1e-3
_ROLE_FEATURES = ("x", "y", "z")


def spam_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one ``is_spam`` label per ``vertex``: 1 if any review is 1, else 0. Only 0/1 reviews are used."""
    return (
        reviews.filter("is_spam IN (0, 1)")
        .groupBy("vertex")
        .agg(expr("max(is_spam) AS is_spam"))
    )


def spam_scores(graph: Graph, reviews: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``split`` and its predicted spam probability, ``score``.

    Spammers link to many unrelated accounts, so the features are a vertex's degree, triangle count and
    clustering coefficient, their pairwise products, and the mean log degree and clustering of its neighbors.
    """
    graph.require_single()
    graph = graph.stored()
    vertex_stats = LookupTable(local_clustering(graph), ["vertex"], load="degree")
    neighbor_stats = (
        vertex_stats.join(graph.arcs, "neighbor")
        .groupBy("vertex")
        .agg(
            expr("avg(ln(degree_neighbor)) AS near_degree"),
            expr("avg(clustering_neighbor) AS near_clustering"),
        )
    )
    examples = vertex_stats.rows.join(neighbor_stats, "vertex").join(
        spam_verdicts(reviews), "vertex", "left"
    )

    vertex_features = [log("degree"), log1p("triangles"), col("clustering")]
    neighbor_features = [col("near_degree"), col("near_clustering")]
    products = [x * y for x, y in combinations_with_replacement(vertex_features, 2)] + [
        x * x for x in neighbor_features
    ]
    return _train_and_score(
        examples, "vertex", "is_spam", [*vertex_features, *neighbor_features, *products]
    )


def link_acceptance_scores(graph: Graph, suggestions: DataFrame) -> DataFrame:
    """Return the ``split`` and acceptance probability, ``score``, of each ``pair_id, src, dst, accepted`` row.

    Self-loops and suggestions with a null endpoint are excluded.
    """
    examples = with_pair_scores(graph, suggestions.filter("src != dst"))
    features = [
        log1p("common_neighbors"),
        log1p("adamic_adar"),
        col("jaccard"),
        log1p(least("degree_u", "degree_v")),
        log1p(greatest("degree_u", "degree_v")),
        col("linked").cast("double"),
    ]
    return _train_and_score(examples, "pair_id", "accepted", features)


def anomaly_scores(graph: Graph) -> DataFrame:
    """Fit ``1 + triangles`` as a power law of ``degree`` and return each vertex's observed-to-expected ``ratio``.

    A ratio far below 1 indicates a star, and one far above 1 a near-clique (Akoglu, McGlohon and
    Faloutsos, 2010). Degree-1 vertices can't have triangles and are excluded.
    """
    graph.require_single()
    vertices = materialize(vertex_triangles(graph).filter("degree >= 2")).rows
    fit = vertices.selectExpr(
        "coalesce(avg(ln(degree)), 0) AS mean_x",
        "coalesce(avg(log1p(triangles)), 0) AS mean_y",
        "if(min(degree) < max(degree), regr_slope(log1p(triangles), ln(degree)), 0) AS slope",
    ).first()
    expected = exp(fit.mean_y + fit.slope * (log("degree") - fit.mean_x))
    return vertices.withColumns(
        {"expected": expected, "ratio": (1 + col("triangles")) / expected}
    )


def vertex_roles(
    graph: Graph, num_roles: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Assign each ``vertex`` a ``role`` by k-means on its log degree, log triangles and clustering.

    Vertices with the same degree and triangle count collapse into one weighted point, so iterations are
    cheap. Clusters are initialized from degree quantiles, which makes the result deterministic and at least
    as compact as those quantiles. Iteration stops when at most ``tolerance`` of the vertices change roles.
    """
    graph.require_single()
    vertices = materialize(vertex_triangles(graph))
    features = dict(
        zip(
            _ROLE_FEATURES,
            (
                log("degree"),
                log1p("triangles"),
                clustering_coefficient("triangles", "degree"),
            ),
        )
    )
    points = materialize(
        count_by(vertices.rows, ["degree", "triangles"], "weight").withColumns(features)
    ).rows

    quantiles = _split_into_quantiles(points, vertices.count, num_roles).selectExpr(
        "*", "false AS moved", "0 AS cost"
    )
    centroids = [row.mean for row in _summarize_roles(quantiles)]
    role = lit(-1)
    while centroids:
        distances = _squared_distances(centroids)
        nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
        assigned = points.withColumns(
            {"role": nearest, "moved": nearest != role, "cost": array_min(distances)}
        )
        role_stats = _summarize_roles(assigned)
        # Reseed each empty cluster at the highest-cost point of a cluster that has multiple points.
        reseeded = [row.misfit for row in role_stats if row.points > 1][
            : num_roles - len(role_stats)
        ]
        if (
            not reseeded
            and sum(row.moved for row in role_stats) <= tolerance * vertices.count
        ):
            break
        centroids = [row.mean for row in role_stats] + reseeded
        role = nearest
    return vertices.rows.withColumns(features).select("vertex", role.alias("role"))


def _train_and_score(
    examples: DataFrame, key: str, label: str, features: Sequence[Column]
) -> DataFrame:
    """Fit a logistic regression on the training split and score all rows; scores are 0.5 if it lacks a class."""
    split_expr = f"""CASE WHEN NOT coalesce({label} IN (0, 1), false) THEN 'unlabeled'
        WHEN {key} % {HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END AS split"""
    table = materialize(
        examples.select(
            key,
            expr(split_expr),
            col(label).alias("label"),
            array(*features).alias("features"),
        ),
        learnable=expr(
            "count_if(split = 'train' AND label = 0) > 0 AND count_if(split = 'train' AND label = 1) > 0"
        ),
    )
    margin = lit(0.0)
    if table.metrics["learnable"]:
        training = table.rows.filter("split = 'train'").select(
            "label", array_to_vector("features").alias("features")
        )
        model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-4).fit(training)
        terms = (
            col("features")[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        )
        margin = sum(terms, lit(model.intercept))
    return table.rows.select(key, "split", (1 / (1 + exp(-margin))).alias("score"))


def _split_into_quantiles(
    points: DataFrame, total_weight: int, num_quantiles: int
) -> DataFrame:
    """Split the points' weight, in degree order, into ``role`` quantiles whose sizes differ by at most one."""
    base_size, remainder = divmod(total_weight, num_quantiles)

    def start_offset(role: str) -> str:
        return f"({role}) * {base_size}L + least({role}, {remainder})"

    ordered = with_offsets(points, "degree", ["triangles"], "weight")
    exploded = ordered.withColumn(
        "role", expr(f"explode(sequence(0, {num_quantiles - 1}))")
    )
    overlap = f"least(offset + weight, {start_offset('role + 1')}) - greatest(offset, {start_offset('role')})"
    return exploded.withColumn("weight", expr(overlap)).filter("weight > 0")


def _summarize_roles(points: DataFrame) -> list[Row]:
    """Collect one row of cluster statistics per non-empty ``role``, sorted by role."""
    weighted_means = ", ".join(
        f"sum({feature} * weight) / sum(weight)" for feature in _ROLE_FEATURES
    )
    role_stats = points.groupBy("role").agg(
        expr(f"array({weighted_means}) AS mean"),
        expr(
            f"array({', '.join(f'max_by({feature}, cost * weight)' for feature in _ROLE_FEATURES)}) AS misfit"
        ),
        expr("count(1) AS points"),
        expr("sum(if(moved, weight, 0)) AS moved"),
    )
    return sorted(role_stats.collect())


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    """Return an array of squared distances to the centroids, passed as one literal to avoid repeated codegen."""
    literal = struct_array(
        [dict(zip(_ROLE_FEATURES, centroid)) for centroid in centroids],
        "x double, y double, z double",
    )
    return transform(
        literal,
        lambda centroid: sum(
            (col(name) - centroid[name]) ** 2 for name in _ROLE_FEATURES
        ),
    )
