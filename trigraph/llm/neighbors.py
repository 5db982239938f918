"""Approximate nearest neighbor search by Euclidean distance, using a k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to one leaf. A query visits leaves
in best-bin-first order, as many as a set of probe queries needed to reach the target recall against
an exact scan. Queries and vectors are compared in tiles of bounded size, so neither a large leaf nor a
frequently queried one ends up in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from trigraph.llm.kmeans_tree import KMeansTree
from trigraph.plans.scratch import materialize

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_TILE_ROWS = 2048
# Well above the relative rounding error of a squared distance computed with a matrix product.
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Calibration:
    """The number of leaf ``visits`` per query, and the ``recall`` it achieved on the probe queries."""

    visits: int
    recall: float


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An index over a ``vec_id, embedding`` table that assigns each vector to a k-means tree leaf.

    Vector and query rows are skipped if their id is null or their embedding is null, all zero,
    contains a null or non-finite value, or differs from the most common indexed length.
    Other columns are ignored. An id with several rows is ranked by its nearest one.

    Attributes:
        rows: The materialized vectors, each with its ``leaf``.
        leaf_sizes: The number of vectors in each non-empty leaf.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: Mapping[int, int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 8,
        sample_values: int = 1 << 24,
        seed: int = 0,
    ) -> VectorIndex:
        """Index every vector in a tree fitted on a sample of at most ``sample_values`` scalar values.

        A leaf holds up to about three times the square root of the number of vectors, or more if that
        would give it fewer than 16 sampled vectors. The sample size therefore bounds the tree size.
        """
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(size("embedding").alias("dimensions"))
            .count()
        )
        dimensions, count = dimension_counts.orderBy(
            desc("count"), "dimensions"
        ).first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors, dimensions)
        sample = _to_embedding_matrix(
            _sample_vectors(
                valid_vectors, count, max(1, sample_values // dimensions), seed
            ),
            dimensions,
        )
        tree = KMeansTree.fit(
            sample, branching, max(3 * len(sample) / math.sqrt(max(count, 1)), 16), seed
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf",
                    pa.array(tree.leaves_of(_to_embedding_matrix(batch, dimensions))),
                )

        indexed = valid_vectors.mapInArrow(
            assign_leaves, f"{valid_vectors.schema.toDDL()}, leaf int"
        )
        rows = materialize(indexed).rows
        return cls(tree, rows, dict(rows.groupBy("leaf").count().collect()))

    @property
    def dimensions(self) -> int:
        """The length of the indexed vectors."""
        return self.tree.centers.shape[1]

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        probes: int = 256,
        seed: int = 0,
    ) -> Calibration:
        """Find the fewest leaf visits that reach ``recall`` on a sample of up to ``probes`` distinct queries."""
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, got {recall}")
        dimensions = self.dimensions
        distinct_queries = materialize(
            _filter_valid_vectors(queries, dimensions)
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("vec_id"))
        )
        probe_queries = _sample_vectors(
            distinct_queries.rows, distinct_queries.count, probes, seed
        )
        distinct_queries.discard()

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_nearest_in_tile(
                    probe_queries, pa.table(batch), dimensions, k
                ).to_batches()

        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(search_exact, f"{_MATCHES_SCHEMA}, leaf int"), k
        )
        neighbor_leaves = dict(
            ground_truth.groupBy("query_id").agg(collect_list("leaf")).collect()
        )
        required_visits = []
        for query_id, query in zip(
            probe_queries["vec_id"].to_pylist(),
            _to_embedding_matrix(probe_queries, dimensions),
        ):
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(self.tree.best_bins(query), 1)
            }
            required_visits += [
                rank_by_leaf[leaf] for leaf in neighbor_leaves.get(query_id, ())
            ]
        if not required_visits:
            return Calibration(visits=1, recall=1.0)
        recall_by_visits = np.cumsum(np.bincount(required_visits)) / len(
            required_visits
        )
        visits = int(np.searchsorted(recall_by_visits, recall))
        return Calibration(visits, float(recall_by_visits[visits]))

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Find the ``k`` nearest vectors in each query's best ``visits`` leaves, excluding its own id.

        A query visits additional leaves until it has enough candidates. Returns ``query_id``, a 1-based
        ``rank``, ``vec_id`` and the exact distance as ``score``. Ties go to the smaller id.
        """
        tree = self.tree
        leaf_sizes = self.leaf_sizes
        dimensions = self.dimensions

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf_lists = [
                    _select_leaves_to_visit(tree, query, leaf_sizes, visits, k)
                    for query in _to_embedding_matrix(batch, dimensions)
                ]
                yield batch.append_column(
                    "leaves", pa.array(leaf_lists, pa.list_(pa.int32()))
                )

        def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return _find_nearest_in_tile(
                tile_queries, tile_vectors, dimensions, k
            ).drop_columns("leaf")

        queries = _filter_valid_vectors(queries, dimensions)
        routed = materialize(
            queries.mapInArrow(
                route_queries, f"{queries.schema.toDDL()}, leaves array<int>"
            )
        ).rows
        leaf_queries = routed.select(
            "vec_id", "embedding", explode("leaves").alias("leaf")
        )
        mean_leaf_size = sum(leaf_sizes.values()) / max(len(leaf_sizes), 1)
        tile_rows = min(max(2 * math.ceil(mean_leaf_size), 64), _MAX_TILE_ROWS)
        num_query_salts = _pieces(
            dict(leaf_queries.groupBy("leaf").count().collect()), tile_rows
        )
        num_vector_salts = _pieces(leaf_sizes, tile_rows)

        salted_queries = leaf_queries.withColumns(
            {
                "across": _hash_salt(num_query_salts),
                "down": _explode_salts(num_vector_salts),
            }
        )
        salted_vectors = self.rows.withColumns(
            {
                "across": _explode_salts(num_query_salts),
                "down": _hash_salt(num_vector_salts),
            }
        )
        tiles = salted_queries.groupBy("leaf", "across", "down").cogroup(
            salted_vectors.groupBy("leaf", "across", "down")
        )
        return _top_k_per_query(
            tiles.applyInArrow(search_tile, _MATCHES_SCHEMA), k
        ).select("query_id", "rank", "vec_id", "score")


def nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Index, calibrate and search in one call; see :class:`VectorIndex` for which rows are skipped.

    Adds the calibration's ``leaf_visits`` and ``probe_recall`` to the result. A query with fewer than
    ``k`` candidates returns them all, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    index = VectorIndex.build(vectors)
    calibration = index.calibrate(queries, k, recall)
    neighbors = index.search(queries, k, calibration.visits)
    return neighbors.withColumns(
        {
            "leaf_visits": lit(calibration.visits),
            "probe_recall": lit(calibration.recall),
        }
    )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    # NaN sorts above infinity, so the min and max are enough to detect non-finite and all-zero vectors.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    length = size("embedding")
    is_valid = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value != 0) | (max_value != 0))
        & forall("embedding", isnotnull)
    )
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id") & is_valid
    )
    return rows if dimensions is None else rows.filter(length == dimensions)


def _sample_vectors(
    vectors: DataFrame, total_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Deterministically sample at most ``sample_size`` of ``total_rows`` rows by a hash of their content."""
    sample_key = xxhash64("vec_id", "embedding", lit(seed)) / 2.0**64 + 0.5
    return (
        vectors.filter(sample_key <= (1.2 * sample_size + 100) / max(total_rows, 1))
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    values = pa.table(rows)["embedding"].combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(-1, dimensions)


def _select_leaves_to_visit(
    tree: KMeansTree,
    query: np.ndarray,
    leaf_sizes: Mapping[int, int],
    visits: int,
    k: int,
) -> list[int]:
    leaves, num_candidates = [], 0
    for rank, leaf in enumerate(tree.best_bins(query), 1):
        if leaf in leaf_sizes:
            leaves.append(leaf)
            num_candidates += leaf_sizes[leaf]
        if rank >= visits and num_candidates > k:
            break
    return leaves


def _find_nearest_in_tile(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest ids: shortlist with one matrix product, then rerank by exact distance."""
    query_matrix = _to_embedding_matrix(queries, dimensions)
    vectors = _to_embedding_matrix(candidates, dimensions)
    ids = candidates["vec_id"].to_numpy()
    squared_norms = np.square(vectors).sum(axis=1)
    # Extend the shortlist to allow for the query's own id and for duplicate ids.
    cutoff_index = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    query_ids, row_indices, scores = [], [], []
    for query_id, query, approx_scores in zip(
        queries["vec_id"].to_pylist(),
        query_matrix,
        squared_norms - 2 * query_matrix @ vectors.T,
    ):
        cutoff = (
            np.partition(approx_scores, cutoff_index)[cutoff_index]
            + _ROUNDING_TOLERANCE * (squared_norms.max() + query @ query)
            if len(ids)
            else 0
        )
        shortlist = np.flatnonzero(~(approx_scores > cutoff) & (ids != query_id))
        distances = np.sqrt(np.square(vectors[shortlist] - query).sum(axis=1))
        order = np.lexsort((ids[shortlist], distances))
        top_k = order[
            np.sort(np.unique(ids[shortlist[order]], return_index=True)[1])[:k]
        ]
        query_ids += [query_id] * len(top_k)
        row_indices += shortlist[top_k].tolist()
        scores += distances[top_k].tolist()
    neighbors = candidates.select(["vec_id", "leaf"]).take(
        pa.array(row_indices, pa.int64())
    )
    columns = [
        pa.array(query_ids, pa.int64()),
        neighbors["vec_id"],
        pa.array(scores, pa.float64()),
        neighbors["leaf"],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "leaf"])


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct ids. Tasks prune their own matches before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    top_matches = matches.withColumn("rank", dense_rank().over(rank_window)).filter(
        col("rank") <= k
    )
    nearest_match_aggs = [
        min_by(name, "score").alias(name) for name in matches.columns[2:]
    ]
    deduplicated = top_matches.groupBy("query_id", "vec_id").agg(*nearest_match_aggs)
    return deduplicated.withColumn("rank", row_number().over(rank_window))


def _pieces(rows_by_leaf: Mapping[int, int], tile_rows: int) -> Column:
    """Return the number of salt buckets to split the current ``leaf`` into, or 0 if it has no rows."""
    counts = [
        math.ceil(rows_by_leaf.get(leaf, 0) / tile_rows)
        for leaf in range(max(rows_by_leaf, default=0) + 1)
    ]
    return coalesce(get(from_json(lit(str(counts)), "array<int>"), "leaf"), lit(0))


def _hash_salt(num_salts: Column) -> Column:
    return pmod(F.hash("vec_id"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(when(num_salts > 0, sequence(lit(0), num_salts - 1)))
