"""Near-duplicate document detection using min-max hashing (Ji et al., 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each value
matches between two documents with probability equal to their Jaccard similarity, so a signature needs
half the permutations of plain MinHash, and its variance is slightly lower.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH banding of the signatures assigns representatives to buckets.
3. Candidates are compared in *tiles* of bounded size. A tile intersects full sets with a matrix
   product and returns a spanning forest of its links, so candidate pairs are never materialized.
4. The first pass assigns each candidate to one tile, with others from its largest bucket and a few
   pivots that connect the tiles. This clusters near-duplicate groups of any size in linear time.
5. The second pass exactly resolves buckets that still span several groups. Members that share too few
   shingles with other groups are pruned. Remaining members outside the bucket's largest group are
   compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from trigraph.graph import Graph
from trigraph.llm._arrays import (
    lengths_to_offsets,
    hash_strings,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
    splitmix64_mix,
)
from trigraph.llm._documents import exclude_doc_ids
from trigraph.llm._texts import TokenizedTexts, iter_text_chunks, make_text_udf
from trigraph.operators.components import component_labels, label_components
from trigraph.plans.limits import HOT_KEY_ROWS
from trigraph.plans.scratch import ScratchTable, materialize, scratch_scope
from trigraph.plans.skew import HotKeys, LookupTable, with_join_hint

_DIGEST = ("digest_1", "digest_2")
_COLUMNS_AT_ONCE = 4096
# A candidate's first-pass tile also includes the pivots of this many of its largest buckets.
_PIVOTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH parameters and block sizes for near-duplicate detection.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A to Z lower-cased.
    A shorter document is a single shingle, and a document without words has an empty set and is never linked.

    Attributes:
        threshold: The minimum Jaccard similarity of a link, verified on the full sets of 64-bit hashes.
        bands: A link is missed with probability ``(1 - similarity ** band_rows) ** bands``; with the
            defaults that is 5 in a million at the threshold. Half the bands hold minima, half maxima.
        block_documents: The approximate maximum documents per block; ``block_shingles`` bounds their total size.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 0
    block_documents: int = 400
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.bands % 2
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "expected 0 < threshold <= 1, positive sizes and an even number of bands"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and a denominator, to compare without rounding."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes, concatenated, and the size of each set."""
        tokens = TokenizedTexts.of(texts)
        width = self.shingle_words
        # Zero-pad each text so that a short text still yields one full-width shingle.
        starts = lengths_to_offsets(tokens.lengths + width - 1)
        padded = np.zeros(starts[-1] + width - 1, np.uint64)
        padded[concat_ranges(starts[:-1], tokens.lengths)] = hash_strings(
            tokens.vocabulary
        )[tokens.ids]
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(width):
            shingles = splitmix64_mix(
                shingles + padded[offset : offset + len(shingles)]
            )
        counts = np.where(
            tokens.lengths > 0, np.maximum(tokens.lengths - width + 1, 1), 0
        )
        shingles = shingles[concat_ranges(starts[:-1], counts)]
        text_ids = lengths_to_segment_ids(counts)
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:stop].sort()
        distinct_mask = run_start_mask(shingles) | run_start_mask(text_ids)
        return shingles[distinct_mask], np.bincount(
            text_ids[distinct_mask], minlength=len(texts)
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty set: its minimum under each permutation, then its maxima."""
        num_permutations = self.bands * self.band_rows // 2
        coefficients = splitmix64_mix(
            np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)
            + np.uint64(self.seed << 32)
        )
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        extrema = np.empty((2, num_permutations, len(starts)), np.uint32)
        for index, (factor, shift) in enumerate(
            coefficients.astype(np.uint32).reshape(num_permutations, 2)
        ):
            np.add(np.multiply(values, factor | 1, out=permuted), shift, out=permuted)
            extrema[0, index] = np.minimum.reduceat(permuted, starts)
            extrema[1, index] = np.maximum.reduceat(permuted, starts)
        return extrema.reshape(2 * num_permutations, len(starts))

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per set, with a 64-bit LSH bucket key for each band."""
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in range(self.band_rows):
            keys = splitmix64_mix(keys + signatures[row :: self.band_rows])
        return keys.T


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``doc_id, text`` to its connected component of near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, the group's smallest id as ``component_id``, and ``kept``, which
    is true for the document with that id. Null and blank texts form singleton groups. Rows that share an
    id count as one document. A row with a null id is grouped only with its exact duplicates, and is kept
    if none has an id. A very long text is shingled whole, using tens of bytes of memory per input byte.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    with scratch_scope() as scope:
        sketches = materialize(_compute_sketches(texts, similarity)).rows
        non_empty = sketches.filter("n_shingles > 0")
        digest_groups = non_empty.groupBy(*_DIGEST).agg(
            F.min("doc_id").alias("vertex"), count("*").alias("copies")
        )
        exact_duplicates = LookupTable(
            digest_groups.filter("copies > 1"), _DIGEST, load="copies"
        )
        with_vertex = exact_duplicates.join(non_empty, how="left").withColumn(
            "vertex", coalesce("vertex", "doc_id")
        )

        links = _find_verified_links(
            with_vertex.filter("doc_id = vertex"), texts, similarity
        )
        members = with_vertex.select("doc_id", "n_shingles", "vertex")
        grouped = _find_connected_components(links).join(members, how="left")
        grouped = grouped.selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, vertex) AS component_id"
        )
        blank_docs = sketches.filter("n_shingles = 0").selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        scope.keep(groups := materialize(grouped.union(blank_docs)))
    return groups.rows.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the rows with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    return exclude_doc_ids(
        documents, near_duplicate_groups(documents, similarity).filter("NOT kept")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit digest and LSH ``buckets`` of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, 1 << 19):
            shingles, sizes = similarity.shingle_sets(chunk["text"])
            starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
            columns = {"doc_id": chunk["doc_id"], "n_shingles": sizes}
            for name, values in zip(_DIGEST, (shingles, splitmix64_mix(shingles))):
                columns[name] = np.zeros(len(sizes), np.int64)
                columns[name][sizes > 0] = np.add.reduceat(values, starts).view(
                    np.int64
                )
            bucket_keys = (
                similarity.buckets(similarity.signatures(shingles, starts))
                .ravel()
                .view(np.int64)
            )
            yield pa.record_batch(
                columns
                | {
                    "buckets": to_list_array(
                        bucket_keys, (sizes > 0) * similarity.bands
                    )
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest_1 bigint, digest_2 bigint, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_verified_links(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links ``src, dst`` with the same connected components as all similar pairs that share a bucket."""
    entries = representatives.selectExpr(
        "vertex", "n_shingles", "explode(buckets) AS bucket"
    )
    pivot = expr("min_by(vertex, xxhash64(bucket, vertex)) AS pivot")
    entries = materialize(
        _filter_buckets(entries, F.min("vertex") < F.max("vertex"), pivot).distinct()
    )
    if not entries.count:
        return entries.rows.selectExpr("pivot AS src", "vertex AS dst")

    buckets_by_size = expr(
        "sort_array(collect_list(struct(size, bucket, pivot)), false) AS buckets"
    )
    candidates = entries.rows.groupBy("vertex").agg(
        F.max("n_shingles").alias("n_shingles"), buckets_by_size
    )
    candidates = materialize(candidates.selectExpr("*", "buckets[0].bucket AS home"))
    sets = _materialize_shingle_sets(
        texts,
        with_join_hint(candidates.rows.select("vertex"), candidates.count),
        similarity,
    )

    blocked = _assign_blocks(candidates.rows, ["home"], similarity)
    tile_members = blocked.selectExpr(
        "block AS tile", f"explode(array(vertex) || slice(buckets.pivot, 1, {_PIVOTS}))"
    )
    links = _compare_in_tiles(tile_members.toDF("tile", "vertex"), sets, similarity)

    labeled = blocked.join(
        component_labels(Graph.from_edges(links)), "vertex", "left"
    ).selectExpr(
        "vertex",
        "n_shingles",
        "block",
        "coalesce(label, vertex) AS label",
        "explode(buckets.bucket) AS bucket",
    )
    spans_groups_and_tiles = expr("min(label) < max(label) AND min(block) < max(block)")
    unresolved = materialize(
        _filter_buckets(labeled, spans_groups_and_tiles).drop("block", "size")
    )
    if not unresolved.count:
        return links
    remaining = _prune_by_shared_shingles(unresolved.rows, sets.rows, similarity)
    return links.union(
        _compare_in_tiles(
            _build_remaining_tiles(remaining, similarity), sets, similarity
        )
    )


def _filter_buckets(
    entries: DataFrame, condition: Column, *aggregates: Column
) -> DataFrame:
    """Keep entries whose bucket meets the aggregate ``condition``, adding its ``size`` and other ``aggregates``."""
    buckets = entries.groupBy("bucket").agg(
        condition.alias("wanted"), count("*").alias("size"), *aggregates
    )
    return LookupTable(
        buckets.filter("wanted").drop("wanted"), ["bucket"], load="size"
    ).join(entries)


def _materialize_shingle_sets(
    texts: DataFrame, vertices: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Materialize the full shingle ``set`` of each ``vertex`` in ``vertices``."""

    def to_shingle_lists(text_batch: pa.Array) -> pa.Array:
        shingles, sizes = similarity.shingle_sets(text_batch)
        return to_list_array(shingles.view(np.int64), sizes)

    candidate_texts = texts.toDF("vertex", "text").join(vertices, "vertex")
    shingled = candidate_texts.select(
        "vertex", make_text_udf(to_shingle_lists, "array<bigint>")("text").alias("set")
    )
    return materialize(shingled.distinct())


def _assign_blocks(
    members: DataFrame, within: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Group members by ``within`` and hash-partition each group into as many ``block`` values as its size needs."""
    block_fraction = greatest(
        col("n_shingles") / similarity.block_shingles,
        lit(1 / similarity.block_documents),
    )
    block_counts = members.groupBy(*within).agg(
        ceil(F.sum(block_fraction)).alias("blocks"), count("*").alias("members")
    )
    with_counts = LookupTable(block_counts, within, load="members").join(members)
    block = xxhash64(*within, pmod(xxhash64("vertex"), "blocks"))
    return with_counts.withColumn("block", block).drop("blocks", "members")


def _prune_by_shared_shingles(
    entries: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the entries that could still reach the similarity threshold within their bucket.

    Only links between groups matter at this stage. A shingle found in a single group counts toward the
    union of such a pair but not its intersection. This upper bound cheaply prunes large numbers of
    documents that have nothing in common but a long passage.
    """
    members = sets.join(entries.select("vertex", "label").distinct(), "vertex")
    shingles = members.selectExpr(
        "vertex", "label", "size(set) AS length", "explode(set) AS shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        expr("min(label) < max(label) AS crosses"), expr("count(1) AS load")
    )
    cross_group_shingles = LookupTable(
        shingle_stats.filter("crosses").drop("crosses"), ["shingle"], load="load"
    )
    shared_counts = (
        cross_group_shingles.join(shingles, how="left_semi")
        .groupBy("vertex")
        .agg(count("*"), F.min("length"))
    )
    entries = materialize(
        entries.join(shared_counts.toDF("vertex", "shared", "length"), "vertex")
    ).rows
    with_bounds = _filter_buckets(
        entries, lit(True), expr("min(greatest(length - shared, 0)) AS least_own")
    )
    numerator, denominator = similarity.ratio
    candidates = with_bounds.filter(
        f"shared * {denominator} >= (length + least_own) * {numerator}"
    )
    return materialize(
        candidates.select("vertex", "n_shingles", "label", "bucket")
    ).rows


def _build_remaining_tiles(
    entries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that cover every pair of entries in a bucket, unless both are in its largest group."""
    group_sizes = entries.groupBy("bucket", "label").count().groupBy("bucket")
    buckets = group_sizes.agg(
        expr("max(struct(count, label)).label"), F.sum("count"), count("*")
    )
    buckets = buckets.toDF("bucket", "largest", "size", "groups").filter("groups > 1")
    entries = LookupTable(buckets, ["bucket"], load="size").join(entries)

    # Co-locate a large group's members in one set of blocks, and the other entries of its buckets in another.
    blocking_key = expr("max(struct(size, largest, label = largest AS inside)) AS home")
    members = entries.groupBy("vertex").agg(
        F.max("n_shingles").alias("n_shingles"), blocking_key
    )
    blocked = _assign_blocks(
        members.select("vertex", "n_shingles", "home.*"),
        ["largest", "inside"],
        similarity,
    )
    bucket_blocks = entries.join(blocked.select("vertex", "block"), "vertex")
    bucket_blocks = bucket_blocks.groupBy(
        "bucket", "block", expr("label != largest AS outside")
    ).agg(collect_list("vertex"))
    bucket_blocks = materialize(
        bucket_blocks.toDF("bucket", "block", "outside", "ids")
    ).rows

    outside_blocks = bucket_blocks.filter("outside").selectExpr(
        "bucket", "block AS other_block", "ids AS other_ids"
    )
    block_pairs = HotKeys.from_sample(bucket_blocks, ["bucket"]).join(
        bucket_blocks, outside_blocks, ["bucket"]
    )
    tile_expr = (
        "xxhash64(least(block, other_block), greatest(block, other_block)) AS tile"
    )
    # The same block pair usually occurs in many buckets, so deduplicate its members across them.
    distinct_ids = expr(
        "array_distinct(flatten(collect_list(ids || other_ids))) AS ids"
    )
    tiles = (
        block_pairs.filter("NOT outside OR block <= other_block")
        .groupBy(expr(tile_expr))
        .agg(distinct_ids)
    )
    return tiles.selectExpr("tile", "explode(ids) AS vertex")


def _compare_in_tiles(
    guests: DataFrame, sets: ScratchTable, similarity: SimilarityConfig
) -> DataFrame:
    """Shuffle each ``vertex``'s set once to each ``tile`` it is assigned to, and materialize the links found."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(
            tile["vertex"].to_numpy(), tile["set"].combine_chunks(), similarity
        )

    tiles = _join_shingle_sets(guests.distinct(), sets).groupBy("tile")
    return materialize(
        tiles.applyInArrow(find_tile_links, "src bigint, dst bigint")
    ).rows


def _join_shingle_sets(guests: DataFrame, sets: ScratchTable) -> DataFrame:
    """Join each tile member to its ``set``, salting hot keys: pivots or outliers in every tile of a huge group."""
    hot_keys = HotKeys()
    if sets.count > HOT_KEY_ROWS.of(guests):
        guests = materialize(guests).rows
        hot_keys = HotKeys.from_sample(guests, ["vertex"])
    return hot_keys.join(guests, sets.rows, ["vertex"])


def _find_spanning_links(
    ids: np.ndarray, sets: pa.ListArray, similarity: SimilarityConfig
) -> pa.Table:
    """Compare the sets of one tile, and link each id to the smallest id in its connected component."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    rows = lengths_to_segment_ids(sizes)[order]
    is_first = run_start_mask(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = rows[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(ids), len(ids)), np.int64)
    chunk_starts = np.flatnonzero(run_start_mask(columns // _COLUMNS_AT_ONCE)).tolist()
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(ids), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)

    numerator, denominator = similarity.ratio
    is_similar = (
        intersections * denominator
        >= (sizes[:, None] + sizes - intersections) * numerator
    )
    left, right = np.nonzero(np.triu(is_similar, 1))
    return label_components(pa.table({"u": ids[left], "v": ids[right]})).rename_columns(
        ["src", "dst"]
    )


def _find_connected_components(links: DataFrame) -> LookupTable:
    """Return a lookup table from each linked ``vertex`` to its ``component_id``."""
    labels = materialize(component_labels(Graph.from_edges(links))).rows
    component_ids = labels.groupBy("label").agg(
        F.min("vertex").alias("component_id"), count("*").alias("members")
    )
    vertex_components = LookupTable(component_ids, ["label"], load="members").join(
        labels
    )
    return LookupTable(vertex_components.select("vertex", "component_id"), ["vertex"])
