"""Common neighbors and link prediction scores for vertex pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, coalesce, col, count_if, expr, lit

from trigraph.functions.measures import ratio
from trigraph.graph import Graph, Neighborhoods, symmetrize_edges
from trigraph.plans.aggregates import union_and_sum, count_by
from trigraph.plans.limits import HOT_KEY_ROWS
from trigraph.plans.scratch import ScratchTable, materialize
from trigraph.plans.sieve import split_by_candidate_keys
from trigraph.plans.sizes import can_broadcast, estimate_row_bytes
from trigraph.plans.skew import HotKeys, LookupTable, expanded_self_join, with_join_hint

# Number of 64-bit words in a neighbor set's bitmap signature. Each neighbor toggles one bit.
_SIGNATURE_WORDS = 4


def common_neighbors(
    graph: Graph | Neighborhoods, pairs: DataFrame, edge_attr: str | None = None
) -> DataFrame:
    """Return each row of ``pairs`` once per common neighbor ``w`` of its ``u`` and ``v``.

    ``pairs`` must have the columns ``degree_u`` and ``degree_v``. Each pair is expanded to the neighbors
    of its lower-degree endpoint, which are checked for an edge to the other endpoint, so a hub-leaf pair
    costs one lookup. If the pairs and their expansion are small enough to broadcast, the graph is only
    scanned and never shuffled. Only the neighborhoods of the pairs' endpoints are required.

    ``edge_attr`` names an edge attribute. Its values on the two edges to ``w`` are returned, in no
    particular order, with the suffixes ``_2`` and ``_3``.
    """
    endpoint_exprs = [
        "if(degree_u <= degree_v, u, v) AS vertex",
        "if(degree_u <= degree_v, v, u) AS far",
    ]
    seeds = pairs.selectExpr("*", *endpoint_exprs)
    max_row_bytes = coalesce(F.max(lit(estimate_row_bytes(seeds))), lit(0))
    seeds = materialize(
        seeds,
        steps=expr("coalesce(sum(least(degree_u, degree_v)), 0)"),
        widest=max_row_bytes,
    )

    def fits_broadcast(num_rows: int) -> bool:
        return can_broadcast(seeds.rows, num_rows, num_rows * seeds.metrics["widest"])

    def select_attr(suffix: int) -> list[str]:
        return [f"{edge_attr} AS {edge_attr}_{suffix}"] if edge_attr else []

    if isinstance(graph, Graph):
        closing_edges = graph.edges.selectExpr(
            *graph.by, "u AS low", "v AS high", *select_attr(3)
        )
        edge_key_exprs = ["least(w, far) AS low", "greatest(w, far) AS high"]
    else:
        closing_edges = graph.arcs.selectExpr(
            *graph.by, "vertex AS low", "neighbor AS high", *select_attr(3)
        )
        edge_key_exprs = ["far AS low", "w AS high"]

    def expand_seeds(table: ScratchTable) -> DataFrame:
        arcs = graph.arcs.selectExpr(
            *graph.by, "vertex", "neighbor AS w", *select_attr(2)
        )
        key = [*graph.by, "vertex"]
        is_small = fits_broadcast(table.count)
        wedges = (
            arcs.join(broadcast(table.rows), key)
            if is_small
            else _expand_seeds_by_shuffle_join(arcs, table.rows, key)
        )
        return wedges.filter("w != far").selectExpr("*", *edge_key_exprs)

    edge_key = [*graph.by, "low", "high"]
    if fits_broadcast(seeds.metrics["steps"]):
        closed_wedges = closing_edges.join(broadcast(expand_seeds(seeds)), edge_key)
    else:
        # Many leaf-hub pairs can look up the same hub-hub edge. Each does so only once, so the pair count bounds the skew.
        may_skew = seeds.count > HOT_KEY_ROWS.of(pairs)
        hot_keys = (
            HotKeys.from_sample(
                seeds.rows, edge_key, lambda sample: expand_seeds(materialize(sample))
            )
            if may_skew
            else HotKeys()
        )
        closed_wedges = hot_keys.join(expand_seeds(seeds), closing_edges, edge_key)
    return closed_wedges.drop("vertex", "far", "low", "high")


def _expand_seeds_by_shuffle_join(
    arcs: DataFrame, seeds: DataFrame, key: list[str]
) -> DataFrame:
    """Join ``arcs`` to ``seeds`` on the vertex key, handling skew on either or both sides."""
    key_counts = seeds.groupBy(*key).agg(
        expr("count(1) AS seeds"), expr("max(least(degree_u, degree_v)) AS arcs")
    )
    key_counts = LookupTable(key_counts, key, load="arcs")
    hot_seed_keys = HotKeys.from_counts(key_counts.rows, key, col("seeds"))
    # Hubs are rarely the endpoint being expanded. Their unused arcs are filtered out with a salted join.
    if key_counts.fits_broadcast:
        arcs = key_counts.join(arcs, how="left_semi")
    else:
        seed_keys = key_counts.view(lambda df: df.select(*key))
        arcs = seed_keys.join(
            split_by_candidate_keys(arcs, seed_keys.rows, seed_keys.size)[0],
            hot=HotKeys.from_sample(arcs, key),
        )
    arcs = hot_seed_keys.replicate(arcs, key, "share")
    seeds = hot_seed_keys.scatter(seeds, key, "share")
    return key_counts.hot.join(arcs, seeds, key, also=["share"]).drop("share")


def pair_scores(graph: Graph, pairs: Graph) -> DataFrame:
    """Score each distinct pair ``u < v`` of ``pairs`` by its common neighbors in ``graph``.

    Returns both degrees, whether the pair is already ``linked``, the number of ``common_neighbors``,
    the ``jaccard`` similarity and the ``adamic_adar`` index (their sum of ``1 / ln(degree)``).
    """
    graph.require_single()
    graph = graph.stored()
    degrees = graph.degrees
    # Skew depends on how often a vertex occurs in the pairs, which may be unrelated to its degree in the graph.
    hot_endpoints = HotKeys() if degrees.fits_broadcast else pairs.hubs
    pair_degrees = materialize(
        degrees.join_each(pairs.edges, ("u", "v"), "left", hot=hot_endpoints).fillna(0)
    ).rows
    common = common_neighbors(graph, pair_degrees).select("u", "v", "w")
    hot_neighbors = HotKeys()
    if not degrees.fits_broadcast:
        common = materialize(common).rows
        hot_neighbors = HotKeys.from_sample(common, ["w"])
    common_with_degrees = degrees.join(common, "w", hot=hot_neighbors)
    totals = union_and_sum(
        pair_degrees,
        graph.edges.join(pair_degrees, ["u", "v"], "left_semi").selectExpr(
            "u", "v", "1 AS linked"
        ),
        common_with_degrees.selectExpr(
            "u", "v", "1 AS common_neighbors", "1 / ln(degree_w) AS adamic_adar"
        ),
        by=["u", "v"],
    )
    jaccard = ratio("common_neighbors", expr("degree_u + degree_v - common_neighbors"))
    return totals.withColumns({"linked": col("linked") > 0, "jaccard": jaccard})


def with_pair_scores(graph: Graph, suggestions: DataFrame) -> DataFrame:
    """Add :func:`pair_scores` to each ``src, dst`` row. Scores are null for self-loops and null endpoints."""
    scores = LookupTable(pair_scores(graph, Graph.from_edges(suggestions)), ["u", "v"])
    # Self-loops and pairs with a null endpoint get u = v here, so they match no scored pair.
    normalized = suggestions.selectExpr(
        "*", "bigint(least(src, dst)) AS u", "bigint(greatest(src, dst)) AS v"
    )
    return scores.join(normalized, how="left").drop("u", "v")


def triadic_closure_candidates(
    graph: Graph, min_common: int = 5, min_jaccard: float = 0.25
) -> DataFrame:
    """Find all non-adjacent pairs ``u < v`` that meet the ``common_neighbors`` and ``jaccard`` thresholds.

    This is an exact set-similarity join that avoids enumerating all wedges. Two lossless filters
    select the candidate pairs to verify:

    * Prefix and positional filter: each vertex's neighbors are sorted by ascending approximate degree.
      A pair's first common neighbor must be followed by enough entries to reach the required overlap
      (Xiao, Wang, Lin and Yu, 2008), so the hubs at the end of each list generate no candidates.
    * Bitmap filter: each bit that differs between two signatures implies a neighbor that the pair
      doesn't share (Sandes, Teodoro and Melo, 2020).
    """
    if min_common < 1 or not 0 <= min_jaccard <= 1:
        raise ValueError(
            f"need min_common >= 1 and 0 <= min_jaccard <= 1, got {min_common} and {min_jaccard}"
        )
    graph.require_single()

    def meets_thresholds(overlap: str, union_size: str) -> str:
        return f"{overlap} >= {min_common} AND {overlap} / ({union_size}) >= {float(min_jaccard)}D"

    hamming_distance = " + ".join(
        f"bit_count(word{index}_1 ^ word{index}_2)" for index in range(_SIGNATURE_WORDS)
    )
    max_overlap = (
        f"least(room_1, room_2, (degree_1 + degree_2 - ({hamming_distance})) DIV 2)"
    )
    is_candidate = f"vertex_1 < vertex_2 AND {meets_thresholds(max_overlap, f'degree_1 + degree_2 - {max_overlap}')}"

    def explode_prefixes(df: DataFrame) -> DataFrame:
        # A hub's slices are sorted independently. This can only overestimate the remaining entries, so no pair is lost.
        exploded = df.selectExpr("*", "posexplode(ids) AS (place, neighbor)")
        exploded = exploded.withColumn("room", expr("degree - place")).drop(
            "ids", "place", "is_hub"
        )
        return exploded.filter(meets_thresholds("room", "degree"))

    neighbor_lists, lists_with_totals = _neighbor_lists_with_signatures(
        graph, min_common
    )
    candidates = expanded_self_join(
        lists_with_totals,
        explode_prefixes,
        neighbor_lists.stored.metrics["arcs"],
        "neighbor",
        expr(is_candidate),
    )
    candidates = candidates.selectExpr(
        "vertex_1 AS u", "vertex_2 AS v", "degree_1 AS degree_u", "degree_2 AS degree_v"
    )
    overlaps = _unlinked_with_common_neighbors(
        candidates.distinct(), neighbor_lists, graph.hubs
    )
    union_size = "degree_u + degree_v - common_neighbors"
    verified = overlaps.filter(meets_thresholds("common_neighbors", union_size))
    return verified.selectExpr(
        "u", "v", "common_neighbors", f"common_neighbors / ({union_size}) AS jaccard"
    )


def _neighbor_lists_with_signatures(
    graph: Graph, min_degree: int
) -> tuple[LookupTable, DataFrame]:
    """Materialize each ``vertex``'s neighbor ``ids``, least frequent first, with their signature and ``degree``.

    A hub's list is split into slices. In the second result, each slice has the degree and signature of the full list.
    """
    heavy_hitters = graph.sketch.heavy
    neighbor_hash = "xxhash64(neighbor)"
    word_masks = {
        f"word{index}": f"if(pmod({neighbor_hash} >> 6, {_SIGNATURE_WORDS}) = {index}, 1L << int({neighbor_hash} & 63), 0)"
        for index in range(_SIGNATURE_WORDS)
    }
    arcs = heavy_hitters.join(graph.arcs, "neighbor", "left").fillna(
        0, ["weight_neighbor"]
    )
    slices = graph.hubs.scatter(arcs, ["vertex"], "slice", by=["neighbor"]).repartition(
        "vertex", "slice"
    )
    slices = slices.groupBy("vertex", "slice").agg(
        expr(
            "sort_array(collect_list(struct(weight_neighbor, neighbor))).neighbor AS ids"
        ),
        expr("count(1) AS degree"),
        *(expr(f"bit_xor({mask}) AS {word}") for word, mask in word_masks.items()),
    )
    slices = slices.drop("slice").withColumn("is_hub", graph.hubs.holds(["vertex"]))
    slices = slices.filter(f"is_hub OR degree >= {min_degree}")
    neighbor_lists = LookupTable(
        slices, ["vertex"], arcs=expr("coalesce(sum(degree), 0)")
    )
    hub_slices = neighbor_lists.rows.filter("is_hub")
    hub_totals = (
        hub_slices.groupBy("vertex")
        .agg(F.sum("degree"), *map(bit_xor, word_masks))
        .toDF("vertex", "degree", *word_masks)
    )
    hub_slices = LookupTable(hub_totals, ["vertex"], load="degree").join(
        hub_slices.drop("degree", *word_masks)
    )
    return neighbor_lists, neighbor_lists.rows.filter("NOT is_hub").unionByName(
        hub_slices
    )


def _unlinked_with_common_neighbors(
    pairs: DataFrame, neighbor_lists: LookupTable, hubs: HotKeys
) -> DataFrame:
    """Count ``common_neighbors`` of non-adjacent ``pairs`` by array intersection, or by joining arcs for hub pairs."""
    has_hub = hubs.holds(["u"]) | hubs.holds(["v"])
    stored = materialize(pairs, with_hubs=count_if(has_hub))
    non_hub_lists = neighbor_lists.view(
        lambda df: df.filter("NOT is_hub").select("vertex", "ids")
    )
    joined = non_hub_lists.join(stored.rows.filter(~has_hub), "u").filter(
        "NOT array_contains(ids_u, v)"
    )
    joined = non_hub_lists.join(
        joined,
        "v",
        hot=(
            None
            if non_hub_lists.fits_broadcast
            else HotKeys.from_sample(stored.rows, ["v"])
        ),
    )
    non_hub_counts = joined.selectExpr(
        *pairs.columns,
        "bigint(size(array_intersect(ids_u, ids_v))) AS common_neighbors",
    )
    if not stored.metrics["with_hubs"]:
        return non_hub_counts
    hub_pairs = stored.rows.filter(has_hub)
    num_hub_pairs = stored.metrics["with_hubs"]
    endpoints = LookupTable(
        symmetrize_edges(hub_pairs).select("vertex").distinct(), ["vertex"]
    )
    arcs = endpoints.join(neighbor_lists.rows, hot=hubs).selectExpr(
        "vertex", "explode(ids) AS neighbor"
    )
    linked = arcs.toDF("u", "v").join(
        with_join_hint(hub_pairs.select("u", "v"), num_hub_pairs), ["u", "v"]
    )
    unlinked = hub_pairs.join(linked, ["u", "v"], "left_anti")
    return non_hub_counts.union(
        count_by(
            common_neighbors(Neighborhoods(arcs), unlinked),
            pairs.columns,
            "common_neighbors",
        )
    )
