"""Tests for the large-input code paths of common neighbors, link prediction and edge change analysis."""

from __future__ import annotations

import math
from itertools import combinations

import pytest

from tests.brute_force import SmallGraph, apply_edge_changes, get_valid_changes
from tests.helpers import (
    HUB,
    SECOND_HUB,
    make_random_changes,
    rows_of,
    session_settings,
    measure_shuffle_rows,
    make_table_df,
)
from trigraph.operators import changes, links
from trigraph.operators import links
from trigraph.plans import limits


def test_pair_scores_with_skew_on_both_endpoints(
    spark, tight_limits, tangled, tangled_truth
):
    pairs = [(src, dst) for src in (HUB, SECOND_HUB, 100) for dst in range(1, 130)] + [
        (HUB, SECOND_HUB)
    ] * 60
    pairs += [(9001, HUB), (9001, 9002), (None, 1)]
    candidates_df = make_table_df(
        spark,
        "candidate_pairs",
        [(pair_id, *pair, None) for pair_id, pair in enumerate(pairs)],
    )
    scored_rows = links.with_pair_scores(tangled, candidates_df).collect()
    assert sorted(row.pair_id for row in scored_rows) == list(range(len(pairs)))
    for row in scored_rows:
        scores = (row.linked, row.common_neighbors, row.jaccard, row.adamic_adar)
        if row.src in (None, row.dst):
            assert scores == (None,) * 4
            continue
        src_neighbors, dst_neighbors = (
            tangled_truth.around.get(vertex, set()) for vertex in (row.src, row.dst)
        )
        adamic_adar = sum(
            1 / math.log(tangled_truth.degree[x]) for x in src_neighbors & dst_neighbors
        )
        jaccard = len(src_neighbors & dst_neighbors) / max(
            len(src_neighbors | dst_neighbors), 1
        )
        assert scores == (
            row.dst in src_neighbors,
            len(src_neighbors & dst_neighbors),
            pytest.approx(jaccard),
            pytest.approx(adamic_adar),
        )


@pytest.mark.parametrize(("min_common", "min_jaccard"), [(4, 0.25), (2, 0.0)])
def test_triadic_closure_candidates_match_brute_force(
    spark, tight_limits, tangled, tangled_truth, min_common, min_jaccard
):
    graph = tangled.subgraph(
        tangled.pairs.filter(f"NOT (u = {SECOND_HUB} AND v = {HUB})")
    )
    reference = SmallGraph(tangled_truth.edges - {(SECOND_HUB, HUB)})
    expected = []
    for u, v in combinations(sorted(reference.around), 2):
        common_count = len(reference.common(u, v))
        union_count = len(reference.around[u] | reference.around[v])
        if (
            (u, v) not in reference.edges
            and common_count >= min_common
            and common_count / union_count >= min_jaccard
        ):
            expected.append((u, v, common_count, common_count / union_count))
    assert (SECOND_HUB, HUB) in [row[:2] for row in expected]
    assert (
        rows_of(links.triadic_closure_candidates(graph, min_common, min_jaccard))
        == expected
    )


def test_triangle_changes_with_shuffle_join(
    spark, tight_limits, tangled, tangled_truth
):
    change_log = make_random_changes(200, days=3)
    final_graph = apply_edge_changes(tangled_truth, change_log)
    expected = [
        (
            *triangle,
            status,
            sum(edge not in other_graph.edges for edge in combinations(triangle, 2)),
        )
        for status, graph, other_graph in (
            ("created", final_graph, tangled_truth),
            ("destroyed", tangled_truth, final_graph),
        )
        for triangle in graph.triangles - other_graph.triangles
    ]
    assert {row[-1] for row in expected} == {1, 2, 3}
    assert rows_of(
        changes.triangle_changes(
            tangled, make_table_df(spark, "edge_changes", change_log)
        )
    ) == sorted(expected)


def test_triangle_count_by_day_with_shuffle_join(
    spark, tight_limits, tangled, tangled_truth
):
    change_log = make_random_changes(200, days=5)
    expected = []
    for day in sorted(
        {changed_at.date() for _, _, changed_at, *_ in get_valid_changes(change_log)}
    ):
        snapshot = apply_edge_changes(
            tangled_truth,
            [row for row in change_log if row[4] and row[4].date() <= day],
        )
        expected.append((day, len(snapshot.edges), len(snapshot.triangles)))
    assert (
        rows_of(
            changes.triangle_count_by_day(
                tangled, make_table_df(spark, "edge_changes", change_log)
            )
        )
        == expected
    )


def test_seed_expansion_prefilters_neighbors_before_shuffle(spark):
    adjacency_df = spark.range(20_000).selectExpr("id DIV 2 AS vertex", "id AS w")
    seeds_df = spark.range(300).selectExpr(
        "id AS vertex", "2 AS degree_u", "2 AS degree_v"
    )
    with session_settings(
        spark,
        {
            limits.BROADCAST_ROWS.key: "100",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        actual, shuffled_rows = measure_shuffle_rows(
            spark,
            lambda: rows_of(
                links._expand_seeds_by_shuffle_join(adjacency_df, seeds_df, ["vertex"])
            ),
        )
    assert actual == [(w // 2, w, 2, 2) for w in range(600)] and shuffled_rows < 5_000
