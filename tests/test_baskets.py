"""Tests for the co-purchase graph, checked against brute-force enumeration of row pairs."""

from __future__ import annotations

import math
import random
import statistics
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.brute_force import SmallGraph
from tests.helpers import make_df, rows_of
from trigraph.functions.coloring import ONE_COLOR, Runs, draw_linear_runs
from trigraph.jobs.report import CountSettings, report_baskets
from trigraph.operators import baskets
from trigraph.operators.baskets import BasketGraph, basket_link_count

ENTRIES_SCHEMA = "basket bigint, line int, item int"
EXACT_SETTINGS = [CountSettings.of(1, 1, 1)]


@pytest.mark.parametrize(
    ("large_above", "limits"), [(None, "tight_limits"), (6, None), (1000, None)]
)
def test_counts_are_independent_of_large_basket_threshold(
    spark, request, monkeypatch, large_above, limits
):
    monkeypatch.setattr(baskets, "_TILE_CLASSES", 40)
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(2)
    rows = [
        (1, rng.choice([1, 1, 2, 3, 10 + n // 9]), rng.randrange(150))
        for n in range(200)
    ]
    rows += [(2, item % 9, item) for item in range(120, 190)] + [
        (-1, item // 3, item) for item in range(100, 160)
    ]
    rows += [
        (rng.randrange(3, 90), rng.randrange(4), rng.randrange(200)) for _ in range(400)
    ]
    rows += [(3, 1, None), (3, None, 8), (1, None, 999), (1, 1, None), rows[0]]
    raw_edges = [
        (x[2], y[2])
        for x, y in combinations(rows, 2)
        if x[0] == y[0] and len({x[1], y[1]} - {None}) == 2
    ]

    entries_df = make_df(spark, rows, ENTRIES_SCHEMA)
    reference = SmallGraph(raw_edges)
    graph = BasketGraph.of(entries_df, large_above)
    runs = Runs([ONE_COLOR, *draw_linear_runs(3, 2, seed=1).colorings])
    assert rows_of(basket_link_count(entries_df)) == [(len(raw_edges),)]
    assert rows_of(graph.edge_count()) == [(len(reference.edges),)]
    assert rows_of(graph.estimates(runs)) == list(
        enumerate(map(reference.estimate, runs.colorings), 1)
    )


def test_huge_overlapping_baskets_are_not_expanded_into_pairs(spark):
    # Each basket omits a third of the items, but their union is a complete graph with billions of edges.
    entries_df = spark.range(150_000).selectExpr(
        "explode(array(0, 1, 2)) AS basket", "id AS line", "id AS item"
    )
    graph = BasketGraph.of(entries_df.filter("item % 3 != basket"))
    assert graph.corrections.pairs.count() == 0
    assert rows_of(graph.estimates(Runs([ONE_COLOR]))) == [(1, math.comb(150_000, 3))]


@pytest.mark.parametrize(("large", "items"), [(10, 20_000), (14, 3000), (30, 2200)])
def test_many_large_baskets_with_arbitrary_overlap(spark, large, items):
    membership = np.random.default_rng(large).random((items, large)) < 0.4
    graph = BasketGraph.of(
        make_df(
            spark,
            [(b, item, item) for item, b in np.argwhere(membership).tolist()],
            ENTRIES_SCHEMA,
        )
    )
    # Group items by basket membership, count closed walks of length 3, and subtract those that use a self-loop.
    item_classes, sizes = np.unique(
        membership[membership.any(axis=1)], axis=0, return_counts=True
    )
    adjacency = (item_classes.astype(float) @ item_classes.T > 0) * sizes.astype(float)
    num_directed_edges = int(sizes @ adjacency.sum(axis=1) - sizes.sum())
    expected = (
        int(
            (adjacency @ adjacency * adjacency.T).sum()
            - 3 * num_directed_edges
            - sizes.sum()
        )
        // 6
    )
    assert graph.classes.seats == large and graph.corrections.pairs.isEmpty()
    assert rows_of(graph.estimates(Runs([ONE_COLOR]))) == [(1, expected)]


def test_reports_are_exact_beyond_64_bits_with_stable_schema(spark):
    def build_report(size):
        return report_baskets(
            spark.range(size).selectExpr("1 AS basket", "id AS line", "id AS item"),
            "shop",
            EXACT_SETTINGS,
        )

    for size in (0, 100, 4_000_003):
        report_df = build_report(size)
        assert rows_of(report_df) == [
            (
                "shop",
                math.comb(size, 2),
                math.comb(size, 2),
                1,
                1,
                "exact",
                math.comb(size, 3),
            )
        ]
        dtypes = [dtype for _, dtype in report_df.dtypes[1:]]
        assert dtypes == [
            "decimal(38,0)",
            "decimal(38,0)",
            "int",
            "int",
            "string",
            "decimal(38,1)",
        ]
