"""Tests for packed blocks of integer rows and the triangle searches and graph contractions that use them."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from pyspark.sql.functions import xxhash64

from tests.helpers import LARGEST_ID, SMALLEST_ID, clique, make_df, make_graph, rows_of
from trigraph.operators.communities import (
    cohesive_communities,
    with_internal_triangle_counts,
)
from trigraph.operators.components import component_labels
from trigraph.operators.triangles import triangles
from trigraph.plans import arrays
from trigraph.plans.blocks import BlockPartitioner


def make_edge_case_rows():
    rng = random.Random(2)
    values = [
        LARGEST_ID,
        SMALLEST_ID,
        -1,
        0,
        1,
        *(rng.randint(SMALLEST_ID, LARGEST_ID) for _ in range(20)),
    ]
    return [
        (rng.choice(values), rng.randrange(3), rng.choice(values)) for _ in range(500)
    ]


def test_packing_round_trips_rows_and_xxhash64_matches_spark(spark):
    df = make_df(spark, make_edge_case_rows(), "x bigint, y bigint, z bigint")
    partitioner = BlockPartitioner(3, 100)
    assert rows_of(
        partitioner.unpack(
            partitioner.deliver(partitioner.deal(df, "rows")), "rows", df.columns
        )
    ) == rows_of(df)
    *columns, hashes = np.array(rows_of(df.select("*", xxhash64("*")))).T
    assert arrays.xxhash64(*columns).tolist() == hashes.tolist()


def test_argsort_rows_handles_full_id_range():
    rows = make_edge_case_rows()
    assert arrays.argsort_rows(*np.array(rows).T).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_packed_search_finds_each_triangle_once(tight_limits, tangled, tangled_truth):
    assert rows_of(triangles(tangled, packed=True)) == sorted(tangled_truth.triangles)


def test_packed_and_unpacked_component_labels_match(spark, tight_limits, tangled_truth):
    edges = [*tangled_truth.edges, *pairwise(range(1000, 1040))]
    graph = make_graph(spark, edges)
    assert rows_of(component_labels(graph, len(edges))) == rows_of(
        component_labels(graph)
    )


def test_partition_labels_can_be_strings_null_or_missing(spark):
    graph = make_graph(spark, clique([1, 2, 3]) + clique([3, 4, 5]) + clique([1, 2, 6]))
    labels_df = make_df(
        spark,
        [(1, "a"), (2, "a"), (3, "a"), (4, None), (5, None), (9, "b")],
        "vertex bigint, part string",
    )
    expected = [
        (1, "a", 1, 1),
        (2, "a", 1, 1),
        (3, "a", 2, 1),
        (4, None, 1, 0),
        (5, None, 1, 0),
        (9, "b", 0, 0),
    ]
    assert (
        rows_of(
            with_internal_triangle_counts(graph, triangles(graph), labels_df, "part")
        )
        == expected
    )


def test_triangle_free_graph_has_only_singleton_communities(spark):
    assert rows_of(cohesive_communities(make_graph(spark, [(1, 2)]))) == [
        (1, 1, 0, 0),
        (2, 2, 0, 0),
    ]
