"""Tests for 4-cycle and path counts, checked against brute-force enumeration. The malformed line is synthetic."""

from __future__ import annotations

import math

import pytest

from tests.helpers import clique, rows_of, measure_shuffle_bytes, write_files
from trigraph import cli
from trigraph.graph import Graph
from trigraph.jobs.report import report_four_cycles
from trigraph.operators.four_cycles import four_cycle_census
from trigraph.sources.edge_files import DatasetFolders


def test_counts_match_path_enumeration_with_salted_hubs(
    tight_limits, tangled, tangled_truth
):
    neighbors = tangled_truth.around
    is_closed = [
        d in neighbors[a]
        for b, c in tangled_truth.edges
        for a in neighbors[b] - {c}
        for d in neighbors[c] - {a, b}
    ]
    expected = (
        len(tangled_truth.edges),
        len(is_closed),
        sum(is_closed) // 4,
        pytest.approx(sum(is_closed) / len(is_closed)),
    )
    assert rows_of(four_cycle_census(tangled)) == [expected]


def test_hub_neighbor_pairs_are_not_enumerated(spark):
    hub_degree = 50_000
    census_df = four_cycle_census(
        Graph.from_edges(
            spark.range(hub_degree).selectExpr("id src", "explode(array(-1, -2)) dst")
        )
    )
    assert measure_shuffle_bytes(census_df) < 500 * hub_degree
    assert rows_of(census_df) == [
        (2 * hub_degree, 4 * math.comb(hub_degree, 2), math.comb(hub_degree, 2), 1.0)
    ]


def test_reports_per_dataset_and_isolates_failures(spark, tmp_path, capsys):
    clique_text = "".join(f"{u},{v}\n" for u, v in clique(range(4)))
    root = write_files(
        tmp_path,
        {
            "four/1": clique_text,
            "four/2": "3,0",
            "loop/1": "5,5",
            "bad/1": clique_text + "oops",
        },
    )
    assert rows_of(report_four_cycles(DatasetFolders(spark, root))) == [
        ("four", 6, 12, 3, 1.0),
        ("loop", 0, 0, 0, 0.0),
    ]
    cli.main(["count-cycles", f"{root}/four"])
    assert "four_cycles = 3\n" in capsys.readouterr().out
    with pytest.raises(Exception, match="bad edge line"):
        cli.main(["count-cycles", f"{root}/bad"])
