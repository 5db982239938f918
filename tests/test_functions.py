"""Tests for vertex colorings, edge line parsing and arithmetic column helpers."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql.functions import col, inline

from tests.brute_force import vertex_color
from tests.helpers import LARGEST_ID, SMALLEST_ID, make_df, rows_of, session_settings
from trigraph.functions.coloring import (
    LinearColoring,
    MixedColoring,
    Runs,
    draw_linear_runs,
)
from trigraph.functions.edge_text import (
    get_rejection_reason,
    parse_edge,
    parse_non_negative_int,
)
from trigraph.functions.measures import degree_bucket, sorted_triple

VALID_LINES = {
    "1,2": (1, 2),
    " 1 ,\t2 \r": (1, 2),
    "-3,+4": (-3, 4),
    "0" * 5000 + "7,-0": (7, 0),
    f"{SMALLEST_ID},{LARGEST_ID}": (SMALLEST_ID, LARGEST_ID),
}
# Synthetic test data: deliberately malformed lines, grouped by rejection reason.
INVALID_LINES = {
    "blank": ["", " \t\r"],
    "comment": ["#1,2", "# nodes"],
    "field_count": [
        "1",
        "1,2,3",
        "1,2,",
        "1\t2",
        " # nodes",
        "\N{NO-BREAK SPACE}",
        " " * 60_000 + "x",
    ],
    "not_integer": [
        "a,b",
        "1,",
        "1.0,2",
        '"1","2"',
        "1_0,2",
        "- 1,2",
        "1,2\f",
        "1,2\N{LINE SEPARATOR}",
        "1e3,2",
    ],
    "out_of_range": [
        f"{LARGEST_ID + 1},1",
        f"1,{SMALLEST_ID - 1}",
        "9" * 60_000 + ",1",
    ],
}


@pytest.mark.parametrize(
    "coloring",
    [LinearColoring(4, 1237, 4567), LinearColoring(17, 2**31 - 2, 99, 2**31 - 1)],
)
def test_linear_coloring_is_exact_across_id_range(spark, coloring):
    ids = sorted([-5, 0, 1, 8191, -8191, 2**60 + 1, LARGEST_ID, SMALLEST_ID])
    runs = Runs([coloring])
    vertices_df = make_df(spark, [(vertex,) for vertex in ids], "x bigint").select(
        "x", inline(runs.parameters)
    )
    colors_df = vertices_df.select("x", coloring.color("x"), runs.color("x"))
    assert rows_of(colors_df) == [
        (x, vertex_color(x, coloring), vertex_color(x, coloring)) for x in ids
    ]


def test_mixed_coloring_distributes_congruent_ids_uniformly(spark):
    counts_df = (
        spark.range(0, 8191 * 4000, 8191)
        .groupBy(MixedColoring(4, seed=1).color("id"))
        .count()
    )
    assert [(color, 850 < count < 1150) for color, count in rows_of(counts_df)] == [
        (color, True) for color in range(4)
    ]


@pytest.mark.parametrize(
    "fields",
    [(0, 1, 0), (8192, 1, 0), (4, 0, 0), (4, 8191, 0), (4, 1, -1), (4, 1, 0, 2**31)],
)
def test_linear_coloring_rejects_invalid_parameters(fields):
    with pytest.raises(ValueError):
        LinearColoring(*fields)


def test_runs_rejects_different_coloring_types():
    with pytest.raises(ValueError):
        Runs([LinearColoring(2, 1, 0), MixedColoring(2, 1)])


def test_draw_linear_runs_is_reproducible_and_covers_coefficient_range():
    assert (
        draw_linear_runs(4, 5, seed=1)
        == draw_linear_runs(4, 5, seed=1)
        != draw_linear_runs(4, 5, seed=2)
    )
    coefficients = {
        (coloring.a, coloring.b)
        for coloring in draw_linear_runs(2, 500, seed=1, p=5).colorings
    }
    assert coefficients == set(product(range(1, 5), range(5)))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lines_are_parsed_or_given_rejection_reason(spark, ansi):
    reasons = {
        line: reason for reason, lines in INVALID_LINES.items() for line in lines
    }
    line_col = col("line")
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        lines_df = make_df(
            spark, [(text,) for text in [*VALID_LINES, *reasons]], "line string"
        )
        parsed = lines_df.select(
            line_col, parse_edge(line_col), get_rejection_reason(line_col)
        ).collect()
    assert {
        text: tuple(edge) if edge else reason for text, edge, reason in parsed
    } == VALID_LINES | reasons


def test_parse_non_negative_int_accepts_only_ascii_digits(spark):
    expected = {
        "016": 16,
        "0": 0,
        "": None,
        " 4": None,
        "+4": None,
        "4\n": None,
        "4.0": None,
        "9" * 40: None,
        None: None,
    }
    text_df = make_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(text_df.select("text", parse_non_negative_int(col("text"))).collect())
        == expected
    )


def test_sorted_triple_preserves_duplicates(spark):
    triples_df = make_df(spark, product(range(3), repeat=3), "x int, y int, z int")
    assert all(
        list(row[3:]) == sorted(row[:3])
        for row in triples_df.select("*", *sorted_triple("xyz", "abc")).collect()
    )


def test_degree_bucket_is_exact_at_powers_of_two(spark):
    expected = {
        1: 1,
        2: 2,
        3: 2,
        8: 8,
        2**29: 2**29,
        2**53 - 1: 2**52,
        LARGEST_ID: 2**62,
    }
    degrees_df = make_df(spark, [(degree,) for degree in expected], "degree bigint")
    assert (
        dict(degrees_df.select("degree", degree_bucket("degree")).collect()) == expected
    )
