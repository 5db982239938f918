"""Estimates from table-backed colorings match the reference implementation for any number of runs."""

from __future__ import annotations

import statistics

import pytest

from tests.brute_force import SmallGraph, apply_edge_changes, vertex_color
from tests.helpers import (
    clique,
    get_executed_plan,
    make_df,
    make_graph,
    make_random_changes,
    rows_of,
    make_table_df,
    write_files,
)
from trigraph.functions.coloring import (
    LinearColoring,
    Runs,
    draw_linear_runs,
    draw_mixed_runs,
)
from trigraph.functions.literals import explode_parameters
from trigraph.graph import Graph
from trigraph.jobs import edge_ledger
from trigraph.jobs.report import (
    CountSettings,
    compare_settings,
    report_datasets,
    report_edge_files,
)
from trigraph.operators import estimates
from trigraph.operators.baskets import BasketGraph
from trigraph.operators.coloring_table import (
    ColoringTable,
    numbered_coefficients,
    valid_colorings,
)
from trigraph.operators.estimates import median_estimate, run_estimates, table_estimates
from trigraph.sources.edge_files import DatasetFolders
from trigraph.sources.store import TableStore
from trigraph.streaming.changing_graph import ColorEstimateStream

# Color counts covering each plan: per-run search (few edges per run), filtered union, full graph, and no runs.
SERIES = [[5, 6], [2, 2, 3], [1, 4, 8191], []]


@pytest.mark.parametrize(
    ("colors", "limits"),
    [*((series, None) for series in SERIES), (SERIES[1], "tight_limits")],
)
def test_per_run_estimates_match_reference_for_every_plan(
    spark, request, tangled, tangled_truth, colors, limits
):
    if limits:
        request.getfixturevalue(limits)
    rows = [
        (7 * run - 9, num_colors, 1237 + run, 45 * run, 8191)
        for run, num_colors in enumerate(colors)
    ]
    colorings = ColoringTable(
        valid_colorings(
            make_table_df(
                spark, "colorings", [*rows, (98, 0, 1, 0, 5), (99, 6, 1, 0, 5)]
            )
        )
    )
    expected = [
        (*row, tangled_truth.estimate(LinearColoring(*row[1:]))) for row in rows
    ]
    assert rows_of(table_estimates(tangled, colorings)) == expected


def test_query_plan_stays_small_with_many_runs(spark):
    edges = clique([1, 2, 3, 50, -7])
    num_runs = 150_000
    colorings_df = spark.range(num_runs).selectExpr(
        "id", "2", "id % 8190 + 1", "id % 97", "8191L"
    )
    colorings_df = colorings_df.toDF("run", "num_colors", "a", "b", "p")
    median_df = median_estimate(
        table_estimates(make_graph(spark, edges), ColoringTable(colorings_df))
    )
    assert len(get_executed_plan(median_df)) < 20_000
    reference = SmallGraph(edges)
    expected = statistics.median(
        reference.estimate(LinearColoring(2, n % 8190 + 1, n % 97))
        for n in range(num_runs)
    )
    assert rows_of(median_df) == [(num_runs, expected)]


@pytest.mark.parametrize("colors", SERIES[:3])
def test_table_and_inline_colorings_match_on_grouped_graphs(spark, colors):
    edges = [
        (name, *edge)
        for name, ids in (("a", range(25)), ("b", range(10, 50, 3)))
        for edge in clique(ids)
    ]
    graph = Graph.from_edges(
        make_df(spark, edges, "dataset string, src bigint, dst bigint"), by=["dataset"]
    )
    groups_df = make_df(spark, [("a",), ("b",), ("edgeless",)], "dataset string")
    runs = Runs(
        [
            LinearColoring(num_colors, 1237 + run, 45 * run)
            for run, num_colors in enumerate(colors)
        ]
    )
    table_df = table_estimates(graph, ColoringTable.of(spark, runs), groups_df)
    inline_df = run_estimates(graph, runs, groups_df)
    assert table_df.dtypes == inline_df.dtypes and rows_of(table_df) == rows_of(
        inline_df
    )


def test_count_job_does_not_inline_long_series_in_query_plans(
    spark, tmp_path, monkeypatch
):
    graphs = {
        "a": clique([1, 2, 3, 50, -7, 900]),
        "b": clique(range(0, 700, 77)),
        "loop": [(4, 4)],
    }
    contents = {
        f"{name}/1.txt": "\n".join(f"{u},{v}" for u, v in edges)
        for name, edges in graphs.items()
    }
    root = write_files(tmp_path, contents)
    settings = CountSettings.of(2, 20_000, 0, seed=5)
    medians = {
        name: statistics.median(
            map(SmallGraph(edges).estimate, settings.runs.colorings)
        )
        for name, edges in graphs.items()
    }
    monkeypatch.delattr(Runs, "parameters")
    assert (
        report_edge_files(spark, settings, f"{root}/b").first().triangles
        == medians["b"]
        > 0
    )
    report_df = report_datasets(DatasetFolders(spark, root), settings)
    assert dict(rows_of(report_df.select("dataset", "triangles"))) == medians


@pytest.mark.parametrize(
    "runs",
    [
        draw_linear_runs(3, 50, -4, 2**31 - 1),
        draw_mixed_runs(5, 50),
        draw_mixed_runs(5, 0),
    ],
)
def test_executors_and_driver_generate_same_colorings(spark, runs):
    inline_df = explode_parameters(spark, runs.parameters)
    assert runs.rows(spark).dtypes == inline_df.dtypes
    assert (
        rows_of(runs.rows(spark))
        == rows_of(Runs(list(runs.colorings)).rows(spark))
        == rows_of(inline_df)
    )


def test_random_series_is_lazy_and_prefix_stable():
    colorings = draw_linear_runs(4, 2**31 - 1, seed=3).colorings
    assert (
        colorings[:5] == list(draw_linear_runs(4, 5, seed=3).colorings)
        and colorings[-1] != colorings[-2]
    )
    with pytest.raises(ValueError, match="repetitions"):
        draw_linear_runs(4, 2**31)


@pytest.mark.parametrize("colors", [2, 6])
def test_mixing_hash_and_vertex_estimates_support_coloring_table(
    tangled, monkeypatch, colors
):
    runs = draw_mixed_runs(colors, 3, seed=2)
    estimators = (run_estimates, estimates.approx_vertex_triangles)
    inline_results = [rows_of(estimator(tangled, runs)) for estimator in estimators]
    monkeypatch.setattr(estimates, "MAX_PLANNED_RUNS", 0)
    monkeypatch.delattr(Runs, "parameters")
    assert [
        rows_of(estimator(tangled, runs)) for estimator in estimators
    ] == inline_results


def test_report_combines_long_and_short_series(spark):
    edges = clique([1, 2, 3, 50, -7, 900, 41, 77])
    settings = [
        CountSettings.of(2, num_runs, flag, seed=num_runs)
        for num_runs, flag in ((2, 0), (600, 0), (5, 0), (10**9, 1))
    ]
    report_df = compare_settings(
        make_df(spark, edges, "src bigint, dst bigint"), "clique", settings
    )
    reference = SmallGraph(edges)
    medians = {
        len(config.runs): statistics.median(
            map(reference.estimate, config.runs.colorings)
        )
        for config in settings[:3]
    }
    assert dict(rows_of(report_df.select("repetitions", "triangles"))) == medians | {
        10**9: len(reference.triangles)
    }


@pytest.mark.parametrize(("repetitions", "limits"), [(300, None), (3, "tight_limits")])
def test_basket_graph_reads_colorings_from_table(
    spark, request, monkeypatch, repetitions, limits
):
    if limits:
        request.getfixturevalue(limits)
        monkeypatch.setattr(estimates, "MAX_PLANNED_RUNS", 0)
    monkeypatch.delattr(Runs, "parameters")
    orders = [
        range(12),
        range(8, 20),
        (0, 19, 30),
        (1, 30, 31),
        (0, 1, 18, 31),
        (30, 31, 32),
    ]
    rows = [
        (order_id, item, item)
        for order_id, items in enumerate(orders)
        for item in items
    ]
    graph = BasketGraph.of(
        make_df(spark, rows, "basket int, line int, item int"), large_above=6
    )
    reference = SmallGraph(edge for items in orders for edge in clique(items))
    runs = draw_linear_runs(2, repetitions, 8)
    assert rows_of(graph.estimates(runs)) == list(
        enumerate(map(reference.estimate, runs.colorings), 1)
    )


@pytest.mark.parametrize(("colors", "repetitions"), [(3, 1000), (3, 2)])
def test_stream_reads_colorings_from_table(
    spark, tmp_path, monkeypatch, colors, repetitions
):
    monkeypatch.setattr(estimates, "MAX_PLANNED_RUNS", 0)
    monkeypatch.delattr(Runs, "parameters")
    base_edges = clique(range(25, 34))
    changelog = make_random_changes(120, days=2)
    runs = draw_linear_runs(colors, repetitions, 6)
    for batch_id, changes in enumerate((changelog[::2], changelog[1::2])):
        job = ColorEstimateStream(
            TableStore(spark, str(tmp_path)), make_graph(spark, base_edges), runs
        )
        job.store.run_once("base", job.initialize)
        job.apply(make_table_df(spark, "edge_changes", changes), batch_id)

    expected = list(
        map(
            apply_edge_changes(SmallGraph(base_edges), changelog).estimate,
            runs.colorings,
        )
    )
    assert rows_of(job.result()) == [
        (*row, statistics.median(expected)) for row in enumerate(expected, 1)
    ]
    for u, v, *_ in rows_of(job.store.read(edge_ledger.PAIRS)):
        assert any(
            vertex_color(u, coloring) == vertex_color(v, coloring)
            for coloring in runs.colorings
        )


def test_stream_rejects_resume_with_different_colorings(spark, tmp_path):
    def open_stream(runs):
        return ColorEstimateStream(
            TableStore(spark, str(tmp_path)), make_graph(spark, clique(range(6))), runs
        )

    runs = draw_linear_runs(2, 3, seed=1)
    job = open_stream(runs)
    job.store.run_once("base", job.initialize)
    assert rows_of(
        open_stream(Runs(list(runs.colorings))).stored_colorings()
    ) == rows_of(runs.rows(spark))
    for other_runs in (
        draw_linear_runs(2, 3, seed=2),
        draw_linear_runs(2, 4, seed=1),
        draw_mixed_runs(2, 3, seed=1),
    ):
        with pytest.raises(ValueError, match="other colorings"):
            open_stream(other_runs)


def test_coefficients_are_numbered_in_id_order(spark):
    rows = [(1000 - 3 * i, 0, i + 1, 0, 8191 if i % 2 else 7919) for i in range(400)]
    numbered_df = numbered_coefficients(make_table_df(spark, "colorings", rows))
    assert rows_of(numbered_df) == [
        (run, 402 - 2 * run, 0, 8191) for run in range(1, 201)
    ]
