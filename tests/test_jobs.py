"""Tests for the batch jobs and CLI: argument validation, persisted results and recovery after an interruption."""

from __future__ import annotations

import statistics
from unittest.mock import Mock

import pytest

from tests.brute_force import apply_edge_changes, get_valid_changes
from tests.helpers import (
    Stop,
    clique,
    get_executed_plan,
    make_df,
    make_random_changes,
    rows_of,
    make_table_df,
    write_files,
)
from trigraph import cli, filesystem
from trigraph.functions.coloring import LinearColoring
from trigraph.jobs import change_batches, color_units, report
from trigraph.jobs.report import (
    CountSettings,
    compare_settings,
    report_edge_files,
    report_table,
)
from trigraph.jobs.request_queue import process_requests
from trigraph.jobs.run_series import run_series
from trigraph.sources.store import TableStore

SIX_CLIQUE_TEXT = "".join(f"{u},{v}\n" for u, v in clique(range(6))) + "1,0\n5,5\n"


@pytest.fixture
def stop_and_resume(spark, tmp_path, monkeypatch):
    """Return a helper that interrupts a job between writing and committing a batch, then reruns it."""

    def run(job, committed_batches):
        original_publish = filesystem.publish_text

        def publish_or_raise(session, directory, name, text):
            if name == f"{committed_batches}.json":
                raise Stop
            original_publish(session, directory, name, text)

        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(filesystem, "publish_text", publish_or_raise)
            job(TableStore(spark, str(tmp_path)))
        store = TableStore(spark, str(tmp_path))
        assert store.finished == committed_batches
        return store, rows_of(job(store))

    return run


OUT_OF_RANGE_ARGS = [(0, 1, 0), (8192, 1, 0), (4, 0, 0), (4, 1, 2), (-4, 1, 0)]
NON_INTEGER_ARGS = [("4.0", 1, 0), (" 4", 1, 0), (4, None, 0), (4, 1, "fast")]


@pytest.mark.parametrize("arguments", OUT_OF_RANGE_ARGS + NON_INTEGER_ARGS)
def test_count_settings_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        CountSettings.of(*arguments)


def test_colorings_are_random_unless_coefficients_are_given():
    assert (
        CountSettings.of("04", "5", "0").runs != CountSettings.of("04", "5", "0").runs
    )
    assert CountSettings.of(4, 1, 0, coefficients=[(3, 7)]).runs.colorings == [
        LinearColoring(4, 3, 7)
    ]
    with pytest.raises(ValueError, match="R is 2"):
        CountSettings.of(4, 2, 0, coefficients=[(3, 7)])


def test_cli_validates_arguments_before_reading_input(capsys):
    with pytest.raises(SystemExit):
        cli.main(["count", "4", "5", "2", "/no/such/path"])
    assert "F must be 0" in capsys.readouterr().err


def test_cli_count_prints_and_writes_report(spark, tmp_path, capsys):
    path = write_files(tmp_path / "edges", {"part.txt": SIX_CLIQUE_TEXT})
    cli.main(["count", "20", "2", "1", path, "--output", str(tmp_path / "report")])
    report_row = spark.read.parquet(str(tmp_path / "report")).first()
    assert (
        report_row[:6] == (path, 17, 20, 2, "exact", 20) and report_row.mean_run_ms > 0
    )
    assert "triangles = 20\n" in capsys.readouterr().out


def test_cli_counts_exports_and_ingests_table(spark, tmp_path, capsys):
    calls_path = str(tmp_path / "calls")
    column_args = ["--src", "caller", "--dst", "callee"]
    make_df(spark, clique(range(4)), "caller int, callee int").write.parquet(calls_path)
    cli.main(["count-table", "1", "3", "0", calls_path, *column_args])
    assert "triangles = 4.0\nmean_run_ms = " in capsys.readouterr().out
    cli.main(["export", calls_path, str(tmp_path / "out/network"), *column_args])
    cli.main(["ingest", str(tmp_path / "out"), str(tmp_path / "store")])
    assert "|network|6 " in capsys.readouterr().out


def test_cli_lists_and_runs_builtin_jobs(spark, sample_dir, capsys):
    cli.main(["list"])
    assert "triangle_count: Count the triangles exactly.\n" in capsys.readouterr().out
    cli.main(["run", "edge_count", sample_dir])
    assert "simple_edges" in capsys.readouterr().out


def test_report_combines_paths_and_counts_lines_before_sampling(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "a.txt": SIX_CLIQUE_TEXT[:20],
            "b.txt": SIX_CLIQUE_TEXT[20:40],
            "c.txt": SIX_CLIQUE_TEXT[40:],
        },
    )
    settings = CountSettings.of(2, 1, 0, coefficients=[(1, 0)])
    row = report_edge_files(spark, settings, f"{root}/{{a,b}}.txt,{root}/c.txt").first()
    assert (row.num_edges, row.triangles) == (17, 8)


def test_empty_file_has_no_triangles(spark, tmp_path):
    row = report_edge_files(
        spark, CountSettings.of(4, 5, 0), write_files(tmp_path, {"edges.txt": ""})
    ).first()
    assert (row.num_edges, row.triangles) == (0, 0)


def test_malformed_line_fails_report_without_writing_output(spark, tmp_path):
    # The header is added deliberately as a malformed line.
    path = write_files(tmp_path / "edges", {"part.txt": "src,dst\n" + SIX_CLIQUE_TEXT})
    with pytest.raises(Exception, match="bad edge line"):
        report_edge_files(
            spark, CountSettings.of(2, 3, 0), path, str(tmp_path / "report")
        )
    assert not (tmp_path / "report").exists()


def test_compare_settings_returns_one_row_per_setting(spark, tangled_truth):
    settings = [
        CountSettings.of(2, 4, 0, seed=1),
        CountSettings.of(9, 3, 1),
        CountSettings.of(3, 1, "approx", seed=2),
    ]
    edges_df = make_df(spark, [*tangled_truth.edges, (None, 1)], "a bigint, b bigint")
    medians = [
        statistics.median(map(tangled_truth.estimate, setting.runs.colorings))
        for setting in settings
    ]
    dataset_fields = ("links", len(tangled_truth.edges) + 1)
    assert rows_of(compare_settings(edges_df, "links", settings, src="a", dst="b")) == [
        (*dataset_fields, 2, 4, "approx", medians[0]),
        (*dataset_fields, 3, 1, "approx", medians[2]),
        (*dataset_fields, 9, 3, "exact", len(tangled_truth.triangles)),
    ]


def test_exact_report_runs_once_per_coloring(spark, monkeypatch):
    count_spy = Mock(wraps=report.triangle_count_in_colors)
    settings = CountSettings.of(17, 3, 1)
    monkeypatch.setattr(report, "triangle_count_in_colors", count_spy)
    report_df = report_table(
        make_table_df(spark, "raw_edges", clique(range(20))), "twenty", settings
    )
    assert (
        report_df.first()[:6] == ("twenty", 190, 17, 3, "exact", 1140)
        and dict(report_df.dtypes)["triangles"] == "bigint"
    )
    assert [call.args[1] for call in count_spy.call_args_list] == list(
        settings.runs.colorings
    )


def test_selects_fewest_colors_that_keep_units_within_budget(spark, tmp_path, capsys):
    path = write_files(tmp_path, {"edges.txt": SIX_CLIQUE_TEXT})
    # With four colors, the largest work unit covers the color classes {0, 4}, {1, 5} and {2}.
    row = color_units.count_files_in_units(
        spark, path, LinearColoring(1, a=1, b=0), budget=8
    ).first()
    assert (row.edges, row.num_colors, row.largest_unit, row.triangles) == (
        15,
        4,
        8,
        20,
    )
    cli.main(["count-units", path, "--colors", "40"])
    stdout = capsys.readouterr().out
    assert "num_colors = 40\n" in stdout and "triangles = 20\n" in stdout
    cli.main(["time", "1", "1", path])
    assert capsys.readouterr().out.count("|  1|       20|") == 2


def test_count_in_waves_prunes_partitions_and_resumes(
    tangled, tangled_truth, stop_and_resume, monkeypatch
):
    count_spy = Mock(wraps=color_units.count_in_triple_subgraphs)
    monkeypatch.setattr(color_units, "count_in_triple_subgraphs", count_spy)
    _, units = stop_and_resume(
        lambda store: color_units.count_in_waves(
            store, tangled, LinearColoring(3, 5, 1), 4
        ),
        2,
    )
    assert len(units) == 10 and sum(unit[-1] for unit in units) == len(
        tangled_truth.triangles
    )
    batch_dfs = [call.args[0] for call in count_spy.call_args_list]
    assert [df.select("c1", "c2", "c3").distinct().count() for df in batch_dfs] == [
        4,
        4,
        4,
        2,
    ]
    assert "DataFilters: []" in get_executed_plan(
        batch_dfs[0]
    ) and "PartitionFilters: []" not in get_executed_plan(batch_dfs[0])


def test_resumed_run_series_computes_only_missing_runs(
    spark, tangled, tangled_truth, stop_and_resume
):
    valid_rows = [
        (5, 2, 3, 1, 8191),
        (-1, 1, 1, 0, 2),
        (7, 2, 3, 1, 8191),
        (8, 8191, 5, 5, 8191),
    ]
    colorings_df = make_table_df(
        spark, "colorings", [*valid_rows, (9, 0, 1, 0, 5), (3, 6, 1, 0, 5)]
    )
    store, actual = stop_and_resume(
        lambda store: run_series(store, tangled, colorings_df, per_batch=2), 1
    )
    assert actual == sorted(
        (row[0], row[1], tangled_truth.estimate(LinearColoring(*row[1:])))
        for row in valid_rows
    )
    assert (
        rows_of(run_series(store, tangled, colorings_df)) == actual
        and store.finished == 2
    )


def test_resumed_queue_processes_each_request_exactly_once(spark, stop_and_resume):
    lines_df = make_table_df(
        spark,
        "edge_lines",
        [
            ("six", "f", *numbered_line)
            for numbered_line in enumerate(SIX_CLIQUE_TEXT.split(), 1)
        ],
    )
    colorings_df = make_table_df(
        spark, "colorings", [(1, 0, 1, 0, 8191), (2, 9, 2, 0, 8191), (0, 2, 1, 0, 7)]
    )
    request_args = [
        ("2", "2", "0", "six"),
        ("2", "3", "0", "six"),
        ("2", "1", "1", "Six"),
        ("17", "1", "1", "six"),
    ]
    requests_df = make_table_df(
        spark,
        "job_requests",
        [(request_id, *args) for request_id, args in enumerate(request_args)],
    )
    _, reports = stop_and_resume(
        lambda store: process_requests(
            store, requests_df, lines_df, colorings_df, per_batch=3
        ),
        1,
    )
    assert reports == [
        (0, "ok", 17, 44),
        (1, "bad_arguments", None, None),
        (2, "no_input", None, None),
        (3, "ok", 17, 20),
    ]


def test_merge_resumes_and_applies_appended_changes(
    spark, tangled, tangled_truth, stop_and_resume
):
    change_log = make_random_changes(150, days=2)

    def merge(store, rows):
        return change_batches.merge_edge_changes(
            store, tangled, make_table_df(spark, "edge_changes", rows)
        )

    def get_expected_edges(rows):
        latest_change_ids = {
            edge: change_id for edge, *_, change_id in get_valid_changes(rows)
        }
        return sorted(
            (*edge, latest_change_ids.get(edge))
            for edge in apply_edge_changes(tangled_truth, rows).edges
        )

    store, edges = stop_and_resume(lambda store: merge(store, change_log[:100]), 2)
    assert edges == get_expected_edges(change_log[:100])
    assert rows_of(merge(store, change_log)) == get_expected_edges(change_log)
    rejected_ids = {row[0] for row in change_log} - {
        change_id for *_, change_id in get_valid_changes(change_log)
    }
    assert [
        row[0] for row in rows_of(store.read(change_batches.REJECTED_CHANGES))
    ] == sorted(rejected_ids)


def test_incremental_vertex_counts_resume_and_match_full_recompute(
    spark, tangled, tangled_truth, stop_and_resume
):
    change_log = make_random_changes(150, days=2)

    def update_counts(store, batch_days=1):
        return change_batches.maintain_vertex_triangles(
            store, tangled, make_table_df(spark, "edge_changes", change_log), batch_days
        )

    store, counts = stop_and_resume(update_counts, 2)
    final_graph = apply_edge_changes(tangled_truth, change_log)
    assert tangled_truth.degree.keys() - final_graph.degree.keys()
    assert counts == sorted(
        (vertex, degree, final_graph.triangles_at[vertex])
        for vertex, degree in final_graph.degree.items()
    )
    assert rows_of(update_counts(store, batch_days=365)) == counts
