"""Test that streaming results are unaffected by batch boundaries, duplicate delivery and crash recovery."""

from __future__ import annotations

import gzip
import math
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import (
    SmallGraph,
    apply_edge_changes,
    vertex_color,
    get_valid_changes,
)
from tests.helpers import (
    START_TIME,
    Stop,
    make_df,
    make_graph,
    make_random_changes,
    rows_of,
    session_settings,
    make_table_df,
    unreadable,
    write_files,
)
from trigraph.functions.coloring import draw_linear_runs
from trigraph.jobs import edge_ledger
from trigraph.plans import limits
from trigraph.queries import streams
from trigraph.sources.edge_files import DatasetFolders
from trigraph.sources.store import TableStore
from trigraph.sources.tables import read_table
from trigraph.streaming.changing_graph import ColorEstimateStream, TriangleCountStream
from trigraph.streaming.fixed_memory import FixedMemoryStream
from trigraph.streaming.growing_graph import (
    DailyTriangleStream,
    EdgeFileStream,
    NewTriangleStream,
    SimpleEdgeStream,
)
from trigraph.streaming.runner import read_change_stream

CHANGE_LOG = make_random_changes(240, days=2)
ADD_CHANGES = [row for row in get_valid_changes(CHANGE_LOG) if row[1] == "add"]
FIRST_ADDED_AT = {edge: changed_at for edge, _, changed_at, *_ in reversed(ADD_CHANGES)}


@pytest.fixture
def crash_and_finish(spark, tmp_path):
    """Stream the change log in two overlapping batches, crashing after the first is written but not yet committed."""

    def run_with_restart(job_class, *job_args):
        input_dir = str(tmp_path / "inbox")
        store_dir = str(tmp_path / "store")

        class CrashingJob(job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                raise Stop

        make_table_df(spark, "edge_changes", CHANGE_LOG[100:]).write.parquet(input_dir)
        with pytest.raises(StreamingQueryException, match="Stop"):
            CrashingJob(TableStore(spark, store_dir), *job_args).catch_up(
                read_change_stream(spark, input_dir)
            )
        make_table_df(spark, "edge_changes", CHANGE_LOG[:130]).write.mode(
            "append"
        ).parquet(input_dir)
        job = job_class(TableStore(spark, store_dir), *job_args)
        result = rows_of(job.catch_up(read_change_stream(spark, input_dir)))
        assert job.store.finished == 3 and all(
            map(job.store.has_finished, ("base", "stream_0", "stream_1"))
        )
        return job, result

    return run_with_restart


def test_exact_count(crash_and_finish, tangled, tangled_truth):
    final_graph = apply_edge_changes(tangled_truth, CHANGE_LOG)
    _, counts = crash_and_finish(TriangleCountStream, tangled)
    assert counts == [
        (
            len(tangled_truth.triangles),
            len(final_graph.edges),
            len(final_graph.triangles),
        )
    ]


def test_small_batch_prunes_unrelated_buckets(spark, tmp_path):
    strip_graph = make_graph(
        spark, [(vertex, vertex + step) for vertex in range(1000) for step in (1, 2)]
    )
    job = TriangleCountStream(TableStore(spark, str(tmp_path)), strip_graph)
    adjacency = edge_ledger.NEIGHBORS
    keys_df = make_df(
        spark, [(500, 503, 500), (500, 503, 503)], "u bigint, v bigint, vertex bigint"
    )
    with session_settings(spark, {limits.BUCKET_ROWS.key: "150"}):
        job.store.run_once("base", job.initialize)
        job.apply(
            make_table_df(
                spark, "edge_changes", [(0, 0, 1, "remove", START_TIME, START_TIME)]
            ),
            0,
        )
        unrelated_files = [
            path
            for table, num_buckets in (
                (edge_ledger.PAIRS, 16),
                (adjacency.arcs, 32),
                (adjacency.degrees, 8),
            )
            for bucket in set(range(num_buckets))
            - table.buckets_of(keys_df, num_buckets)
            for path in tmp_path.glob(f"{table.name}/*/_bucket={bucket}/*.parquet")
        ]
        with unreadable(unrelated_files):
            job.apply(
                make_table_df(
                    spark,
                    "edge_changes",
                    [(1, 500, 503, "add", START_TIME, START_TIME)],
                ),
                1,
            )
    assert len(unrelated_files) >= 15 + 30 + 6 and rows_of(job.result()) == [
        (999, 2000, 1000)
    ]
    assert rows_of(job.store.read(adjacency.degrees).filter("degree > 4")) == [
        (500, 5),
        (503, 5),
    ]


def test_color_estimates_store_only_monochromatic_edges(
    crash_and_finish, tight_limits, tangled, tangled_truth
):
    runs = draw_linear_runs(num_colors=3, repetitions=2, seed=8)
    job, estimates = crash_and_finish(ColorEstimateStream, tangled, runs)
    expected = [
        apply_edge_changes(tangled_truth, CHANGE_LOG).estimate(coloring)
        for coloring in runs.colorings
    ]
    assert estimates == [
        (run, value, sum(expected) / 2) for run, value in enumerate(expected, 1)
    ]
    for row in job.store.read(edge_ledger.PAIRS).collect():
        assert any(
            vertex_color(row.u, coloring) == vertex_color(row.v, coloring)
            for coloring in runs.colorings
        )


def test_simple_edge_stream_deduplicates_edges(crash_and_finish):
    _, edges = crash_and_finish(SimpleEdgeStream)
    assert edges == sorted(
        (*edge, time, sum(row[0] == edge for row in ADD_CHANGES))
        for edge, time in FIRST_ADDED_AT.items()
    )


def test_new_triangles_use_earliest_edge_timestamps(crash_and_finish):
    expected = []
    for triangle in sorted(SmallGraph(FIRST_ADDED_AT).triangles):
        timestamps = [FIRST_ADDED_AT[edge] for edge in combinations(triangle, 2)]
        expected.append((*triangle, min(timestamps), max(timestamps)))
    assert crash_and_finish(NewTriangleStream)[1] == expected


def test_daily_triangles_quarantine_late_rows(crash_and_finish):
    on_time_edges = defaultdict(set)
    late_ids = defaultdict(set)
    for edge, _, changed_at, arrived_at, change_id in ADD_CHANGES:
        if arrived_at - changed_at > timedelta(hours=24):
            late_ids[changed_at.date()].add(change_id)
        else:
            on_time_edges[changed_at.date()].add(edge)
    job, counts = crash_and_finish(DailyTriangleStream)
    days = sorted({*on_time_edges, *late_ids})
    assert counts == [
        (
            day,
            len(on_time_edges[day]),
            len(SmallGraph(on_time_edges[day]).triangles),
            len(late_ids[day]),
        )
        for day in days
    ]
    assert [row[0] for row in rows_of(job.store.read(job.LATE))] == sorted(
        set().union(*late_ids.values())
    )


def test_fixed_memory_does_not_depend_on_batching(spark, crash_and_finish, tmp_path):
    budgets = (20, 50)
    job, estimates = crash_and_finish(FixedMemoryStream, budgets)
    assert [row[:2] for row in estimates] == [(20, 20), (50, 50)]
    assert job.store.read(job.SAMPLE).count() == 50

    single_pass_job = FixedMemoryStream(
        TableStore(spark, str(tmp_path / "other")), (*budgets, len(FIRST_ADDED_AT))
    )
    exact_row = (
        len(FIRST_ADDED_AT),
        len(FIRST_ADDED_AT),
        len(SmallGraph(FIRST_ADDED_AT).triangles),
    )
    assert rows_of(
        single_pass_job.catch_up(read_change_stream(spark, str(tmp_path / "inbox")))
    ) == [*estimates, exact_row]


def test_fixed_memory_estimates_are_within_four_standard_deviations(spark, larger_dir):
    changes = map(tuple, read_table(spark, larger_dir, "edge_changes").collect())
    reference = SmallGraph(
        edge for edge, op, *_ in get_valid_changes(changes) if op == "add"
    )
    rows = rows_of(streams.stream_fixed_memory_estimate(spark, larger_dir))
    assert [budget for budget, *_ in rows] == [5_000, 50_000, 5_000_000]
    for budget, stored_edges, estimate in rows:
        inverse_rate = max(1, len(reference.edges) / budget)
        variance = len(reference.triangles) * (
            inverse_rate**3 - 1
        ) + reference.overlapping_pairs * (inverse_rate - 1)
        assert stored_edges == min(budget, len(reference.edges))
        assert abs(estimate - len(reference.triangles)) <= 4 * math.sqrt(variance)


def test_counts_triangles_across_file_batches(spark, tmp_path):
    def ingest_files(contents):
        folders = DatasetFolders(spark, write_files(tmp_path / "files", contents))
        job = EdgeFileStream(TableStore(spark, str(tmp_path / "store")))
        return job, rows_of(job.catch_up(folders.line_stream(files_per_batch=10)))

    # The header line and the byte order mark are synthetic malformed input.
    assert ingest_files({"a/1.txt": "1,2\n2,3\nsrc,dst\n", "b/1.txt": "1,3\n"})[1] == [
        ("a", 2, 1, 0),
        ("b", 1, 0, 0),
    ]
    (tmp_path / "files/b/3 [x].gz").write_bytes(gzip.compress("\ufeff5,6".encode()))
    job, counts = ingest_files(
        {"a/2.txt": "3,1\n2,1\n4,4\n", "b/2.txt": "\ufeff1,2\n2,3\n"}
    )
    assert counts == [("a", 5, 1, 1), ("b", 2, 2, 0)]
    assert rows_of(job.store.read(job.QUARANTINE)) == [
        ("a", "1.txt", "src,dst", "not_integer"),
        ("b", "2.txt", "\ufeff1,2", "not_integer"),
        ("b", "3 [x].gz", "\ufeff5,6", "not_integer"),
    ]


def test_edge_ledger_is_bucketed_on_initial_load(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    base_graph = make_graph(spark, [(vertex, vertex + 1) for vertex in range(500)])
    with session_settings(spark, {limits.BUCKET_ROWS.key: "150"}):
        store.run_once("base", edge_ledger.load_base, base_graph)
    assert len(list(tmp_path.glob("pairs/_batch=0/_bucket=*"))) == 4
