"""Tests for reading, exporting and ingesting edge text files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import PySparkException

from tests.helpers import make_graph, rows_of, session_settings, write_files
from trigraph.graph import Graph
from trigraph.jobs import ingest
from trigraph.sources import text_files
from trigraph.sources.edge_files import (
    DatasetFolders,
    bad_lines,
    export_edge_list,
    parse_lines,
    read_edge_list,
)
from trigraph.sources.store import TableStore


def test_reads_files_directories_globs_and_gzip(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"a/1.txt": "1,2\r\n2,1\r\n", "a/2.txt": "3,3\n -4 , +5", "b/1.txt": "1,2\n"},
    )
    (tmp_path / "b/2.txt.gz").write_bytes(gzip.compress(b"6,7\n"))
    assert rows_of(read_edge_list(spark, f"{root}/a")) == [
        (-4, 5),
        (1, 2),
        (2, 1),
        (3, 3),
    ]
    assert rows_of(read_edge_list(spark, f"{root}/*/1.txt")) == [(1, 2), (1, 2), (2, 1)]
    assert rows_of(read_edge_list(spark, f"{root}/a/1.txt", f"{root}/b")) == [
        (1, 2),
        (1, 2),
        (2, 1),
        (6, 7),
    ]


@pytest.mark.parametrize(
    "line", ["", "src,dst", "1,", "1,2,3", "9223372036854775808,1"]
)
def test_malformed_line_raises_even_on_count_or_filter(spark, tmp_path, line):
    edges_df = read_edge_list(
        spark, write_files(tmp_path, {"edges.txt": f"1,2\n{line}\n3,4\n"})
    )
    for action in (edges_df.count, Graph.from_edges(edges_df).pairs.collect):
        with pytest.raises(PySparkException, match="bad edge line .*edges.txt"):
            action()


def test_dataset_folders_preserve_names_and_isolate_failures(spark, tmp_path):
    contents = {
        "007/a b+c%41.txt": "1,2\n1,2\n",
        "x+y z/1": "3,4",
        "broken/1": "5,6",
        "broken/2": "oops",
    }
    folders = DatasetFolders(spark, write_files(tmp_path, contents))
    assert {
        f"{row.dataset}/{row.file_name}" for row in folders.lines().collect()
    } == contents.keys()
    assert rows_of(folders.clean_edges()) == [
        ("007", 1, 2),
        ("007", 1, 2),
        ("x+y z", 3, 4),
    ]


def test_nested_files_belong_to_top_level_dataset_folder(spark, tmp_path):
    contents = {
        "a/2025/p.txt": "1,2\n2,3",
        "a/q.txt": "8,9",
        "b/2025/p.txt": "3,1",
        "c": "5,6",
    }
    root = write_files(tmp_path / "a b", contents)
    assert rows_of(read_edge_list(spark, f"{root}/a")) == [(1, 2), (2, 3), (8, 9)]
    names = rows_of(
        DatasetFolders(spark, f"{root}/")
        .lines()
        .select("dataset", "file_name")
        .distinct()
    )
    assert names == [
        ("a", "2025/p.txt"),
        ("a", "q.txt"),
        ("b", "2025/p.txt"),
        ("c", "c"),
    ]


@pytest.mark.parametrize("name", ["_c/p.txt", "a/_q.txt", "a/2025/.r.txt"])
def test_rejects_data_in_hidden_paths(spark, tmp_path, name):
    root = write_files(tmp_path, {"a/p.txt": "1,2", "a/_SUCCESS": ""})
    assert DatasetFolders(spark, root).lines().count() == 1
    write_files(tmp_path, {name: "3,4"})
    for read in (
        DatasetFolders(spark, root).lines,
        lambda: read_edge_list(spark, root),
    ):
        with pytest.raises(ValueError, match="hidden"):
            read()


def test_bom_makes_first_line_malformed(spark, tmp_path):
    root = write_files(
        tmp_path, {"a/x y.txt": "\ufeff" + "1,2\n" * 5000, "b/1.txt": "3,4\n"}
    )
    (tmp_path / "a/2.txt.gz").write_bytes(gzip.compress("\ufeff6,7\n7,8\n".encode()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        malformed_rows = rows_of(
            bad_lines(parse_lines(DatasetFolders(spark, root).lines()))
        )
    assert malformed_rows == [
        ("a", "2.txt.gz", "\ufeff6,7", "not_integer"),
        ("a", "x y.txt", "\ufeff1,2", "not_integer"),
    ]
    assert rows_of(DatasetFolders(spark, root).clean_edges()) == [("b", 3, 4)]
    with pytest.raises(PySparkException, match="bad edge line"):
        read_edge_list(spark, f"{root}/a/x y.txt").count()


def test_executors_detect_boms_without_file_names_in_query_plan(
    spark, tight_limits, tmp_path
):
    contents = {
        "plain": "1,2\n",
        "unended": "1,2",
        "late": "\n\ufeff1,2",
        "marked": "\ufeff1,2",
        "bare": "\ufeff\n",
    }
    root = write_files(
        tmp_path, {f"a/{name}.txt": text for name, text in contents.items()}
    )
    for name, text in contents.items():
        (tmp_path / f"a/{name}.gz").write_bytes(gzip.compress(text.encode()))
    lines_df = DatasetFolders(spark, root).lines()
    assert rows_of(lines_df) == sorted(
        ("a", f"{name}.{extension}", line)
        for name, text in contents.items()
        for extension in ("txt", "gz")
        for line in text.splitlines()
    )
    assert "marked." not in lines_df._jdf.queryExecution().optimizedPlan().toString()


def test_skips_hidden_file_scan_when_byte_totals_match(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "_refuse_hidden_names", pytest.fail)
    root = write_files(
        tmp_path,
        {"a/b/1.txt": "1,2\n", "a/2.txt": "3,4", "a/empty.txt": "", "a/_SUCCESS": ""},
    )
    assert read_edge_list(spark, root).count() == 2


def test_readers_see_only_latest_complete_export(
    spark, tangled, tangled_truth, tmp_path
):
    target = str(tmp_path / "out/friends")
    source = write_files(tmp_path / "input", {"edges.txt": "1,2\noops"})
    export_edge_list(tangled, target)
    with pytest.raises(Exception, match="bad edge line"):
        export_edge_list(Graph(read_edge_list(spark, source).toDF("u", "v")), target)
    assert rows_of(read_edge_list(spark, target)) == sorted(tangled_truth.edges)

    export_edge_list(make_graph(spark, [(2, -1), (-1, 2)]), target)
    assert rows_of(spark.read.text(target)) == [("-1,2",)]
    assert (
        rows_of(read_edge_list(spark, target))
        == rows_of(read_edge_list(spark, f"{target}/*"))
        == [(-1, 2)]
    )
    assert rows_of(DatasetFolders(spark, str(tmp_path / "out")).clean_edges()) == [
        ("friends", -1, 2)
    ]
    assert rows_of(read_edge_list(spark, f"{tmp_path}/out/*")) == [(-1, 2)]
    with pytest.raises(FileExistsError):
        export_edge_list(tangled, source)


def test_reingestion_overwrites_only_changed_datasets(spark, tmp_path):
    def ingest_batch(batch_name, contents):
        store = TableStore(spark, str(tmp_path / "store"))
        lines_df = DatasetFolders(
            spark, write_files(tmp_path / batch_name, contents)
        ).lines()
        return store, rows_of(ingest.ingest_lines(store, lines_df))

    initial_batch = {
        "a/1.txt": "1,2\n+02,1\n3,3\nsrc,dst\n",
        "a/2.txt": "1,2\n2,3\n",
        "b/1.txt": "7,8\n#\n",
        "c/1.txt": "\n",
    }
    expected_stats = [("a", 6, 1, 1, 2, 2), ("b", 2, 1, 0, 0, 1), ("c", 1, 1, 0, 0, 0)]
    assert ingest_batch("first", initial_batch)[1] == expected_stats
    parquet_files = set((tmp_path / "store").rglob("*.parquet"))
    assert ingest_batch("again", initial_batch)[1] == expected_stats
    assert set((tmp_path / "store").rglob("*.parquet")) == parquet_files

    store, updated_stats = ingest_batch("repair", {"a/1.txt": "4,5\n"})
    assert updated_stats == [("a", 1, 0, 0, 0, 1), *expected_stats[1:]]
    assert rows_of(ingest.read_ingested_edges(store)) == [("a", 4, 5), ("b", 7, 8)]
    assert rows_of(ingest.read_quarantined_lines(store)) == [
        ("b", "1.txt", "#", "comment"),
        ("c", "1.txt", "", "blank"),
    ]

    store, _ = ingest_batch("second repair", {"a/1.txt": "4,6\n"})
    assert rows_of(store.read(ingest.EDGES)) == [("a", 4, 6), ("b", 7, 8)]
