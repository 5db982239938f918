"""Tests that TableStore batches are atomic, idempotent and durable across restarts."""

from __future__ import annotations

import re

import pytest

from tests.helpers import (
    Stop,
    get_executed_plan,
    make_df,
    rows_of,
    session_settings,
    measure_shuffle_rows,
    unreadable,
)
from trigraph.plans import limits
from trigraph.sources.store import Table, TableStore

LOG_TABLE = Table("log", "key int, value int")
STOCK_TABLE = Table("stock", "key int, value int", key=("key",), live="value > 0")


def write(batch, rows, tables=(LOG_TABLE, STOCK_TABLE)):
    for table in tables:
        batch.write(table, make_df(batch.store.spark, rows, table.schema))


def test_rows_are_appended_upserted_and_deleted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert rows_of(store.read(STOCK_TABLE)) == []
    store.run_once("2025-03-01", write, [(1, 10), (2, 20), (3, 30)])
    store.run_once("2025-03-02", write, [(2, 21), (3, 0), (4, 40)])
    store.run_once("2025-03-03", write, [(2, 22)])

    reopened = TableStore(spark, str(tmp_path))
    reopened.run_once("2025-03-02", write, [(9, 90)])
    assert reopened.finished == 3 and all(
        reopened.has_finished(f"2025-03-0{day}") for day in (1, 2, 3)
    )
    assert reopened.read(LOG_TABLE).count() == 7
    assert rows_of(reopened.read(STOCK_TABLE)) == [(1, 10), (2, 22), (4, 40)]
    assert rows_of(
        reopened.read(
            STOCK_TABLE, matching=make_df(spark, [(2,), (2,), (3,)], "key int")
        )
    ) == [(2, 22)]
    assert not re.search(
        "Join|Window|Exchange|Union", get_executed_plan(reopened.read(STOCK_TABLE))
    )
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/stock/_batch=2").drop("_bucket")
    ) == [(1, 10), (2, 22), (4, 40)]


def test_stale_writer_is_rejected(spark, tmp_path):
    stale_store = TableStore(spark, str(tmp_path))
    current_store = TableStore(spark, str(tmp_path))
    current_store.run_once("first", write, [(1, 10)], [LOG_TABLE])
    with pytest.raises(FileExistsError):
        stale_store.run_once("second", write, [(2, 20)], [LOG_TABLE])
    assert rows_of(current_store.read(LOG_TABLE)) == [(1, 10)]


def test_failed_batch_is_not_visible_and_can_be_retried(spark, tmp_path):
    def write_and_fail(batch):
        write(batch, [(1, 10)])
        raise Stop

    with pytest.raises(Stop):
        TableStore(spark, str(tmp_path)).run_once("first", write_and_fail)
    store = TableStore(spark, str(tmp_path))
    assert rows_of(store.read(LOG_TABLE)) == []
    store.run_once("first", write, [(1, 10)])
    assert rows_of(store.read(LOG_TABLE)) == [(1, 10)]


def test_job_deletes_only_its_own_superseded_partitions(spark, tmp_path):
    TableStore(spark, str(tmp_path)).run_once("earlier", write, [(0, 1)])
    existing_partitions = set((tmp_path / "stock").iterdir())
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(1, 5):
        store.run_once(str(batch_id), write, [(0, 0), (batch_id, batch_id)])
    assert rows_of(store.read(STOCK_TABLE)) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert store.read(LOG_TABLE).count() == 9
    remaining_partitions = set((tmp_path / "stock").iterdir())
    assert existing_partitions < remaining_partitions and len(remaining_partitions) == 3


def test_small_batches_read_and_rewrite_only_affected_buckets(
    spark, tight_limits, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    keys_df = make_df(spark, [(2,), (3,), (1500,)], "key bigint")
    store.run_once("start", write, [(0, 5)], [STOCK_TABLE])
    store.run_once("bulk", write, [(key, 1) for key in range(1, 2000)], [STOCK_TABLE])
    unaffected_buckets = set(range(16)) - STOCK_TABLE.buckets_of(keys_df, 16)
    files = [
        path
        for bucket in unaffected_buckets
        for path in tmp_path.glob(f"stock/_batch=1/_bucket={bucket}/*.parquet")
    ]
    with unreadable(files):
        for key in (2, 3):
            store.run_once(str(key), write, [(key, key % 2 * 7)], [STOCK_TABLE])
        assert rows_of(store.read(STOCK_TABLE, matching=keys_df)) == [(3, 7), (1500, 1)]
    assert (
        len(files) >= 13 and len(list(tmp_path.glob("stock/_batch=3/_bucket=*"))) == 1
    )
    assert rows_of(store.read(STOCK_TABLE)) == [
        (0, 5),
        (1, 1),
        (3, 7),
        *((key, 1) for key in range(4, 2000)),
    ]


def test_table_stays_empty_after_all_rows_are_deleted(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for value in (1, 0):
        store.run_once(str(value), write, [(1, value)], [STOCK_TABLE])
    assert rows_of(TableStore(spark, str(tmp_path)).read(STOCK_TABLE)) == []


@pytest.fixture
def large_store(spark, tmp_path):
    """Yield a store with a 20,000-row table in four buckets and a broadcast limit too low for 1,000 keys."""
    low_limits = {limits.BROADCAST_ROWS.key: "100", limits.BUCKET_ROWS.key: "8000"}
    with session_settings(
        spark, low_limits | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        store = TableStore(spark, str(tmp_path))
        df = make_df(spark, [(key, 1) for key in range(20_000)], STOCK_TABLE.schema)
        store.run_once(
            "base", lambda batch: batch.replace(STOCK_TABLE, df, size=20_000)
        )
        yield store


def test_large_upsert_does_not_shuffle_unchanged_rows(spark, large_store):
    updates = {key: key % 3 for key in range(0, 21_000, 20)}
    _, shuffled_rows = measure_shuffle_rows(
        spark,
        lambda: large_store.run_once(
            "changes", write, list(updates.items()), [STOCK_TABLE]
        ),
    )
    expected = dict.fromkeys(range(20_000), 1) | updates
    assert rows_of(large_store.read(STOCK_TABLE)) == sorted(
        row for row in expected.items() if row[1]
    )
    assert shuffled_rows < 5_000


def test_large_lookup_does_not_shuffle_unmatched_rows(spark, large_store):
    keys_df = spark.range(2_000).selectExpr("int(id DIV 2 * 20) AS key")
    actual, shuffled_rows = measure_shuffle_rows(
        spark, lambda: rows_of(large_store.read(STOCK_TABLE, matching=keys_df))
    )
    assert (
        actual == [(key, 1) for key in range(0, 20_000, 20)] and shuffled_rows < 5_000
    )
