"""Tests that shard sizes follow their weights, resharding moves as few records as possible, and slots are contiguous."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, upper

from tests.helpers import get_executed_plan, make_df, rows_of
from tests.llm.helpers import documents, read_sample_rows, with_conflicting_columns
from trigraph.llm import queries, sharding
from trigraph.llm.sharding import (
    SlotOrder,
    assign_shards,
    assign_shards_in_order,
    rendezvous_shard,
    write_shards,
)
from trigraph.llm.tables import SCHEMAS


def compute_shard_assignments(spark, shards):
    return [
        row[0]
        for row in spark.range(20_000)
        .select(rendezvous_shard(col("id"), shards))
        .collect()
    ]


def assert_contiguous_slots(assigned_df):
    shard_slots = rows_of(assigned_df.select("shard", "slot"))
    shard_sizes = Counter(shard for shard, _ in shard_slots)
    assert shard_slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_assignments_match_reference_rendezvous_hashing(spark):
    weights = {0: 1.0, 3: 2.5, 4: 0.5}
    keys = range(-200, 200)

    def rendezvous_score(key, shard):
        hash_value = xxhash.xxh64_intdigest(
            shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        return math.log(((hash_value >> 12) + 0.5) / 2**52) / weights[shard]

    def hash_sort_key(key):
        return int.from_bytes(
            xxhash.xxh64_digest(key.to_bytes(8, "little", signed=True), 42),
            "big",
            signed=True,
        )

    expected, shard_sizes = [], Counter()
    for key in sorted(keys, key=hash_sort_key):
        _, shard = max((rendezvous_score(key, shard), shard) for shard in weights)
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    assert rows_of(assign_shards(spark.range(-200, 200), weights, key="id")) == sorted(
        expected
    )


def test_shuffles_once_and_writes_files_in_slot_order(spark, tmp_path):
    assigned_df = assign_shards(
        spark.range(3000).selectExpr("id AS doc_id", "string(id) AS text"), 3
    )
    assert get_executed_plan(assigned_df).count("- Exchange") == 1
    write_shards(assigned_df, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(slots) > 900 and slots == list(range(len(slots)))


def test_shard_sizes_are_proportional_to_weights(spark):
    assert Counter(
        compute_shard_assignments(spark, {0: 1, 5: 2, 9: 5})
    ) == pytest.approx({0: 2500, 5: 5000, 9: 12_500}, rel=0.06)


def test_resharding_moves_only_affected_records(spark):
    baseline = compute_shard_assignments(spark, 8)

    def get_reassignments(shards):
        return [
            (old, new)
            for old, new in zip(baseline, compute_shard_assignments(spark, shards))
            if old != new
        ]

    assert {new for _, new in get_reassignments(9)} == {8} and len(
        get_reassignments(9)
    ) == pytest.approx(20_000 / 9, rel=0.06)
    assert {
        old for old, _ in get_reassignments(dict.fromkeys([0, 1, 2, 4, 5, 6, 7], 1))
    } == {3}
    assert {
        new for _, new in get_reassignments(dict.fromkeys(range(8), 1) | {2: 3})
    } == {2}


@pytest.mark.parametrize("shards", [0, {}, {1: 0}, {1: float("nan")}])
def test_rejects_invalid_shard_config(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard(col("id"), shards)


def test_assigns_slots_to_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [None, "", "x" * 1_000_000, *[(7, "same"), (None, "no id")] * 30]
        )
    )
    assigned_df = assign_shards(docs, 3)
    assert rows_of(assigned_df.drop("shard", "slot")) == rows_of(
        docs.drop("shard", "slot")
    )
    assert assigned_df.select("doc_id", "shard").distinct().count() == 5
    assert_contiguous_slots(assigned_df)
    assert assign_shards(docs.limit(0), 3).collect() == []


def test_assignments_are_independent_of_partitioning_and_key_type(spark):
    bigint_ids_df = spark.range(500).toDF("doc_id")
    assert rows_of(assign_shards(bigint_ids_df, 4)) == rows_of(
        assign_shards(bigint_ids_df.repartition(7), 4)
    )
    int_ids_df = bigint_ids_df.selectExpr("int(doc_id) AS doc_id")
    assert rows_of(assign_shards(bigint_ids_df, 4).drop("slot")) == rows_of(
        assign_shards(int_ids_df, 4).drop("slot")
    )


def test_written_shards_preserve_stored_order(spark, tmp_path):
    spark.range(3000, numPartitions=5).write.parquet(str(tmp_path / "sorted"))
    stored_df = spark.read.parquet(str(tmp_path / "sorted"))
    write_shards(
        assign_shards(stored_df, 4, "id", SlotOrder.as_stored(stored_df)),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written_df)
    assert [
        (shard, key)
        for shard, _, key in rows_of(written_df.select("shard", "slot", "id"))
    ] == rows_of(stored_df.select(rendezvous_shard(col("id"), 4), "id"))


def test_preserves_order_of_unmaterialized_input(spark):
    descending_df = spark.range(300).orderBy(desc("id"))
    assert rows_of(assign_shards_in_order(descending_df, 1, "id")) == [
        (n, 0, 299 - n) for n in range(300)
    ]


def test_preserves_stored_order_when_file_numbers_exceed_zero_padding(spark, tmp_path):
    file_names = [
        "part-00002-job-c999",
        "part-00002-job-c1000",
        "part-99999-job-c000",
        "part-100000-job-c000",
    ]
    for i, name in enumerate(file_names):
        pq.write_table(
            pa.table({"doc_id": [2 * i, 2 * i + 1]}), tmp_path / f"{name}.parquet"
        )
    stored_df = spark.read.parquet(str(tmp_path))
    assert rows_of(
        assign_shards(stored_df, 1, order=SlotOrder.as_stored(stored_df))
    ) == [(n, 0, n) for n in range(8)]


@pytest.mark.parametrize("crowded_key", ["7", "NULL"])
def test_skewed_key_is_numbered_in_bounded_blocks(spark, monkeypatch, crowded_key):
    count_by_spy = Mock(wraps=sharding.count_by)
    monkeypatch.setattr(sharding, "count_by", count_by_spy)
    skewed_df = spark.range(200_000, numPartitions=2).selectExpr(
        f"if(id % 4 = 0, id, {crowded_key}) AS doc_id"
    )
    assigned_df = assign_shards(skewed_df.selectExpr("*", "map(1, 2) AS tags"), 3)
    assert (
        assigned_df.count() == 200_000
        and assigned_df.select("doc_id").exceptAll(skewed_df).isEmpty()
    )
    assert_contiguous_slots(assigned_df)
    blocks_df, block_keys = count_by_spy.call_args.args[:2]
    assert (
        blocks_df.groupBy(*block_keys).count().agg(F.max("count")).first()[0] <= 1 << 16
    )
    is_sorted_expr = "xxhash64(doc_id) >= lag(xxhash64(doc_id)) OVER (PARTITION BY shard ORDER BY slot) AS rises"
    assert assigned_df.selectExpr(is_sorted_expr).filter("NOT rises").isEmpty()


def test_job_reports_every_document(spark, larger_dir):
    result_df = queries.document_shards(spark, larger_dir)
    encoded_texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(larger_dir, "documents")
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "key")
        for doc_id, data in sorted(encoded_texts.items())
    ]
    assert [row[:4] for row in rows_of(result_df)] == expected
    assert {row.shard for row in result_df.collect()} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in result_df.collect())
    assert_contiguous_slots(result_df)


@pytest.mark.parametrize("texts", [[], ["one", None, "", "\xe9t\xe9"]])
def test_job_computes_checksums_from_written_data(spark, monkeypatch, tmp_path, texts):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    make_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def write_corrupted_shards(assigned_df, path):
        # Simulate corruption during the write, which the checksums must reflect.
        write_shards(assigned_df.withColumn("text", upper("text")), path)

    monkeypatch.setattr(queries, "write_shards", write_corrupted_shards)
    stored_texts = [(text or "").upper().encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in enumerate(stored_texts)
    ]
    assert [
        row[:3] for row in rows_of(queries.document_shards(spark, str(tmp_path)))
    ] == expected
