"""Tests for key salting, size-checked broadcast joins, prefix sums and scratch tables."""

from __future__ import annotations

from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import get_executed_plan, make_df, rows_of, session_settings
from trigraph import filesystem
from trigraph.plans import limits
from trigraph.plans.aggregates import union_and_sum, with_offsets
from trigraph.plans.scratch import materialize, scratch_scope, shared_root
from trigraph.plans.sieve import split_by_candidate_keys
from trigraph.plans.skew import HotKeys, LookupTable, with_join_hint


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 300,000 rows, a third of which have key 0."""
    return spark.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")


def test_hot_key_is_detected_and_salted_evenly(spark, skewed):
    with session_settings(spark, {limits.HOT_KEY_ROWS.key: "5000"}):
        hot_keys = HotKeys.from_sample(skewed, ["key"])
    assert len(hot_keys.pieces) == 1
    assert (
        hot_keys.scatter(skewed, ["key"], "salt")
        .groupBy("key", "salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000
    )


def test_all_hot_keys_are_salted_at_high_cardinality(spark, tight_limits):
    df = spark.range(250_000).selectExpr("id", "id % 2500 AS key")
    hot_keys = HotKeys.from_counts(df.groupBy("key").count(), ["key"], col("count"))
    assert (
        hot_keys.scatter(df, ["key"], "salt").select("key", "salt").distinct().count()
        == 3 * 2500
    )
    assert hot_keys.join(df, spark.range(2500).toDF("key"), ["key"]).count() == 250_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, tight_limits, how):
    df = spark.range(600).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN id END AS key"
    )
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "-id AS value")
    assert rows_of(LookupTable(lookup_df, ["key"]).join(df, how=how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "task_rows", "method"),
    [
        (1000, 1, "BroadcastHashJoin"),
        (999, 1000, "ShuffledHashJoin"),
        (999, 10, "SortMergeJoin"),
    ],
)
def test_lookup_row_count_determines_join_strategy(
    spark, skewed, broadcast_rows, task_rows, method
):
    conf = {
        limits.BROADCAST_ROWS.key: str(broadcast_rows),
        limits.TASK_ROWS.key: str(task_rows),
    }
    with session_settings(spark, conf):
        lookup = LookupTable(spark.range(1000).selectExpr("id AS key"), ["key"])
        assert method in get_executed_plan(lookup.join(skewed).groupBy().count())


@pytest.mark.parametrize(
    "payload",
    [
        "text",
        "array(struct(binary(text)))",
        "map(1, text)",
        "sequence(1, length DIV 8)",
    ],
)
@pytest.mark.parametrize(
    ("length", "method"), [(80, "BroadcastHashJoin"), (8000, "ShuffledHashJoin")]
)
def test_wide_rows_over_byte_limit_are_not_broadcast(spark, payload, length, method):
    lookup_df = spark.range(20).selectExpr(
        "id AS key", f"{length} AS length", f"repeat('x', {length}) AS text"
    )
    lookup_df = lookup_df.selectExpr("key", f"if(key = 0, NULL, {payload}) AS `a.b`")
    df = spark.range(30).toDF("key")
    with session_settings(spark, {limits.BROADCAST_BYTES.key: "100000"}):
        assert method in get_executed_plan(LookupTable(lookup_df, ["key"]).join(df))
        assert method in get_executed_plan(
            df.join(with_join_hint(lookup_df, 20), "key")
        )


@pytest.mark.parametrize(
    ("broadcast_rows", "most_passing"), [(100, 2_500), (1, 20_000), (0, 20_000)]
)
def test_key_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_rows, most_passing
):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    with session_settings(spark, {limits.BROADCAST_ROWS.key: str(broadcast_rows)}):
        candidates, unmatched = map(
            rows_of,
            split_by_candidate_keys(df, df.filter("id % 10 = 0").select("key"), 2_000),
        )
    assert sorted(candidates + unmatched) == rows_of(df)
    assert len(candidates) <= most_passing and all(
        row_id % 10 for row_id, _ in unmatched
    )


def test_union_and_sum_fills_missing_values_with_zero(spark):
    keys_df = make_df(spark, [("a",), ("b",), ("c",)], "key string")
    left_df = make_df(spark, [("a", 1), ("a", 2)], "key string, x int")
    right_df = make_df(spark, [("b", 5), ("d", None)], "key string, y int")
    assert rows_of(union_and_sum(keys_df, left_df, right_df, by=["key"])) == [
        ("a", 3, 0),
        ("b", 0, 5),
        ("c", 0, 0),
        ("d", 0, 0),
    ]


def test_offsets_are_prefix_sums_across_buckets(spark):
    df = spark.range(100).selectExpr("id", "id DIV 7 AS bucket", "id % 5 AS size")
    expected = list(
        zip(range(100), accumulate((row_id % 5 for row_id in range(100)), initial=0))
    )
    assert (
        rows_of(with_offsets(df, "bucket", ["id"], "size").select("id", "offset"))
        == expected
    )
    limited_df = with_offsets(df, "bucket", ["id"], "size", below=45).select(
        "id", "offset"
    )
    assert rows_of(limited_df) == [row for row in expected if row[1] < 45]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer = materialize(spark.range(3))
    with scratch_scope():
        inner = materialize(spark.range(4), total=F.sum("id"))
        files = inner.rows.inputFiles()
        assert (inner.count, inner.metrics["total"]) == (4, 6)
    assert files and not any(filesystem.exists(spark, path) for path in files)
    assert outer.rows.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))
