"""Tests that each pipeline stage affects the output and handles edge-case rows. Texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import make_df, rows_of
from tests.llm.helpers import prose, with_conflicting_columns
from trigraph.llm.mixing import plan_mix
from trigraph.llm.queries import standard_curriculum
from trigraph.llm.tables import SCHEMAS
from trigraph.plans.scratch import materialize

BENCHMARK_ITEM = prose("item", 40)
SHORT_BENCHMARK_ITEMS = {198: "Who wrote the novel Beloved?", 199: "谁写了红楼梦？"}
CLEAN_DOCS = {doc_id: prose(doc_id, 120) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: prose(doc_id, 120).upper().replace(" ", "!! ") for doc_id in range(100, 120)
}
EDGE_CASE_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} more",
    202: f"{prose(202, 90)} {BENCHMARK_ITEM}",
    203: None,
    204: "",
}
EDGE_CASE_DOCS |= {
    doc_id: f"{prose(doc_id, 900)} {item}"
    for doc_id, item in SHORT_BENCHMARK_ITEMS.items()
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | EDGE_CASE_DOCS
    tables = {
        "documents": [
            (doc_id, text, None, ["a", "b", "c"][doc_id % 5 % 3], None)
            for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOCS), 0)
            for doc_id in [*CLEAN_DOCS, *LOW_QUALITY_DOCS][::2]
        ],
        "benchmark": [(1, BENCHMARK_ITEM), *SHORT_BENCHMARK_ITEMS.items()],
    }
    root = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def assert_slots_match_sequence(sharded_df, sequence):
    shard_by_doc_id = dict(sharded_df.select("doc_id", "shard").collect())
    assert [
        row[2] for row in rows_of(sharded_df.select("shard", "slot", "doc_id"))
    ] == sorted(sequence, key=shard_by_doc_id.get)
    assert sharded_df.select("shard", "slot").distinct().count() == len(sequence)


def test_shards_contain_only_clean_documents(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    occurrences = Counter((row.doc_id, row.text) for row in result_df.collect())
    assert (
        occurrences.keys() <= CLEAN_DOCS.items()
        and set(occurrences.values()) == {1, 2}
        and occurrences.total() == 90
    )
    assert Counter(row.source for row in result_df.collect()) == {
        "a": 48,
        "b": 18,
        "c": 24,
    }
    clean_df = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 60")
    planned_order = rows_of(
        plan_mix(clean_df, standard_curriculum(clean_df)).selectExpr(
            "explode(positions)", "doc_id"
        )
    )
    assert_slots_match_sequence(result_df, [doc_id for _, doc_id in planned_order])


def test_decontamination_drops_documents_containing_short_benchmark_items(
    spark, folder
):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_df = docs.exceptAll(corpus_pipeline.decontaminate(spark, docs, folder))
    assert {row.doc_id for row in dropped_df.collect()} == {202, *SHORT_BENCHMARK_ITEMS}


def test_filters_preserve_clean_rows_and_columns(spark, folder):
    edge_case_rows = [
        (None, prose("no id", 99), None, None, None),
        (300, prose(300, 100_000), "en", None, 1),
    ]
    docs = spark.read.parquet(f"{folder}/documents.parquet").union(
        make_df(spark, edge_case_rows, SCHEMAS["documents"])
    )
    docs = input_df = with_conflicting_columns(docs.union(docs.filter("doc_id = 5")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder)).rows
        assert docs.columns == input_df.columns
        if name == "decontamination":
            clean_df = input_df.filter("coalesce(doc_id, 0) NOT BETWEEN 100 AND 204")
            assert rows_of(docs.filter("text != ''")) == rows_of(clean_df)
    mixed_rows = docs.collect()
    assert (
        set(mixed_rows) == set(clean_df.collect())
        and max(Counter(row for row in mixed_rows if row.doc_id != 5).values()) == 2
    )
    ordered_df = spark.createDataFrame(mixed_rows, docs.schema)
    assert_slots_match_sequence(
        corpus_pipeline.shard(spark, ordered_df, folder),
        [row.doc_id for row in mixed_rows],
    )


def test_empty_input_produces_empty_output(spark, folder):
    docs = make_df(spark, [], SCHEMAS["documents"])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder)).rows
    assert docs.collect() == []
