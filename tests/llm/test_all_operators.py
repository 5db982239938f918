"""Tests for behavior common to all operators. The corrupted text is synthetic."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tests.helpers import make_df
from trigraph.llm.decontamination import flag_contamination
from trigraph.llm.filter_audit import apply_filters, audit_filters
from trigraph.llm.html_extraction import extract_main_text
from trigraph.llm.language_model import ModelConfig, LanguageModel
from trigraph.llm.mixing import mix_documents
from trigraph.llm.near_duplicates import near_duplicate_groups
from trigraph.llm.neighbors import nearest_neighbors
from trigraph.llm.quality import fit_quality_model, score_quality
from trigraph.llm.quality_rules import evaluate_documents
from trigraph.llm.queries import standard_curriculum
from trigraph.llm.sharding import assign_shards
from trigraph.llm.source_divergence import audit_sources
from trigraph.llm.token_counts import UnigramModel, count_tokens
from trigraph.llm.urls import apply_url_rules

LOAD_WITHOUT_LIBRARY_SCRIPT = """
import pickle, sys
import pyspark.core.broadcast
# A worker is handed its broadcasts. What they hold is among the payloads, and is loaded too.
pyspark.core.broadcast._from_id = lambda number: None
sys.modules["trigraph"] = None
for payload in pickle.load(sys.stdin.buffer):
    pickle.loads(payload)
"""
OPERATORS = {
    "urls": lambda df: apply_url_rules(
        df, df.selectExpr("'test' AS host", "'' AS path", "'block' AS verdict")
    ),
    "neighbors": lambda df: nearest_neighbors(df, df),
    "decontamination": lambda df: flag_contamination(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "token_counts": lambda df: count_tokens(
        df, UnigramModel.of({"a": -1.0}, prefix=" ")
    ),
    "html_extraction": extract_main_text,
    "near_duplicates": near_duplicate_groups,
    "quality": lambda df: score_quality(
        df, fit_quality_model(df, df.selectExpr("doc_id", "1 AS quality"))
    ),
    "mixing": lambda df: mix_documents(df, standard_curriculum(df)),
    "sharding": lambda df: assign_shards(df, 2),
    "language_model": lambda df: LanguageModel.fit(df, ModelConfig(rounds=1)).score(df),
    "source_divergence": lambda df: audit_sources(
        df.selectExpr("text", "source || doc_id AS source", "string(X'FF') AS lang"),
        min_documents=1,
    ),
    "quality_rules": lambda df: evaluate_documents(df)[0],
    "filter_audit": lambda df: audit_filters(
        apply_filters(df, {}, "E", ["source"]), "E", "source"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_tasks_handle_invalid_utf8_and_unpickle_without_trigraph(
    spark, monkeypatch, tmp_path, name
):
    payloads = set()
    original_dumps = cloudpickle.dumps

    def recording_dumps(*args):
        payloads.add(payload := original_dumps(*args))
        return payload

    invalid_utf8 = b" ".join(b"word%d\xff" % i for i in range(60))
    raw_df = make_df(
        spark,
        [(1, invalid_utf8 + b" \x80"), (2, invalid_utf8 + b" \xe2\x82")],
        "doc_id bigint, raw binary",
    )
    text_exprs = [
        f"'http://' || string(raw) AS {column}"
        for column in ("text", "html", "url", "source")
    ]
    input_df = raw_df.selectExpr(
        "doc_id", *text_exprs, "doc_id AS vec_id", "array(double(doc_id)) AS embedding"
    )
    monkeypatch.setattr(cloudpickle, "dumps", recording_dumps)
    OPERATORS[name](input_df).write.parquet(str(tmp_path / "result"))
    assert spark.read.parquet(str(tmp_path / "result")).count() >= 2
    assert (
        subprocess.run(
            [sys.executable, "-c", LOAD_WITHOUT_LIBRARY_SCRIPT],
            input=original_dumps(payloads),
        ).returncode
        == 0
    )
