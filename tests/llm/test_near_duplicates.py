"""Tests near-duplicate groups against a brute-force pairwise comparison of shingle sets. Texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import SmallGraph
from tests.helpers import rows_of, session_settings
from tests.llm.helpers import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    words_of,
)
from trigraph.llm import near_duplicates, queries
from trigraph.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from trigraph.plans.scratch import ScratchTable, materialize


def brute_force_duplicate_groups(texts, width=5):
    shingle_sets = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        shingle_sets[doc_id] = {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
            if words
        }
    edges = [
        (x, y)
        for x, y in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[x] & shingle_sets[y]))
        and 100 * overlap
        >= 80 * (len(shingle_sets[x]) + len(shingle_sets[y]) - overlap)
    ]
    component_ids = SmallGraph(edges).components()
    return [
        (x, len(shingle_sets[x]), component_ids.get(x, x), component_ids.get(x, x) == x)
        for x in shingle_sets
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1, bands=1000)
    shingles, sizes = config.shingle_sets(
        pa.array([make_numbered_words(0, 400), make_numbered_words(100, 500)])
    )
    signatures = config.signatures(shingles, np.array([0, sizes[0]]))
    for matches in np.split(signatures[:, 0] == signatures[:, 1], 2):
        assert matches.mean() == pytest.approx(0.6, abs=0.03)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 84),
        make_numbered_words(200, 304),
        make_numbered_words(200, 283),
    ]
    texts += [
        make_numbered_words(start, start + 104) for start in range(1300, 1000, -10)
    ]
    actual = rows_of(near_duplicate_groups(documents(spark, texts)))
    assert (
        actual == brute_force_duplicate_groups(texts)
        and [row[2] for row in actual] == [0, 0, 2, 3] + [4] * 30
    )


def test_large_duplicate_cluster_with_outliers_matches_brute_force(spark, tight_limits):
    rng, texts = random.Random(5), [prose(0, 150)]
    for i in range(300):
        words = rng.choice([texts[0], rng.choice(texts)]).split()
        for _ in range(rng.choice([1, 1, 2, 5])):
            words[rng.randrange(len(words))] = f"new{i}"
        texts.append(" ".join(words))
    texts += [texts[7]] * 150
    rng.shuffle(texts)
    actual = rows_of(
        near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(block_documents=25)
        )
    )
    assert actual == brute_force_duplicate_groups(texts)
    assert len({component for _, _, component, kept in actual if not kept}) > 5


def test_large_buckets_need_linear_comparisons_with_or_without_duplicates(
    spark, monkeypatch
):
    """The input has two near-duplicate groups and many non-duplicates, all sharing one long passage."""
    suffixes = [
        (
            make_numbered_words(25 * n, 25 * n + 25)
            if n % 3 == 2
            else f"{prose(1 + n % 3, 25)} {n}"
        )
        for n in range(6000)
    ]
    texts = [f"{prose(0, 100)} {suffix}" for suffix in suffixes]
    compare_spy = Mock(wraps=near_duplicates._compare_in_tiles)
    monkeypatch.setattr(near_duplicates, "_compare_in_tiles", compare_spy)
    monkeypatch.setattr(ScratchTable, "discard", lambda _: None)
    actual = rows_of(
        near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(block_documents=100)
        )
    )
    assert [row[2] for row in actual] == [
        doc_id if doc_id % 3 == 2 else doc_id % 3 for doc_id in range(6000)
    ]
    assert sum(
        call.args[0].distinct().count() for call in compare_spy.call_args_list
    ) < 2 * len(texts)


def test_shingle_set_join_spreads_hot_pivot_across_partitions(spark, tight_limits):
    shingle_sets = materialize(
        spark.range(2000).selectExpr("id AS vertex", "array(id) AS set")
    )
    tile_members_df = spark.range(1, 2000).selectExpr(
        "id AS tile", "explode(array(0, id)) AS vertex"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            near_duplicates._join_shingle_sets(tile_members_df, shingle_sets)
            .selectExpr("tile", "set[0]", "spark_partition_id()")
            .collect()
        )
    assert sorted(row[:2] for row in joined_rows) == rows_of(tile_members_df)
    assert max(Counter(row[2] for row in joined_rows).values()) < len(joined_rows) / 4


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "b a",
        "a",
        "\xc9",
        "\xe9",
        "a a a a a a",
        "a a a a a",
    ]
    texts += [long_text, f"{long_text} more", long_text[:400_000]]
    docs = with_conflicting_columns(
        documents(spark, [*texts, (4, "a b"), (None, "a b"), (None, "alone")])
    )
    duplicate_id_row = (4, 1, 4, True)
    null_id_rows = [(None, 1, 4, False), (None, 1, None, True)]
    assert (
        rows_of(near_duplicate_groups(docs))
        == sorted([*brute_force_duplicate_groups(texts), duplicate_id_row])
        + null_id_rows
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, ["x y", "other", "X Y", None, None])
    )
    assert rows_of(drop_near_duplicates(docs)) == rows_of(docs.filter("doc_id != 2"))
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_job_matches_brute_force(spark, larger_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_sample_rows(larger_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert rows_of(
        queries.near_duplicates(spark, larger_dir)
    ) == brute_force_duplicate_groups(texts, width=4)
