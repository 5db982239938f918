"""Tests that per-source word targets and the training order follow the curriculum schedules."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.helpers import make_df, rows_of
from tests.llm.helpers import read_sample_rows, with_conflicting_columns, words_of
from trigraph.llm import queries
from trigraph.llm.mixing import (
    Curriculum,
    assign_schedules_round_robin,
    mix_documents,
    plan_mix,
)
from trigraph.llm.tables import SCHEMAS


def make_corpus_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, text string, source string")


def make_equal_size_documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_corpus_df(
        spark, [(doc_id, "two words", source) for doc_id, source in enumerate(sources)]
    )


def schedules(spark, rows):
    return make_df(spark, rows, "source string, weights array<double>")


def test_positions_follow_inverse_cdf_of_schedule(spark):
    curves = [("rising", [0, 2]), ("flat", [1]), ("pausing", [3, 0, 0, 3])]
    plan = plan_mix(
        make_equal_size_documents(spark, rising=50, flat=50, pausing=50),
        Curriculum(schedules(spark, curves)),
    )
    actual = rows_of(plan.selectExpr("source", "explode(positions)"))
    quantiles = [(i + 0.5) / 50 for i in range(50)]
    pausing_positions = [
        (1 - math.sqrt(1 - 2 * x)) / 3 if x < 0.5 else (2 + math.sqrt(2 * x - 1)) / 3
        for x in quantiles
    ]
    assert [position for _, position in actual] == pytest.approx(
        [*quantiles, *pausing_positions, *map(math.sqrt, quantiles)]
    )


def test_plan_matches_numerical_integration_reference(spark):
    curves = {"a": [4, 1], "b": [0.5, 1, 3], "c": [9]}
    time_grid = np.linspace(0, 1, 20_001)
    rows = [(n, "w " * (1 + n * 7 % 13), "aaabbc"[n % 6]) for n in range(90)]
    rates = {
        name: np.interp(time_grid, np.linspace(0, 1, len(curve)), curve)
        for name, curve in curves.items()
    }
    cumulative_weights = {
        name: np.append(0, np.cumsum(rate[1:] + rate[:-1]))
        for name, rate in rates.items()
    }
    sizes = {
        name: sum(len(text.split()) for _, text, source in rows if source == name)
        for name in curves
    }
    # Source "c" is small and heavily weighted, so it hits the epoch cap and the others split the remaining budget.
    scale = (1.5 * sum(sizes.values()) - 2 * sizes["c"]) / (
        cumulative_weights["a"][-1] + cumulative_weights["b"][-1]
    )
    targets = {
        "a": scale * cumulative_weights["a"][-1],
        "b": scale * cumulative_weights["b"][-1],
        "c": 2 * sizes["c"],
    }

    def hash_sort_key(row):
        digest = xxhash.xxh64_digest(
            bytes(4), xxhash.xxh64_intdigest(row[0].to_bytes(8, "little"), 42)
        )
        return int.from_bytes(digest, "big", signed=True)

    expected, words_used = [], Counter()
    for doc_id, text, source in sorted(rows, key=hash_sort_key) * 2:
        quantile = (words_used[source] + len(text.split()) / 2) / targets[source]
        words_used[source] += len(text.split())
        if quantile < 1:
            position = np.interp(
                quantile * cumulative_weights[source][-1],
                cumulative_weights[source],
                time_grid,
            )
            expected.append((doc_id, pytest.approx(position, abs=1e-6)))
    plan = plan_mix(
        make_corpus_df(spark, rows),
        Curriculum(schedules(spark, list(curves.items())), budget=1.5, max_epochs=2),
    )
    assert rows_of(plan.selectExpr("doc_id", "explode(positions)")) == sorted(
        expected, key=lambda row: row[0]
    )


def test_sorted_mix_shifts_from_early_to_late_source(spark, tight_limits):
    docs = with_conflicting_columns(
        make_equal_size_documents(spark, early=400, late=400)
    )
    mixed_df = mix_documents(
        docs,
        Curriculum(
            schedules(spark, [("early", [1, 0]), ("late", [0, 1])]),
            budget=2,
            max_epochs=2,
        ),
    )
    sequence = mixed_df.collect()
    assert mixed_df.columns == docs.columns and set(Counter(sequence).values()) == {2}
    late_per_quarter = [
        sum(row.source == "late" for row in sequence[start : start + 400])
        for start in range(0, 1600, 400)
    ]
    assert late_per_quarter == pytest.approx([50, 150, 250, 350], abs=1)


def test_budget_is_redistributed_until_no_source_exceeds_epoch_cap(spark):
    docs = make_equal_size_documents(spark, a=5, b=35, c=100, d=60)
    weights = schedules(spark, [("a", [4]), ("b", [2]), ("c", [2]), ("d", [2])])

    def get_target_and_planned_words(budget):
        plan = plan_mix(docs, Curriculum(weights, budget, max_epochs=2))
        plan = plan.selectExpr("*", "size * size(positions) AS taken")
        return [
            row[1:] for row in rows_of(plan.groupBy("source", "target").sum("taken"))
        ]

    assert get_target_and_planned_words(1.5) == [
        (20, 20),
        (140, 140),
        (220, 220),
        (220, 220),
    ]
    assert get_target_and_planned_words(3) == [
        (20, 20),
        (140, 140),
        (400, 400),
        (240, 240),
    ]


def test_handles_edge_case_rows_and_invalid_schedules(spark):
    rows = [
        (1, None, "a"),
        (2, " \x0b", "blank"),
        (3, "w " * 300_000, "a"),
        (4, "x\xa0y z", None),
        (None, "x", None),
    ]
    rows += [(5, "x", "unlisted"), (6, "x", "broken"), (7, "x", "a"), (7, "x", "a")]
    curves = [("a", [1]), ("a", [0]), ("blank", [1]), (None, [1])]
    curves += [("broken", weights) for weights in ([-1], [None], [], [math.nan])]
    curriculum = Curriculum(schedules(spark, curves), budget=5, max_epochs=2)
    plan = plan_mix(make_corpus_df(spark, rows), curriculum).selectExpr(
        "doc_id", "size", "size(positions)"
    )
    unused = [(1, 0, 0), (2, 0, 0), (5, 1, 0), (6, 1, 0)]
    assert rows_of(plan) == [
        *sorted([*unused, (3, 300_000, 2), (4, 2, 2), (7, 1, 2), (7, 1, 2)]),
        (None, 1, 2),
    ]
    assert Counter(
        row.doc_id
        for row in mix_documents(make_corpus_df(spark, rows), curriculum).collect()
    ) == {3: 2, 4: 2, 7: 4, None: 2}
    empty_df = make_corpus_df(spark, [])
    assert (
        mix_documents(empty_df, queries.standard_curriculum(empty_df)).collect() == []
    )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    sorted_sources = [
        "",
        "Z",
        "a",
        "\N{REPLACEMENT CHARACTER}",
        "\N{GRINNING FACE}",
        None,
    ]
    assigned_df = assign_schedules_round_robin(
        make_corpus_df(spark, [(1, "x", source) for source in sorted_sources * 2]),
        [[3.0], [1.0], [2.0], [5.0]],
    )
    assert dict(assigned_df.collect()) == dict(
        zip(sorted_sources, [[3], [1], [2], [5], [3], [1]])
    )


def test_job_meets_targets_and_is_deterministic(spark, larger_dir):
    docs = {row["doc_id"]: row for row in read_sample_rows(larger_dir, "documents")}
    rows = rows_of(queries.source_mix(spark, larger_dir))
    assert rows == rows_of(queries.source_mix(spark, larger_dir)) and [
        row[0] for row in rows
    ] == sorted(docs)
    assert all(size == len(words_of(docs[doc_id]["text"])) for doc_id, size, *_ in rows)
    rates, budget_error = [], 0
    for i, source in enumerate(sorted({row["source"] for row in docs.values()})):
        _, sizes, (supply, *_), (target, *_), taken, _ = zip(
            *(row for row in rows if docs[row[0]]["source"] == source)
        )
        assert (
            supply == sum(sizes)
            and target <= 2 * supply
            and abs(sum(taken) - target) <= max(sizes) / 2
        )
        rates += [target / (3, 1, 2)[i % 3]] * (target < 2 * supply)
        budget_error += target - 1.5 * supply
    assert rates == pytest.approx(
        [rates[0]] * len(rates)
    ) and budget_error == pytest.approx(0, abs=1e-6)


def test_job_word_counts_match_mixed_output(spark, tmp_path):
    # The ids are duplicated, so some rows appear in the mix more often than planned.
    rows = [
        (doc_id, "two words", None, "a", None) for doc_id in [None, 1, 2, 3, 4] * 2
    ] + [(5, "", None, "a", None)]
    docs = make_df(spark, rows, SCHEMAS["documents"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    occurrences = Counter(
        row.doc_id
        for row in mix_documents(docs, queries.standard_curriculum(docs)).collect()
    )
    word_counts_df = (
        queries.source_mix(spark, str(tmp_path)).groupBy("doc_id").sum("taken")
    )
    assert dict(word_counts_df.collect()) == {
        doc_id: 2 * occurrences[doc_id] for doc_id, *_ in rows
    }
