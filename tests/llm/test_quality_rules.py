"""Tests text statistics against a Python reference, and unsupervised estimation of rule accuracies. Texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_executed_plan, make_df, rows_of, session_settings
from tests.llm.helpers import (
    documents,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from trigraph.llm import quality_rules, queries
from trigraph.llm.quality_rules import (
    LabelModel,
    LabelingRule,
    drop_rejected,
    evaluate_documents,
    compute_text_stats,
)
from trigraph.llm.tables import read_for_all_cores, read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_text_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)


def article(seed, sentences=12):
    return "\n".join(
        f"{prose(f'{seed}/{i}', 12).capitalize()}." for i in range(sentences)
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "b\t",
        "A ",
        "\r\n",
        "\n\n",
        "#\xa0",
        "\N{GRINNING FACE}\x0b",
        "\x85<",
    ]
    texts = [
        "".join(
            rng.choices(fragments, [9, 9, 3, 3, 1, 1, 1, 1, 1, 1], k=rng.randrange(120))
        )
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        " \n \n",
        *("x " * n for n in (7, 8, 9)),
        "ab c " * 4 + "a bc " * 4,
        "x" * 1_000_000,
    ]
    texts += [prose(1, 150_000) + f" {prose(2, 30)}" * 2, "la " * 100_000]
    rows = [*enumerate(texts), (900, article(1)), (900, article(1)), (None, article(2))]
    evaluated_df, _ = evaluate_documents(
        with_conflicting_columns(documents(spark, rows))
    )
    assert rows_of(evaluated_df.select("doc_id", *COUNTS, "base_failed")) == [
        (n, *reference_text_counts(text)) for n, text in rows
    ]
    assert evaluated_df.where(
        "kept AND base_failed OR kept IS NULL OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_text_stats_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        compute_text_stats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_only_small_single_file_tables_are_repartitioned(spark, sample_dir, tmp_path):
    original_df, repartitioned_df = (
        read(spark, sample_dir, "documents")
        for read in (read_table, read_for_all_cores)
    )
    assert rows_of(repartitioned_df) == rows_of(
        original_df
    ) and "Exchange" in get_executed_plan(repartitioned_df)
    original_df.repartition(2).write.parquet(str(tmp_path / "documents.parquet"))
    assert "Exchange" not in get_executed_plan(
        read_for_all_cores(spark, str(tmp_path), "documents")
    )


def test_fit_is_unchanged_when_vote_patterns_span_multiple_tasks(spark, monkeypatch):
    votes = np.random.default_rng(1).choice([-1, 0, 1, 1], (2000, 6))
    votes_df = make_df(spark, [(row,) for row in votes.tolist()], "votes array<int>")
    single_task_model = LabelModel.fit(votes_df, "abcdef", max_steps=2)
    monkeypatch.setattr(quality_rules, "_TASK_PATTERNS", 100)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        multi_task_model = LabelModel.fit(votes_df, "abcdef", max_steps=2)
    assert multi_task_model.good_share == pytest.approx(single_task_model.good_share)
    assert all(
        multi_task_model.accuracies[name]
        == pytest.approx(single_task_model.accuracies[name])
        for name in "abcdef"
    )


def test_fit_matches_reference_em_and_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array(
        [[0.95, 0.9], [0.9, 0.6], [0.7, 0.95], [0.5, 0.5], [0.85, 0.85]]
    )
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(is_good, *accuracies.T)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.8)
    votes_df = make_df(spark, [(row,) for row in votes.tolist()], "votes array<int>")

    def em_step(prior, good_accuracy, bad_accuracy):
        joint_good = prior * np.select(
            [covered_votes > 0, covered_votes < 0],
            [good_accuracy, 1 - good_accuracy],
            1,
        ).prod(axis=1)
        joint_bad = (1 - prior) * np.select(
            [covered_votes < 0, covered_votes > 0], [bad_accuracy, 1 - bad_accuracy], 1
        ).prod(axis=1)
        posterior = joint_good / (joint_good + joint_bad)
        good_accuracy = (posterior @ (covered_votes > 0) + 4) / (
            posterior @ (covered_votes != 0) + 5
        )
        bad_accuracy = ((1 - posterior) @ (covered_votes < 0) + 4) / (
            (1 - posterior) @ (covered_votes != 0) + 5
        )
        return (
            (posterior.sum() + 1) / (len(covered_votes) + 2),
            good_accuracy,
            bad_accuracy,
        )

    covered_votes = votes[votes.any(axis=1)]
    expected_prior, *expected_accuracies = em_step(*em_step(0.5, 0.8, 0.8))
    two_step_model = LabelModel.fit(votes_df, "abcde", max_steps=2)
    assert two_step_model.good_share == pytest.approx(expected_prior)
    assert np.array(list(two_step_model.accuracies.values())) == pytest.approx(
        np.transpose(expected_accuracies)
    )
    model = LabelModel.fit(votes_df, "abcde")
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.array(list(model.accuracies.values())) == pytest.approx(
        accuracies, abs=0.03
    )


def test_unreliable_rule_is_outvoted(spark):
    rules = [
        LabelingRule("symbols", good="n_symbols = 0", bad="n_symbols > 9"),
        LabelingRule("capitals", good="n_capitals < 20", bad="n_capitals > 99"),
        LabelingRule(
            "line_ends", good="n_ended_lines = n_lines", bad="n_ended_lines = 0"
        ),
        LabelingRule("whim", good="word_chars % 4 = 0", bad="word_chars % 4 > 0"),
    ]
    low_quality_texts = [article(i).upper().replace(".", " ###") for i in range(20)]
    docs = with_conflicting_columns(
        documents(spark, [*map(article, range(60)), *low_quality_texts])
    )
    evaluated_df, model = evaluate_documents(docs, rules)
    assert evaluated_df.where("kept AND array_contains(votes, -1)").count() > 15
    assert rows_of(drop_rejected(docs, evaluated_df)) == rows_of(
        docs.where("doc_id < 60")
    )
    assert (
        max(model.accuracies["whim"]) < 0.75 and min(model.accuracies["symbols"]) > 0.9
    )
    assert (
        rows_of(evaluate_documents(docs.where("doc_id = 3"), rules, model=model)[0])
        == rows_of(evaluated_df)[3:4]
    )
    with pytest.raises(ValueError):
        evaluate_documents(docs, rules[::-1], model=model)


def test_empty_input_leaves_prior_unchanged(spark):
    evaluated_df, model = evaluate_documents(documents(spark, []))
    assert (
        evaluated_df.collect() == []
        and model.good_share == 0.5
        and set(model.accuracies.values()) == {(0.8, 0.8)}
    )
    assert (
        spark.range(1)
        .select(model.posterior(lit([0] * len(model.accuracies))))
        .first()[0]
        == 0.5
    )


def test_job_agrees_with_unseen_labels(spark, larger_dir):
    result = rows_of(queries.rule_verdicts(spark, larger_dir))
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(larger_dir, "documents")
    }
    assert [row[:7] for row in result] == [
        (doc_id, *reference_text_counts(texts[doc_id])) for doc_id in sorted(texts)
    ]
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(larger_dir, "labels")
    }
    confusion_matrix = Counter(
        (labels[row[0]], row[7]) for row in result if row[0] in labels and not row[6]
    )
    assert (
        confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 19 * confusion_matrix[0, True]
    )
