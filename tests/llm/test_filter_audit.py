"""Test the recursive audit against applying the filters in every order. Texts and labels are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import expr

from tests.helpers import get_executed_plan, make_df, rows_of, session_settings
from tests.llm.helpers import (
    documents,
    prose,
    with_conflicting_columns,
    copy_sample_with_extra_rows,
)
from trigraph.llm import queries
from trigraph.llm.filter_audit import apply_filters, audit_filters, with_label_flags

VERDICTS_SCHEMA = (
    "lang string, good boolean, P boolean, Q boolean, R boolean, S boolean"
)


def reference_audit(rows, filter_codes):
    report, shapley = [], Counter()
    for group in {lang or "" for lang, *_ in rows}:
        docs = [
            ({code for code, failed in zip(filter_codes, row[2:]) if failed}, row[1])
            for row in rows
            if (row[0] or "") == group
        ]
        for order in permutations(filter_codes):
            remaining = docs
            for step, code in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if code in doc[0]], [
                    doc for doc in remaining if code not in doc[0]
                ]
                failure_sets = [
                    failed_filters
                    for failed_filters, _ in docs
                    if code in failed_filters
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({code}),
                )
                report.append(
                    (
                        group,
                        "".join(order),
                        step,
                        *counts,
                        sum(bool(is_good) for _, is_good in removed),
                    )
                )
                shapley[group, code] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


@pytest.mark.parametrize("letters", ["P", "PQRS"])
def test_audit_matches_sequential_filtering_in_every_order(spark, letters):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["en", "de", "", None]),
            *rng.choices([True, False, False, None], k=5),
        )
        for _ in range(300)
    ]
    rows += [("clean", True, False, False, False, False)] * 2
    audit_df = audit_filters(
        make_df(spark, rows, VERDICTS_SCHEMA).selectExpr("*", "1 AS mask"),
        letters,
        "lang",
        ["good"],
    )
    assert rows_of(audit_df) == reference_audit(
        rows, letters
    ) and "UnionLoop" in get_executed_plan(audit_df)


def test_many_groups_are_not_truncated_by_cte_recursion_row_limit(spark):
    verdicts_df = spark.range(500).selectExpr(
        "id", "id % 2 = 0 AS A", "id % 3 = 0 AS B", "true AS C"
    )
    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": "100"}):
        assert audit_filters(verdicts_df, "ABC", "id").count() == 500 * 6 * 3


@pytest.mark.parametrize("limits", ["usual", "tight_limits"])
def test_filters_and_label_flags_handle_edge_cases(spark, request, limits):
    if limits != "usual":
        request.getfixturevalue(limits)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "a  b"),
        (5, prose(0, 200_000)),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows + [(doc_id, "a b") for doc_id in range(10, 200)])
    )
    labels_df = make_df(
        spark,
        [(1, 1), (1, 0), (2, None), (3, 1), (None, 1), (999, 1)],
        "doc_id bigint, quality int",
    )
    verdicts_df = apply_filters(docs, {"A": expr("size(words) < 2")}, copies="E")
    assert rows_of(
        with_label_flags(verdicts_df, labels_df, {"good": expr("quality = 1")})
    ) == [
        (1, True, False, True),
        (2, True, True, False),
        *[(3, False, False, True)] * 2,
        (4, False, False, False),
        (5, False, False, False),
        *((doc_id, False, True, False) for doc_id in range(10, 200)),
        (None, False, False, False),
    ]


def test_empty_input_returns_empty_audit(spark):
    verdicts_df = apply_filters(
        documents(spark, []), {"A": expr("text = ''")}, copies="B"
    )
    assert audit_filters(verdicts_df, "AB", "doc_id").collect() == []


@pytest.mark.parametrize("letters", ["", "PP", "p", "P'", "ABCDEFGHIJ"])
def test_rejects_invalid_filter_codes(spark, letters):
    with pytest.raises(ValueError):
        audit_filters(make_df(spark, [], VERDICTS_SCHEMA), letters, "lang")


def test_job_matches_reference_sql(spark, larger_dir, tmp_path):
    boundary_texts = [
        "x " * 199,
        prose(1, 200),
        f"{prose(2, 100)} " * 2,
        "AAA" + "\xe9" * 97,
        "AAA" + "\xe9" * 96,
        "a|b",
    ]
    texts = [None, "", None, *boundary_texts, prose(1, 200)]
    extra_rows = {
        "documents": [
            (-n, text, [None, "", "xx"][n % 3], None, None)
            for n, text in enumerate(texts, 1)
        ],
        "labels": [(-1, 1, 1), (-2, None, None), (-5, 1, 0), (-99, 1, 1)],
    }
    with copy_sample_with_extra_rows(larger_dir, tmp_path, extra_rows) as conn:
        expected = conn.sql(queries.FILTER_INTERACTIONS_SQL)
        result = queries.filter_interactions(spark, str(tmp_path))
        assert result.columns == expected.columns and rows_of(result) == sorted(
            expected.fetchall()
        )
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
