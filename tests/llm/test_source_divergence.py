"""Tests frequent-term prefix refinement and the source audit against Python references. Texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from tests.helpers import make_df, rows_of
from tests.llm.helpers import (
    prose,
    with_conflicting_columns,
    copy_sample_with_extra_rows,
)
from trigraph.llm import iceberg_terms, queries, source_divergence
from trigraph.llm.iceberg_terms import find_frequent_terms, compute_partial_term_counts
from trigraph.llm.source_divergence import audit_sources

LONG_TERM = "\xe9x" * 50
# Covers terms ending at, before and after prefix-length boundaries, and multi-byte characters split by a boundary.
EDGE_CASE_TEXT = f"abc ABCD abcde abcdefg_abcdefgh@abcdefghi abc\xe9 abc\xe8 \xc9 \N{GRINNING FACE}\x00￿ {LONG_TERM}"
ROWS = [
    *((prose(n, 60), ["en", "de"][n % 2], f"site{n % 7}") for n in range(40)),
    *[
        (EDGE_CASE_TEXT, "en", None),
        (EDGE_CASE_TEXT, "en", ""),
        (f"{LONG_TERM}y abcdefghij", "en", "site1"),
    ]
    * 2,
    (EDGE_CASE_TEXT, "de", "site1"),
    (prose(0, 100_000), "en", "long"),
    (None, "en", "silent"),
    ("", None, "a"),
    ("123 once", "", "b"),
    ("alone alone", "fr", "a"),
]


def make_corpus_df(spark, rows):
    return make_df(spark, rows, "text string, lang string, source string")


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_frequent_terms(rows, min_documents):
    doc_frequencies = Counter(
        (lang or "", term)
        for text, lang, _ in rows
        for term in set(extract_terms(text))
    )
    return {
        key: doc_count
        for key, doc_count in doc_frequencies.items()
        if doc_count >= min_documents
    }


def reference_audit(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    report = []
    for text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))

    def smoothed_distribution(term_counts, vocabulary):
        total = sum(term_counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 2) // total for term in vocabulary
        }

    def divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in counts.items():
        vocabulary = [
            term
            for language, term in reference_frequent_terms(rows, min_documents)
            if language == lang
        ]
        q, by_source = smoothed_distribution(
            sum(source_counts.values(), Counter()), vocabulary
        ), {s: smoothed_distribution(c, vocabulary) for s, c in source_counts.items()}
        for source, p in by_source.items():
            sections = {
                "pair": {
                    name: sum(divergence(p[t], other[t]) for t in vocabulary)
                    for name, other in by_source.items()
                    if name != source
                },
                "term": {
                    t: divergence(p[t], q[t])
                    for t in vocabulary
                    if source_counts[source][t] and p[t] > q[t]
                },
            }
            for section, values in sections.items():
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )
                ranked = ranked[:top_terms] if section == "term" else ranked
                report += [
                    (lang, source, section, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


@pytest.mark.parametrize("least", [1, 3, 5])
def test_keeps_terms_meeting_min_document_frequency(spark, least):
    result_df = find_frequent_terms(
        compute_partial_term_counts(make_corpus_df(spark, ROWS).repartition(3)), least
    )
    assert rows_of(result_df) == sorted(
        (*key, doc_count)
        for key, doc_count in reference_frequent_terms(ROWS, least).items()
    )


def test_counts_distinct_documents_per_prefix_and_prunes_rare_prefixes(
    spark, monkeypatch
):
    prefix_counts_by_level = []

    class RecordingLookupTable(iceberg_terms.LookupTable):
        def __init__(self, *args, **kwargs):
            super().__init__(*args, **kwargs)
            prefix_counts_by_level.append(
                {bytes(row.prefix): row.documents for row in self.rows.collect()}
            )

    monkeypatch.setattr(iceberg_terms, "LookupTable", RecordingLookupTable)
    texts = [
        "stemone stemtwo rareone raretwo rarethree " + "rare" * 500,
        "stemone stemthreefold",
        "stemthreeply",
    ]
    result_df = find_frequent_terms(
        compute_partial_term_counts(
            make_corpus_df(spark, [(text, "en", "a") for text in texts])
        ),
        2,
    )
    assert prefix_counts_by_level == [{b"stem": 3}, {b"stemone": 2, b"stemthre": 2}, {}]
    assert rows_of(result_df) == [("en", "stemone", 2)]


def test_audit_matches_reference_on_edge_case_rows(spark):
    result_df = audit_sources(
        with_conflicting_columns(make_corpus_df(spark, ROWS)),
        min_documents=3,
        top_terms=4,
    )
    assert rows_of(result_df) == reference_audit(ROWS, 3, 4)


def test_audit_is_unchanged_with_small_tiles_and_shuffle_joins(
    spark, monkeypatch, tight_limits
):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 20)
    assert rows_of(
        audit_sources(make_corpus_df(spark, ROWS).repartition(5), 3, 4)
    ) == reference_audit(ROWS, 3, 4)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)], [("1", "en", "a"), (None, "en", "b")]]
)
def test_handles_tables_without_terms(spark, rows):
    assert rows_of(audit_sources(make_corpus_df(spark, rows))) == reference_audit(
        rows, 10, 10
    )


def test_job_matches_reference_sql(spark, larger_dir, tmp_path):
    edge_case_rows = [(-i, *row, None) for i, row in enumerate(ROWS, 1)]
    with copy_sample_with_extra_rows(
        larger_dir, tmp_path, {"documents": edge_case_rows}
    ) as database:
        expected = database.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall()
    result_df = queries.source_divergence(spark, str(tmp_path))
    assert result_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")] and rows_of(
        result_df
    ) == sorted(expected)
