"""URL verdicts match a brute-force rule scan, and the Bloom filter cascade is exact over its key universe.

All URLs are synthetic.
"""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest

from tests.helpers import get_executed_plan, make_df, rows_of
from tests.llm.helpers import with_conflicting_columns
from trigraph.llm import queries
from trigraph.llm.bloom_cascade import build_cascade
from trigraph.llm.urls import apply_url_rules


def make_rules_df(spark, rules):
    return make_df(spark, rules, "host string, path string, verdict string")


def make_urls_df(spark, urls):
    return make_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_cascade_eliminates_single_filter_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr("string(id % 30000) AS key")
    cascade = build_cascade(
        universe_df.filter("key % 7 = 0"),
        universe_df,
        universe_size=30_000,
        max_bytes=1 << 20,
    )
    keys = pa.array(map(str, range(30_000)))
    assert cascade.contains(keys).tolist() == [key % 7 == 0 for key in range(30_000)]
    assert (
        len(cascade.levels) > 2
        and len(cascade.levels[0].passing(keys)) > 30_000 / 7 + 1000
    )
    with pytest.raises(ValueError, match="max_bytes"):
        build_cascade(universe_df, universe_df, universe_size=30_000, max_bytes=1000)


def test_handles_edge_case_urls(spark):
    expected = {
        "http://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://\xc9.net/?u=http://a.org/fr/": ("\xc9.net", "/", "net/", "block"),
        "http://"
        + "a." * 50_000
        + "org/fr/": ("a." * 50_000 + "org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules_df = make_rules_df(
        spark, [tuple(rule.values()) for rule in queries.URL_RULES]
    )
    result_df = apply_url_rules(make_urls_df(spark, expected), rules_df)
    assert {row.url: tuple(row[2:]) for row in result_df.collect()} == expected
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def test_many_overlapping_rules_with_ties_and_conflicts(spark):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))

    def random_path(max_length):
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (
            random_host(3),
            rng.choice(["", random_path(4), random_path(4)]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(150)
    ]
    url_parts = [(random_host(4), random_path(6)) for _ in range(1500)] + [
        ("c", "/")
    ] * 2

    def reference_verdict(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    invalid_rules = [
        (None, "/", "allow"),
        ("c", "/", None),
        ("c", "/", "maybe"),
        ("", "", "allow"),
        ("a", "b/", "allow"),
    ]
    pages_df = make_urls_df(
        spark, [f"https://{host}{path}" for host, path in url_parts]
    )
    result_df = apply_url_rules(
        pages_df, make_rules_df(spark, rules + invalid_rules), default="block"
    )
    expected = [
        (page_id, *reference_verdict(*parts)) for page_id, parts in enumerate(url_parts)
    ]
    assert rows_of(result_df.select("page_id", "rule", "verdict")) == expected


def test_handles_empty_inputs_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        make_urls_df(spark, ["http://a.net/"])
    ).selectExpr("*", "7 AS host", "7 AS rule")
    assert (
        apply_url_rules(
            pages_df.limit(0), make_rules_df(spark, [("net", None, "block")])
        ).count()
        == 0
    )
    row = apply_url_rules(pages_df, make_rules_df(spark, [])).first()
    assert (row.key, row.host, row.rule, row.verdict) == (
        "mine",
        "a.net",
        None,
        "allow",
    )


def test_job_matches_reference_sql(spark, larger_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{larger_dir}/pages.parquet").create_view("pages")
        expected = sorted(conn.sql(queries.URL_VERDICTS_SQL).fetchall())
    assert rows_of(queries.url_verdicts(spark, larger_dir)) == expected
