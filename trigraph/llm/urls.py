"""URL blocklists and allowlists, applied during a scan without a join."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    size,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from trigraph.functions.literals import struct_array
from trigraph.llm.bloom_cascade import build_cascade

VERDICTS = ("allow", "block")
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = 256 << 20,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path; an empty or null path matches every path.
    The longest rule wins, with ties going to the longer host. A rule listed with both verdicts blocks.
    Rules with no host, an unknown verdict or a path that doesn't start with ``/`` are ignored.

    Rules are looked up in a Bloom filter cascade of at most ``max_bytes`` whose universe contains every
    candidate key of every URL, so the verdicts are exact and the pages are never shuffled.

    If no rule matches, as with null or malformed URLs, ``rule`` is null and the verdict is ``default``.
    All rows and columns are preserved, except that the four output columns are overwritten if present.
    Duplicate rows get the same verdict, URLs may be of any length, and empty input yields empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    rules = _valid_rules(rules)
    shapes = rules.selectExpr(
        "size(split(host, '[.]')) AS labels", "length(path) AS chars"
    ).groupBy("labels", "chars")
    shapes = [shape.asDict() for shape in shapes.count().collect()]
    parsed_df = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    lookup_keys = transform(
        struct_array(shapes, "labels int, chars int"), _rule_lookup_key
    )
    universe_df = parsed_df.select(explode(lookup_keys).alias("key"))
    rule_cascade = build_cascade(
        rules, universe_df, pages.count() * len(shapes), max_bytes
    )
    # The second cascade is only queried with keys that matched a rule, so the rule keys are its universe.
    rule_count = sum(shape["count"] for shape in shapes)
    block_cascade = build_cascade(
        rules.filter("verdict = 'block'"), rules, rule_count, max_bytes
    )

    matches = transform(
        rule_cascade.select(lookup_keys),
        lambda key: struct(*_rule_precedence(key), key.alias("key")),
    )
    matched_df = parsed_df.withColumn("rule", array_max(matches)["key"])
    is_blocked = size(block_cascade.select(array_compact(array("rule")))) > 0
    return matched_df.withColumn(
        "verdict",
        when(isnull("rule"), default).when(is_blocked, "block").otherwise("allow"),
    )


def _valid_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        (col("host") != "")
        & col("path").rlike(r"^(/|\z)")
        & col("verdict").isin(*VERDICTS)
    )
    return rules.filter(is_valid).withColumn("key", concat("host", "path"))


def _rule_lookup_key(shape: Column) -> Column:
    """Build the lookup key for a rule shape from the host's last ``labels`` and the path's first ``chars``."""
    domain = call_function("substring_index", col("host"), lit("."), -shape["labels"])
    return concat(domain, left("path", shape["chars"]))


def _rule_precedence(key: Column) -> list[Column]:
    return [
        length(key).alias("chars"),
        length(substring_index(key, "/", 1)).alias("host_chars"),
    ]


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
