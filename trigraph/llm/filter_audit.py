"""Measure what each filter of a cleaning pipeline removes, for every permutation of the filters.

Documents are read once and aggregated into *cells*: the document count for each bitmask of failed
filters. A recursive query then extends every prefix of filters with each unused filter. It tracks a
bitmask of the filters applied so far and joins the group's cells, so each level of the recursion
computes one step's metrics, and permutations with a common prefix share that computation.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from trigraph.llm.text_measures import words
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

# The report has k! * k rows per group, which is over three million for nine filters.
MAX_FILTERS = 9

# LIMIT ALL disables Spark's row limit for recursive CTEs. The recursion ends once every filter is applied.
FILTER_ORDERS_SQL = """
WITH RECURSIVE prefixes(part, filter_order, applied, steps) AS (
    SELECT part, '', 0, CAST(array() AS array<struct<letter: string, {types}>>) FROM {{cells}}
    UNION ALL
    SELECT prefixes.part, filter_order || letter, applied | bit, array_append(steps, struct(letter, {figures}))
    FROM prefixes JOIN {{cells}} AS parts ON parts.part = prefixes.part
    LATERAL VIEW inline(array({letters})) filters AS letter, bit
    WHERE applied & bit = 0)
SELECT part, filter_order, steps FROM prefixes WHERE applied = {all_bits} LIMIT ALL"""


def apply_filters(
    documents: DataFrame,
    conditions: Mapping[str, Column],
    copies: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Flag the filters that each row of ``doc_id, text`` fails, with one boolean column per filter name.

    The ``conditions`` may reference ``text`` (with nulls replaced by empty strings), its ``words`` and
    the pass-through columns in ``carry``. ``copies`` names an exact deduplication filter, which fails
    texts that also occur under a smaller ``doc_id``. Texts are compared by SHA-256 digest and never
    shuffled. Rows that tie for the smallest id all pass that filter, as do rows with a null id.
    """
    texts = documents.select("doc_id", *carry, coalesce("text", lit("")).alias("text"))
    # Use a generator expression so the text is not tokenized again for every condition.
    texts = texts.select("*", explode(array(words(col("text")))).alias("words"))
    fail_flags = [condition.alias(name) for name, condition in conditions.items()]
    if copies is None:
        return texts.select("doc_id", *carry, *fail_flags)

    digests = materialize(
        texts.select(
            "doc_id", *carry, *fail_flags, unhex(sha2("text", 256)).alias("_digest")
        )
    ).rows
    groups = digests.groupBy("_digest").agg(
        expr("min(doc_id) AS _original"), expr("count(1) AS _copies")
    )
    duplicates = LookupTable(groups.filter("_copies > 1"), ["_digest"], load="_copies")
    is_duplicate = coalesce(col("doc_id") > col("_original"), lit(False))
    return duplicates.join(digests, how="left").select(
        "doc_id", *carry, *conditions, is_duplicate.alias(copies)
    )


def with_label_flags(
    df: DataFrame, labels: DataFrame, marks: Mapping[str, Column]
) -> DataFrame:
    """Add a boolean column per entry in ``marks``, true if any ``labels`` row of the ``doc_id`` meets its condition."""
    flags = labels.groupBy("doc_id").agg(
        *(bool_or(condition).alias(name) for name, condition in marks.items())
    )
    return (
        LookupTable(flags, ["doc_id"])
        .join(df.drop(*marks), how="left")
        .fillna(False, list(marks))
    )


def audit_filters(
    filter_results: DataFrame, letters: str, part: str, marks: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics for every step of every filter permutation, grouped by the column ``part``.

    ``filter_results`` has one row per document and, for each of the ``letters``, a boolean column that
    is true if the document fails that filter. The result has a row for each ``part``, ``filter_order``
    and 1-based ``step``, including zero counts, with the number of documents that

    * remain after the step (``kept``) or are dropped by it (``removed``);
    * fail its filter but were removed earlier (``redundant``), or fail only its filter (``unique_fails``);
    * are removed by it and have a true value in a flag column listed in ``marks`` (``<mark>_lost``).

    ``shapley`` is the total that the step's filter removes across all permutations, which equals its
    Shapley value times the number of permutations.

    A null filter result passes, a null flag is false and a null ``part`` becomes the empty string.
    Duplicate rows are counted separately, extra columns are ignored, and empty input gives no rows.
    """
    if (
        not 0
        < len(letters)
        == len(set(letters) & set(string.ascii_uppercase))
        <= MAX_FILTERS
    ):
        raise ValueError(
            f"expected 1 to {MAX_FILTERS} different capital letters, got {letters!r}"
        )
    if not all(mark.isidentifier() for mark in marks):
        raise ValueError(f"expected plain column names as marks, got {marks}")
    bits = {letter: 1 << index for index, letter in enumerate(letters)}
    mask = reduce(
        add, (when(col(letter), bit).otherwise(0) for letter, bit in bits.items())
    )
    documents = filter_results.select(
        # Cast to binary so a key with invalid UTF-8 passes through the recursion unchanged and still joins to its cells.
        coalesce(col(part).cast("string"), lit("")).cast("binary").alias("part"),
        mask.alias("mask"),
        lit(1).alias("documents"),
        *(col(mark).cast("int").alias(f"marked_{mark}") for mark in marks),
    )
    cells = union_and_sum(documents, by=["part", "mask"])
    # The collected list is bounded: a group has at most one cell per mask, regardless of its document count.
    cells = materialize(
        cells.groupBy("part").agg(
            collect_list(struct(*cells.columns[1:])).alias("cells")
        )
    ).rows

    steps = _enumerate_filter_orders(cells, bits, marks).selectExpr(
        "part", "filter_order", "posexplode(steps) AS (before, figures)"
    )
    steps = steps.selectExpr(
        "string(part) AS part", "filter_order", "before + 1 AS step", "figures.*"
    )
    return steps.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))
    ).drop("letter")


def _enumerate_filter_orders(
    cells: DataFrame, bits: Mapping[str, int], marks: Sequence[str]
) -> DataFrame:
    """Return one row per ``part`` and complete ``filter_order``, with per-step metrics in ``steps``."""
    removed_condition = "cell.mask & (applied | bit) = bit"
    metrics = {
        "kept": ("documents", "cell.mask & (applied | bit) = 0"),
        "removed": ("documents", removed_condition),
        "redundant": ("documents", "cell.mask & bit != 0 AND cell.mask & applied != 0"),
        "unique_fails": ("documents", "cell.mask = bit"),
    } | {f"{mark}_lost": (f"marked_{mark}", removed_condition) for mark in marks}
    query = FILTER_ORDERS_SQL.format(
        types=", ".join(f"{name}: bigint" for name in metrics),
        figures=", ".join(
            f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.{count_field}, 0)) AS {name}"
            for name, (count_field, condition) in metrics.items()
        ),
        letters=", ".join(f"('{letter}', {bit})" for letter, bit in bits.items()),
        all_bits=sum(bits.values()),
    )
    return cells.sparkSession.sql(query, cells=cells)
