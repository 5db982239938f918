"""Aggregation helpers that avoid outer joins, cross joins and whole-table windows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_by(rows: DataFrame, by: Sequence[Column | str], name: str) -> DataFrame:
    """Count the rows in each ``by`` group, as the column ``name``."""
    return rows.groupBy(*by).agg(expr(f"count(1) AS {name}"))


def union_and_sum(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union ``dfs`` and sum every non-key column per ``by`` group; null sums become 0.

    This is equivalent to a full outer join of several counts in one shuffle. Partial aggregation runs
    before that shuffle, so a hot key costs one row per task. A DataFrame with only the ``by`` columns
    contributes rows of zeros. Without ``by`` there is exactly one row, even for empty input.
    """
    unioned = union_by_name(*dfs)
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in unioned.columns
        if name not in by
    ]
    return unioned.groupBy(*by).agg(*sums)


def with_offsets(
    rows: DataFrame,
    bucket_col: str,
    order_cols: Sequence[str],
    size_col: str,
    below: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``offset``: the exclusive prefix sum of ``size_col``, ordered by ``bucket_col``, then ``order_cols``.

    Only the bucket totals are processed in a single task, so ``bucket_col`` needs modest cardinality
    and little skew. ``below`` keeps only the rows with a smaller offset; buckets that start beyond
    it are pruned before sorting. Offsets restart for each ``within`` group.
    ``rows`` is read twice.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return coalesce(
            F.sum(size_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    in_range = lit(True) if below is None else col("offset") < below
    bucket_totals = rows.groupBy(*within, bucket_col).agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offset = sum_preceding(Window.partitionBy(*within).orderBy(bucket_col))
    offsets = bucket_totals.select(
        *within, bucket_col, bucket_offset.alias("offset")
    ).filter(in_range)
    row_offset = sum_preceding(
        Window.partitionBy(*within, bucket_col).orderBy(*order_cols)
    )
    return (
        rows.join(offsets, [*within, bucket_col])
        .withColumn("offset", col("offset") + row_offset)
        .filter(in_range)
    )
