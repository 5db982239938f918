"""Column expressions shared by the graph metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)


def sorted_triple(
    values: Sequence[Column | str], aliases: Sequence[str]
) -> list[Column]:
    """Sort three values in ascending order and name them with ``aliases``, without building an array per row."""
    x, y, z = values
    median = greatest(least(x, y), least(greatest(x, y), z))
    return [
        value.alias(name)
        for value, name in zip((least(x, y, z), median, greatest(x, y, z)), aliases)
    ]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if ``denominator`` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_wedges(degree_col: str) -> Column:
    """Return the number of wedges (two-edge paths) centered on a vertex of the given degree."""
    return expr(f"{degree_col} * ({degree_col} - 1) DIV 2")


def clustering_coefficient(triangles_col: str, degree_col: str) -> Column:
    """Return the fraction of a vertex's neighbor pairs that are adjacent, or 0 if it has only one neighbor."""
    return ratio(triangles_col, expr(f"double({degree_col}) * ({degree_col} - 1) / 2"))


def degree_bucket(degree_col: str) -> Column:
    """Round a positive degree down to the nearest power of two."""
    return expr(f"shiftleft(1L, length(bin({degree_col})) - 1)")


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic, uniformly distributed number in ``(0, 1]``."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 11) + 1) / float(2**53)
