"""Table-backed colorings that support any number of runs.

A small number of colorings is best inlined in the query plan with :class:`LiteralColorings`. Stored
colorings are instead hashed into blocks and joined, using a broadcast join if they fit and a salted
shuffle join otherwise. They are never collected to the driver, and the plan does not grow with their number.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import fields
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    product,
    spark_partition_id,
)

from trigraph.functions.coloring import DEFAULT_MODULUS, Coloring, LinearColoring, Runs
from trigraph.functions.literals import explode_parameters
from trigraph.plans.aggregates import with_offsets
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

# Filtering edges against many runs costs more than it saves if it drops less than this fraction of them.
MIN_DROPPED_SHARE = 0.05
# Up to this many runs are unrolled into generated code with constant divisors. More would exceed the
# JVM's method size limit for compilation, so they are evaluated in a loop instead.
_MAX_UNROLLED_RUNS = 16
_BLOCK_COLORINGS = 512


class Colorings(ABC):
    """Colorings of one ``family`` for use in query plans. ``rows`` holds each ``run`` with its parameters."""

    family: type[Coloring]
    rows: DataFrame

    @abstractmethod
    def every_run(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every ``run`` and its coloring parameters."""

    @abstractmethod
    def needed_rows(self, pairs: DataFrame) -> DataFrame:
        """Prefilter ``pairs``, keeping at least one copy of each row whose ``u`` and ``v`` share a color in any run."""

    def colored(self, df: DataFrame, vertex_col: str) -> DataFrame:
        """Return the rows of :meth:`every_run` with the ``color`` of ``vertex_col`` in each run."""
        return self.every_run(df).withColumn(
            "color", self.family.color_in_row(vertex_col)
        )

    def single_color_runs(self, df: DataFrame, *vertex_cols: str) -> DataFrame:
        """Replicate each row per ``run`` in which its ``vertex_cols`` share a color, adding ``num_colors``."""
        matches = self.every_run(df).filter(self.family.same_color_in_row(*vertex_cols))
        return matches.select(*df.columns, "run", "num_colors")


class LiteralColorings(Colorings):
    """A small number of colorings inlined as literals in the query plan, which avoids a join."""

    def __init__(self, spark: SparkSession, runs: Runs):
        self.family = runs.family
        self._spark = spark
        self._runs = runs

    @property
    def rows(self) -> DataFrame:
        return explode_parameters(self._spark, self._runs.parameters)

    def every_run(self, df: DataFrame) -> DataFrame:
        return df.select("*", inline(self._runs.parameters))

    def needed_rows(self, pairs: DataFrame) -> DataFrame:
        """Keep only the rows that are monochrome in at least one run."""
        runs = self._runs
        if len(runs) <= _MAX_UNROLLED_RUNS:
            return pairs.filter(
                reduce(
                    or_,
                    (coloring.same_color("u", "v") for coloring in runs.colorings),
                    lit(False),
                )
            )
        return (
            pairs.withColumn("runs", runs.parameters)
            .filter(runs.same_color_in_any("runs", "u", "v"))
            .drop("runs")
        )


class ColoringTable(Colorings):
    """A table with one row per ``run`` and the fields of a ``family``, by default ``num_colors, a, b, p``.

    Attributes:
        kept_share: The expected fraction of monochrome edges, summed over all runs.
        kept_share_squared: The sum of the squares of those fractions.
        dropped_share: The expected fraction of edges that are not monochrome in any run.
    """

    def __init__(self, colorings: DataFrame, family: type[Coloring] = LinearColoring):
        self.family = family
        kept_fraction = 1 / col("num_colors")
        totals = colorings.agg(
            count("*"),
            F.sum(kept_fraction),
            F.sum(kept_fraction * kept_fraction),
            product(1 - kept_fraction),
        ).first()
        self.size, self.kept_share, self.kept_share_squared, self.dropped_share = (
            totals if totals[0] else (0, 0, 0, 1)
        )
        self._blocks = max(1, math.ceil(self.size / _BLOCK_COLORINGS))
        block_id = expr(f"int(pmod(xxhash64(run), {self._blocks})) AS _block")
        self._table = LookupTable(
            colorings.select(
                "run", *(field.name for field in fields(family)), block_id
            ),
            ["_block"],
        )
        self.rows = self._table.rows.drop("_block")

    @classmethod
    def of(cls, spark: SparkSession, runs: Runs) -> ColoringTable:
        """Materialize ``runs`` as a table keyed by run number."""
        return cls(materialize(runs.rows(spark)).rows, runs.family)

    def every_run(self, df: DataFrame) -> DataFrame:
        # The shuffle join samples its input before reading it, so materialize to avoid recomputation.
        df = df if self._table.fits_broadcast else materialize(df).rows
        replicated = df.withColumn(
            "_block", expr(f"explode(sequence(0, {self._blocks - 1}))")
        )
        return self._table.join(replicated).drop("_block")

    def needed_rows(self, pairs: DataFrame) -> DataFrame:
        """Keep the distinct rows that are monochrome in at least one run, or all rows if few would be dropped."""
        if self.dropped_share < MIN_DROPPED_SHARE:
            return pairs
        return self.single_color_runs(pairs, "u", "v").select(*pairs.columns).distinct()


def valid_colorings(colorings: DataFrame) -> DataFrame:
    """Return the stored colorings with ``1 <= num_colors <= p``, renaming ``coloring_id`` to ``run``."""
    return colorings.filter("num_colors BETWEEN 1 AND p").selectExpr(
        "coloring_id AS run", "num_colors", "a", "b", "p"
    )


def numbered_coefficients(colorings: DataFrame, p: int = DEFAULT_MODULUS) -> DataFrame:
    """Return the stored ``a, b, p`` with modulus ``p``, numbering ``run`` from 1 by ascending ``coloring_id``."""
    partitioned = colorings.filter(col("p") == p).repartitionByRange("coloring_id")
    partitioned = materialize(
        partitioned.withColumns({"part": spark_partition_id(), "one": lit(1)})
    ).rows
    return with_offsets(partitioned, "part", ["coloring_id"], "one").selectExpr(
        "int(offset + 1) AS run", "a", "b", "p"
    )
