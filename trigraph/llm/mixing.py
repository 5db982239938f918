"""Mix data sources using weights that vary over the course of training.

A source's *schedule* is its weight at evenly spaced points from the start of training to the end,
linearly interpolated. The area under the schedule sets the source's share of the word budget, and the
area up to a given point is its cumulative demand. Each source's documents are shuffled, and inverting
the cumulative demand at a document's offset in that order gives its position in training.

Everything is computed with column expressions on IDs and sizes. Sources stay in a DataFrame, so there
can be any number of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    forall,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from trigraph.llm._documents import unique_column_name
from trigraph.llm._texts import word_count
from trigraph.plans.aggregates import with_offsets
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable, with_join_hint

# Each source's prefix sum is split into 2**_QUEUE_BITS buckets, so a large source never lands in a single task.
_QUEUE_BITS = 12


@dataclass(frozen=True, eq=False)
class Curriculum:
    """Configuration for a data mix.

    Attributes:
        schedules: A DataFrame of ``source`` and a ``weights`` array. A single weight is a constant schedule.
            Null is a valid source. A source is excluded if it has no schedule, or only one with null,
            negative or non-finite weights. If it has several, the one with the largest area is used.
        budget: Word count of the mix, as a multiple of the total word count of all documents.
        max_epochs: Maximum number of passes over a source. Any shortfall caused by this cap is
            redistributed among the other sources by weight.
    """

    schedules: DataFrame
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError("expected budget >= 0 and max_epochs >= 1")


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute the training positions of each document. Returns one row per ``doc_id, text, source`` row.

    The columns are ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` in
    words, and ``positions``: the training progress, from 0 to 1, at each use of the document. A document is
    used in full whenever its midpoint falls within the target, so a source misses its target by at most
    half a document. Null and empty texts have size 0 and are never used. Duplicate rows each get their
    own offset in the shuffled order. The result depends on the seed but not on row order. Texts can be any
    length, as only their word count is used. Extra columns are ignored, and empty input yields no rows.
    """
    # Wrap the source in a struct to make the join key null-safe.
    sizes = documents.select(
        "doc_id", struct("source").alias("origin"), word_count("text").alias("size")
    )
    sizes = materialize(
        sizes.withColumn("draw", xxhash64("doc_id", lit(curriculum.seed)))
    ).rows
    bucketed = sizes.withColumn("stretch", shiftright("draw", 64 - _QUEUE_BITS))
    offsets = with_offsets(
        bucketed, "stretch", ["draw", "doc_id", "size"], "size", within=["origin"]
    )

    midpoints = transform(
        sequence(lit(0), lit(curriculum.max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("offset") + col("size") / 2,
    )
    selected = F.filter(
        midpoints, lambda midpoint: (col("size") > 0) & (midpoint < col("target"))
    )
    positions = transform(
        selected,
        lambda midpoint: _invert_schedule_integral(
            midpoint / col("target") * col("area")
        ),
    )
    planned = _compute_source_targets(sizes, curriculum).join(offsets)
    return planned.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def mix_documents(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the training sequence: one row per use of a document, with all its columns, range-sorted by position.

    Rows that share a ``doc_id`` stay together, and each appears as often as the most used of them. See
    :func:`plan_mix` for other edge cases.
    """
    return apply_mix_plan(documents, plan_mix(documents, curriculum))


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Like :func:`mix_documents`, but using an existing :func:`plan_mix` result for these documents."""
    key_col = unique_column_name(documents, "planned_id")
    position_col = unique_column_name(documents, "position")
    plan = plan.filter(size("positions") > 0).groupBy(col("doc_id").alias(key_col))
    positions = materialize(
        plan.agg(
            F.max(struct(size("positions"), "positions"))["positions"].alias(
                position_col
            )
        )
    )
    joined = documents.join(
        with_join_hint(positions.rows, positions.count),
        col("doc_id").eqNullSafe(col(key_col)),
    )
    return (
        joined.withColumn(position_col, explode(position_col))
        .orderBy(position_col, key_col)
        .drop(position_col, key_col)
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted in code point order with nulls last."""
    sources = documents.select(isnull("source").alias("last"), "source").distinct()
    partitioned = sources.repartitionByRange("last", "source").withColumns(
        {"part": spark_partition_id(), "one": lit(1)}
    )
    ranked = with_offsets(
        materialize(partitioned).rows, "part", ["last", "source"], "one"
    )
    return ranked.select(
        "source",
        get(lit(schedules), (col("offset") % len(schedules)).cast("int")).alias(
            "weights"
        ),
    )


def _compute_source_targets(sizes: DataFrame, curriculum: Curriculum) -> LookupTable:
    """Return each source's size, integrated schedule and ``target`` word count."""
    source_sizes = sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    scheduled = source_sizes.join(
        _integrate_schedules(curriculum.schedules), "origin", "left"
    ).fillna({"area": 0.0})
    sources = LookupTable(
        scheduled,
        ["origin"],
        load="documents",
        words=expr("coalesce(sum(source_size), 0)"),
    )

    # Water-filling: raise the words per unit area until uncapped sources absorb the capped sources' shortfall.
    budget = curriculum.budget * sources.stored.metrics["words"]
    cap = curriculum.max_epochs * col("source_size")
    rate = 0.0
    while True:
        is_capped = cap <= rate * col("area")
        capped_words, uncapped_area = sources.rows.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("area")))
        ).first()
        next_rate = (
            (budget - (capped_words or 0)) / uncapped_area if uncapped_area else rate
        )
        if next_rate <= rate * (1 + 1e-12):
            break
        rate = next_rate
    return sources.view(
        lambda df: df.withColumn(
            "target", least(cap.cast("double"), rate * col("area"))
        )
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return one valid schedule per source, with its cumulative ``areas`` at each point and its total ``area``."""
    weights = col("weights").cast("array<double>")
    is_valid = (size(weights) > 0) & forall(
        weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    weights = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    valid_schedules = schedules.filter(is_valid).select(
        struct("source").alias("origin"), weights.alias("weights")
    )
    areas = expr(
        "aggregate(sequence(1, size(weights) - 1), array(0d), (areas, at) ->"
        " array_append(areas, areas[at - 1] + (weights[at - 1] + weights[at]) / 2 / (size(weights) - 1)))"
    )
    schedule = struct(
        element_at(areas, -1).alias("area"), areas.alias("areas"), "weights"
    )
    return (
        valid_schedules.groupBy("origin")
        .agg(F.max(schedule).alias("schedule"))
        .select("origin", "schedule.*")
    )


def _invert_schedule_integral(target_area: Column) -> Column:
    """Return the position at which the area under the row's schedule reaches ``target_area``, which must be positive."""
    weights, areas = col("weights"), col("areas")
    num_segments = size(weights) - 1
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remainder = (target_area - areas[segment]) * num_segments
    # Solve intercept * t + slope * t^2 / 2 = remainder, in a form that also holds when the slope is 0.
    fraction = (
        2
        * remainder
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * remainder, lit(0.0)))
        )
    )
    return least((segment + fraction) / num_segments, lit(1.0))
