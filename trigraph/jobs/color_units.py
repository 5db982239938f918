"""Exact triangle counts from *units*: color-triple subgraphs that can each be counted independently.

With ``C`` colors, a unit contains about ``6 / C**2`` of the edges, and every edge is replicated ``C`` times.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import combinations_with_replacement, count, islice
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trigraph.functions.coloring import Coloring, Runs
from trigraph.functions.literals import single_row_df
from trigraph.graph import Graph
from trigraph.operators.color_groups import (
    TRIPLE_COLUMNS,
    color_group_sizes,
    count_in_triple_subgraphs,
    replicate_edges,
)
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.skew import LookupTable
from trigraph.sources.edge_files import read_edge_list
from trigraph.sources.store import Batch, Table, TableStore

SUBGRAPHS = Table(
    "subgraphs",
    "c1 int, c2 int, c3 int, u bigint, v bigint",
    partition_by=TRIPLE_COLUMNS,
)
UNIT_COUNTS = Table(
    "unit_counts", "c1 int, c2 int, c3 int, edges bigint, triangles bigint"
)


def count_in_waves(
    store: TableStore, graph: Graph, coloring: Coloring, units_per_wave: int = 10
) -> DataFrame:
    """Write the units partitioned by color triple, then count their ``edges`` and ``triangles`` in waves.

    Each wave is a batch of up to ``units_per_wave`` units and reads only its own partitions. When
    rerun with the same arguments, the job resumes from the first incomplete wave.
    """
    graph.require_single()
    store.run_once(
        "subgraphs",
        lambda batch: batch.replace(SUBGRAPHS, replicate_edges(graph, coloring)),
    )
    triples = combinations_with_replacement(range(coloring.num_colors), 3)
    for wave_index in count():
        if not (wave := list(islice(triples, units_per_wave))):
            return store.read(UNIT_COUNTS)
        store.run_once(f"wave_{wave_index}", _count_wave, coloring, wave)


def count_within_budget(
    graphs: Graph,
    datasets: DataFrame,
    coloring: Coloring,
    budget: Column,
    color_counts: range = range(1, 33),
) -> DataFrame:
    """Count each dataset's triangles using the fewest colors that keep every unit within ``budget`` edges.

    ``budget`` may reference the dataset's ``edges`` count. If no value in ``color_counts`` meets the budget,
    the last one is used. Returns ``edges``, ``budget``, the selected ``num_colors``, the number of
    non-empty ``units``, the size of the ``largest_unit``, and ``triangles``.
    """
    by, graphs = list(graphs.by), graphs.stored()
    budgets = union_and_sum(
        datasets.select(*by), graphs.edges.selectExpr(*by, "1 AS edges"), by=by
    )
    budgets = budgets.withColumn("budget", budget.cast("bigint"))
    group_sizes = color_group_sizes(
        graphs, Runs([replace(coloring, num_colors=colors) for colors in color_counts])
    )
    min_colors = expr(
        f"min(if(largest_triple_group <= budget, num_colors, {color_counts[-1]})) AS num_colors"
    )
    candidates = budgets.join(group_sizes, by, "left").fillna(
        {"largest_triple_group": 0, "num_colors": color_counts[0]}
    )
    plans = LookupTable(
        candidates.groupBy(*budgets.columns).agg(min_colors), by, load="edges"
    )

    planned = Graph(plans.join(graphs.edges), (*by, "num_colors"))
    unit_counts = count_in_triple_subgraphs(
        replicate_edges(planned, coloring), coloring, planned.by, graphs.sketch
    )
    totals = unit_counts.groupBy(*by).agg(
        F.count("*"), F.max("edges"), F.sum("triangles")
    )
    return plans.rows.join(
        totals.toDF(*by, "units", "largest_unit", "triangles"), by, "left"
    ).fillna(0)


def count_files_in_units(
    spark: SparkSession, path: str, coloring: Coloring, budget: int | None = None
) -> DataFrame:
    """Run :func:`count_within_budget` on edge files. A malformed line fails the job.

    If ``budget`` is omitted, ``coloring.num_colors`` is used as the number of colors.
    """
    dataset_col = lit(path).alias("dataset")
    color_counts = range(coloring.num_colors, coloring.num_colors + 1)
    graph = Graph.from_edges(
        read_edge_list(spark, path).select(dataset_col, "*"), by=["dataset"]
    )
    budget_args = (col("edges"), color_counts) if budget is None else (lit(budget),)
    return count_within_budget(
        graph, single_row_df(spark).select(dataset_col), coloring, *budget_args
    )


def _count_wave(
    batch: Batch, coloring: Coloring, wave: list[tuple[int, int, int]]
) -> None:
    partition_filter = reduce(
        or_, (expr(f"c1 = {c1} AND c2 = {c2} AND c3 = {c3}") for c1, c2, c3 in wave)
    )
    batch.write(
        UNIT_COUNTS,
        count_in_triple_subgraphs(
            batch.store.read(SUBGRAPHS).filter(partition_filter), coloring
        ),
    )
