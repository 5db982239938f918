"""Resumable job that estimates a graph's triangle count under a long series of stored colorings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trigraph.graph import Graph
from trigraph.operators.coloring_table import ColoringTable, valid_colorings
from trigraph.operators.estimates import table_estimates
from trigraph.plans.scratch import scratch_scope
from trigraph.sources.store import Batch, Table, TableStore

RUNS = Table("runs", "coloring_id bigint, num_colors int, triangles bigint")


def run_series(
    store: TableStore, graph: Graph, colorings: DataFrame, per_batch: int = 64
) -> DataFrame:
    """Write an estimate for each valid, unprocessed coloring and return all estimates.

    Colorings are processed ``per_batch`` at a time, so an interruption loses at most one batch.
    """
    graph.require_single()
    while True:
        with scratch_scope():
            unprocessed = valid_colorings(
                colorings.join(store.read(RUNS), "coloring_id", "left_anti")
            )
            pending = ColoringTable(unprocessed.orderBy("run").limit(per_batch))
            if pending.size:
                store.run_once(
                    f"runs_{store.finished}", _estimate_batch, graph, pending
                )
        if pending.size < per_batch:
            return store.read(RUNS)


def _estimate_batch(batch: Batch, graph: Graph, colorings: ColoringTable) -> None:
    estimates = table_estimates(graph, colorings)
    batch.write(
        RUNS,
        estimates.selectExpr(
            "run AS coloring_id", "num_colors", "estimate AS triangles"
        ),
    )
