"""Streaming triangle counts for a dynamic graph with both edge insertions and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile

from trigraph.functions.coloring import Runs
from trigraph.graph import Graph
from trigraph.jobs import edge_ledger
from trigraph.operators.changes import valid_changes
from trigraph.operators.estimates import build_colorings
from trigraph.operators.triangles import CORNERS, triangle_count, triangles
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize
from trigraph.sources.store import Batch, Table, TableStore
from trigraph.streaming.runner import StreamJob


class TriangleCountStream(StreamJob):
    """Maintains exact edge and triangle counts by applying the deltas from each batch's net edge changes."""

    COUNTS = Table("counts", "base_triangles bigint, edges bigint, triangles bigint")

    def __init__(self, store: TableStore, base_graph: Graph):
        super().__init__(store)
        self.base = base_graph

    def initialize(self, batch: Batch) -> None:
        base_graph = edge_ledger.load_base_with_adjacency(batch, self.base)
        base_counts = triangle_count(base_graph).selectExpr(
            "triangles", "triangles AS base_triangles"
        )
        batch.replace(
            self.COUNTS,
            union_and_sum(base_graph.edges.selectExpr("1 AS edges"), base_counts),
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        edge_deltas = edge_ledger.merge_changes(batch, valid_changes(df))
        triangle_deltas = edge_ledger.apply_edge_flips(batch, edge_deltas)
        count_deltas = [
            edge_deltas.selectExpr("step AS edges"),
            triangle_deltas.selectExpr("step AS triangles"),
        ]
        batch.replace(self.COUNTS, union_and_sum(self.result(), *count_deltas))

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS)


class ColorEstimateStream(StreamJob):
    """Maintains per-run color-sampling estimates and their median, for any number of runs.

    A pair is stored only if it is monochromatic in at least one run, and all runs share that one copy. With
    so many runs that this filter would drop almost nothing, all pairs are stored unfiltered. The state is
    valid only for the colorings it was built with, so they are persisted too, and resuming with different
    ones raises ``ValueError``.
    """

    ESTIMATES = Table("estimates", "run int, estimate bigint, median_estimate double")

    def __init__(self, store: TableStore, base_graph: Graph, runs: Runs):
        super().__init__(store)
        self.base = base_graph
        self._colorings = build_colorings(store.spark, runs)
        self._series = Table("colorings", f"run int, {runs.family.FIELDS}")
        if store.finished:
            self._require_same_colorings()

    def initialize(self, batch: Batch) -> None:
        sample = self.base.subgraph(self._colorings.needed_rows(self.base.pairs))
        sample = edge_ledger.load_base_with_adjacency(batch, sample)
        run_ids = batch.replace(self._series, self._colorings.rows).select("run")
        self._write_estimates(
            batch, run_ids, triangles(sample).withColumn("step", lit(1))
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        edge_deltas = edge_ledger.merge_changes(
            batch, self._colorings.needed_rows(valid_changes(df))
        )
        triangle_deltas = edge_ledger.apply_edge_flips(batch, edge_deltas)
        self._write_estimates(
            batch, self.result().select("run", "estimate"), triangle_deltas
        )

    def result(self) -> DataFrame:
        return self.store.read(self.ESTIMATES)

    def stored_colorings(self) -> DataFrame:
        """Return each ``run`` with the coloring parameters needed to reproduce its estimate."""
        return self.store.read(self._series)

    def _require_same_colorings(self) -> None:
        stored_df = self.stored_colorings()
        unmatched_df = (
            stored_df.unionByName(self._colorings.rows)
            .groupBy(*stored_df.columns)
            .count()
            .filter("count != 2")
        )
        if not (stored_df.isEmpty() or unmatched_df.isEmpty()):
            raise ValueError(
                f"{self.store.root} was started with other colorings; resume it with the same series"
            )

    def _write_estimates(
        self, batch: Batch, previous_estimates: DataFrame, triangle_deltas: DataFrame
    ) -> None:
        monochromatic_df = self._colorings.single_color_runs(triangle_deltas, *CORNERS)
        deltas = monochromatic_df.selectExpr(
            "run", "bigint(step) * num_colors * num_colors AS estimate"
        )
        estimates = materialize(
            union_and_sum(previous_estimates, deltas, by=["run"]),
            median=percentile("estimate", 0.5),
        )
        batch.replace(
            self.ESTIMATES,
            estimates.rows.withColumn(
                "median_estimate", lit(estimates.metrics["median"])
            ),
        )
