"""Estimate the triangle count of an unbounded edge stream from a fixed-size edge sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from trigraph.functions.literals import explode_parameters, struct_array
from trigraph.functions.measures import uniform_hash
from trigraph.graph import Graph
from trigraph.operators.changes import valid_additions
from trigraph.operators.triangles import triangles
from trigraph.plans.aggregates import union_and_sum, with_offsets
from trigraph.plans.scratch import materialize
from trigraph.sources.store import Batch, Table, TableStore
from trigraph.streaming.runner import StreamJob

# Priorities are ranked in log-scale buckets, this many per power of two, so that any bucket
# overlapping the sample holds at most about 1% of it.
_BUCKETS_PER_OCTAVE = 64


class FixedMemoryStream(StreamJob):
    """Maintains a bottom-k sample of edges by hash and scales up its triangle count.

    An edge's priority is a hash of its endpoints, so duplicates don't raise its sampling probability. The
    sample for a budget is the edges below a ``threshold``, the lowest priority ever excluded. Each triangle
    is sampled with probability ``threshold**3``; dividing by that gives an unbiased estimate, which is
    exact while all edges fit. Smaller budgets use a prefix of the largest budget's sample.
    """

    SAMPLE = Table("sample", "u bigint, v bigint, rank bigint")
    ESTIMATES = Table(
        "estimates",
        "budget bigint, stored_edges bigint, estimate double, threshold double",
    )

    def __init__(self, store: TableStore, budgets: Sequence[int], seed: int = 0):
        if not budgets or min(budgets) < 3:
            raise ValueError(
                f"every budget must hold at least one triangle, got {budgets}"
            )
        super().__init__(store)
        self.budgets = sorted(set(budgets))
        self.seed = seed

    def initialize(self, batch: Batch) -> None:
        self._write_estimates(
            batch, {budget: 1.0 for budget in self.budgets}, stored_edges=0
        )

    def update(self, batch: Batch, df: DataFrame) -> None:
        max_budget = self.budgets[-1]
        thresholds = dict(
            self.store.read(self.ESTIMATES).select("budget", "threshold").collect()
        )
        pairs = (
            valid_additions(df)
            .select("u", "v")
            .union(self.store.read(self.SAMPLE).select("u", "v"))
        )
        candidates = pairs.withColumn("priority", uniform_hash(self.seed, "u", "v"))
        candidates = candidates.filter(
            col("priority") <= thresholds[max_budget]
        ).distinct()

        bucketed_df = candidates.selectExpr(
            "*", f"floor({_BUCKETS_PER_OCTAVE} * log2(priority)) AS bucket", "1 AS size"
        )
        ranked = with_offsets(
            bucketed_df, "bucket", ["priority", "u", "v"], "size", below=max_budget + 1
        )
        cutoff_metrics = {
            str(budget): expr(f"min(if(offset = {budget}, priority, NULL))")
            for budget in self.budgets
        }
        ranked = materialize(
            ranked.select("u", "v", "priority", "offset"), **cutoff_metrics
        )

        batch.replace(
            self.SAMPLE,
            ranked.rows.selectExpr("u", "v", "offset + 1 AS rank").filter(
                f"rank <= {max_budget}"
            ),
        )
        new_thresholds = {
            budget: min(previous, ranked.metrics[str(budget)] or 1.0)
            for budget, previous in thresholds.items()
        }
        self._write_estimates(batch, new_thresholds, stored_edges=ranked.count)

    def result(self) -> DataFrame:
        return self.store.read(self.ESTIMATES).drop("threshold")

    def _write_estimates(
        self, batch: Batch, thresholds: dict[int, float], stored_edges: int
    ) -> None:
        budgets = struct_array(
            [
                {"budget": budget, "threshold": threshold}
                for budget, threshold in thresholds.items()
            ],
            "budget bigint, threshold double",
        )
        counts = [
            explode_parameters(self.store.spark, budgets).withColumn(
                "triangles", lit(0)
            )
        ]
        if stored_edges:
            triangles_df = triangles(
                Graph(batch.read(self.SAMPLE)), carry="rank"
            ).select("*", inline(budgets))
            within_budget_df = triangles_df.filter(
                "greatest(rank_1, rank_2, rank_3) <= budget"
            )
            counts.append(
                within_budget_df.selectExpr("budget", "threshold", "1 AS triangles")
            )
        estimates = union_and_sum(*counts, by=["budget", "threshold"]).selectExpr(
            "*",
            f"least(budget, {stored_edges}) AS stored_edges",
            "triangles / pow(threshold, 3) AS estimate",
        )
        batch.replace(self.ESTIMATES, estimates)
