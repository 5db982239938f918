"""Streaming jobs that maintain the edges and triangles of insert-only graphs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from trigraph.graph import Graph
from trigraph.jobs.stored_graph import StoredGraph
from trigraph.operators.changes import net_triangle_changes, valid_additions
from trigraph.operators.triangles import CORNERS, triangles
from trigraph.plans.aggregates import union_and_sum, count_by, union_by_name
from trigraph.plans.limits import BROADCAST_ROWS
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable
from trigraph.sources.edge_files import bad_lines, line_counts, parse_lines
from trigraph.sources.store import Batch, Table, TableStore
from trigraph.sources.text_files import InspectedLines, with_line_order
from trigraph.streaming.runner import StreamJob

# Change IDs within a batch are close together, so bucket by ID range to touch fewer buckets.
_CHANGE_RUN = ("change_id DIV 65536",)
# Inserting one edge and scanning its neighbors costs about as much as fully recomputing this many edges.
_EDGES_PER_WALK = 8


class SimpleEdgeStream(StreamJob):
    """Maintain deduplicated edges, each with its earliest timestamp and count of distinct additions."""

    ADDITIONS = Table(
        "additions",
        "change_id bigint, u bigint, v bigint, changed_at timestamp_ntz",
        key=("change_id",),
        bucket_by=_CHANGE_RUN,
    )
    EDGES = Table(
        "edges",
        "u bigint, v bigint, first_added_at timestamp_ntz, adds bigint",
        key=("u", "v"),
    )

    def update(self, batch: Batch, batch_df: DataFrame) -> None:
        additions = valid_additions(batch_df)
        existing_additions = self.store.read(
            self.ADDITIONS, matching=additions.select("change_id")
        )
        new_additions = batch.write(
            self.ADDITIONS,
            additions.distinct().join(existing_additions, "change_id", "left_anti"),
        )
        existing_edges = self.store.read(
            self.EDGES, matching=additions.select("u", "v")
        )
        grouped_edges = union_by_name(
            existing_edges,
            new_additions.selectExpr(
                "u", "v", "changed_at AS first_added_at", "1 AS adds"
            ),
        ).groupBy("u", "v")
        batch.write(
            self.EDGES,
            grouped_edges.agg(
                expr("min(first_added_at) AS first_added_at"), expr("sum(adds) AS adds")
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.EDGES)


class NewTriangleStream(StreamJob):
    """Maintain the triangles formed by added edges, with the timestamps of their first and last edges.

    A triangle is inserted by the batch that completes it, and upserted again when a late-arriving
    addition gives one of its edges an earlier timestamp.
    """

    GRAPH = StoredGraph(attribute="added_at timestamp_ntz")
    TRIANGLES = Table(
        "triangles",
        "u bigint, v bigint, w bigint, opened_at timestamp_ntz, closed_at timestamp_ntz",
        key=CORNERS,
    )

    def update(self, batch: Batch, batch_df: DataFrame) -> None:
        additions = valid_additions(batch_df)
        earliest_additions = additions.groupBy("u", "v").agg(
            expr("min(changed_at) AS added_at")
        )
        existing_edges = self.GRAPH.edges_among(
            self.store, additions
        ).withColumnRenamed("added_at", "known_at")
        edge_upserts = earliest_additions.join(
            existing_edges, ["u", "v"], "left"
        ).filter("known_at IS NULL OR added_at < known_at")
        edge_upserts = materialize(
            edge_upserts.selectExpr(
                "u", "v", "added_at", "int(known_at IS NULL) AS step"
            )
        ).rows

        affected_triangles = self.GRAPH.update(batch, edge_upserts)
        timestamp_cols = "added_at, added_at_2, added_at_3"
        triangle_upserts = affected_triangles.selectExpr(
            *CORNERS,
            f"least({timestamp_cols}) AS opened_at",
            f"greatest({timestamp_cols}) AS closed_at",
        )
        batch.write(self.TRIANGLES, triangle_upserts.distinct())

    def result(self) -> DataFrame:
        return self.store.read(self.TRIANGLES)


class DailyTriangleStream(StreamJob):
    """Count the edges and triangles in each day's additions, routing late records to a separate table.

    Lateness is determined from each row's event time and arrival time. A watermark would drop rows
    silently, and which rows it dropped would depend on batch boundaries.
    """

    GRAPH = StoredGraph(by="window_date date")
    LATE = Table(
        "late_changes",
        "change_id bigint, window_date date, u bigint, v bigint, changed_at timestamp_ntz, arrived_at timestamp_ntz",
        key=("change_id",),
        bucket_by=_CHANGE_RUN,
    )
    COUNTS = Table(
        "counts",
        "window_date date, edges bigint, triangles bigint, late_changes bigint",
        key=("window_date",),
    )

    def __init__(
        self, store: TableStore, allowed_delay: timedelta = timedelta(hours=24)
    ):
        super().__init__(store)
        self.allowed_delay = allowed_delay

    def update(self, batch: Batch, batch_df: DataFrame) -> None:
        additions = valid_additions(batch_df).withColumn(
            "window_date", col("changed_at").cast("date")
        )
        is_late = col("arrived_at") > col("changed_at") + lit(self.allowed_delay)
        late_additions = additions.filter(is_late)
        on_time_edges = additions.filter(~is_late).select("window_date", "u", "v")
        existing_late = self.store.read(
            self.LATE, matching=late_additions.select("change_id")
        )
        late_additions = batch.write(
            self.LATE,
            late_additions.distinct().join(existing_late, "change_id", "left_anti"),
        )

        count_deltas = _grow(
            batch, self.GRAPH, Graph(on_time_edges, ("window_date",), repeats=True)
        )
        previous_counts = self.store.read(
            self.COUNTS, matching=additions.select("window_date")
        )
        late_deltas = late_additions.selectExpr("window_date", "1 AS late_changes")
        batch.write(
            self.COUNTS,
            union_and_sum(
                previous_counts, count_deltas, late_deltas, by=["window_date"]
            ),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS)


class EdgeFileStream(StreamJob):
    """Maintain line counts and exact triangle counts per dataset from a stream of edge file lines."""

    GRAPH = StoredGraph(by="dataset string")
    QUARANTINE = Table(
        "quarantine",
        "dataset string, file_name string, line_text string, reason string",
    )
    COUNTS = Table(
        "counts",
        "dataset string, num_edges bigint, bad_lines bigint, triangles bigint",
        key=("dataset",),
    )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(with_line_order(batch_df), batch_id)

    def update(self, batch: Batch, batch_df: DataFrame) -> None:
        parsed = parse_lines(InspectedLines(batch_df).with_byte_order_marks())
        # Materialize so lines are parsed only once, keeping the raw text only for malformed lines.
        materialized = materialize(
            parsed.withColumn("line_text", expr("if(src IS NULL, line_text, NULL)"))
        )
        parsed = materialized.rows
        incoming_graph = Graph.from_edges(materialized.rows, by=["dataset"])
        batch.write(self.QUARANTINE, bad_lines(parsed))
        previous_counts = self.store.read(
            self.COUNTS, matching=parsed.select("dataset")
        )
        if materialized.count * _EDGES_PER_WALK > max(
            self.GRAPH.size(batch), BROADCAST_ROWS.of(parsed)
        ):
            previous_counts = previous_counts.drop("triangles")
            count_updates = self._recount(
                batch, incoming_graph, parsed.select("dataset")
            )
        else:
            count_updates = _grow(batch, self.GRAPH, incoming_graph)
        batch.write(
            self.COUNTS,
            union_and_sum(
                previous_counts, line_counts(parsed), count_updates, by=["dataset"]
            ),
        )

    def _recount(self, batch: Batch, arrived: Graph, datasets: DataFrame) -> DataFrame:
        """Rewrite the graph to merge in a relatively large batch, and recount ``triangles`` for ``datasets``."""
        merged_edges = materialize(
            self.GRAPH.edges(self.store).union(arrived.pairs).distinct()
        )
        self.GRAPH.load(batch, Graph(merged_edges.rows, arrived.by), merged_edges.count)
        dataset_edges = LookupTable(datasets.distinct(), ["dataset"]).join(
            merged_edges.rows, how="left_semi"
        )
        return count_by(
            triangles(Graph(dataset_edges, arrived.by), packed=True),
            arrived.by,
            "triangles",
        )

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS)


def _grow(batch: Batch, stored: StoredGraph, arrived: Graph) -> DataFrame:
    """Insert new edges from ``arrived`` into ``stored`` and return the ``edges`` and ``triangles`` count deltas."""
    existing_edges = stored.edges_among(batch.store, arrived.pairs)
    new_edges = arrived.edges.join(existing_edges, [*arrived.by, "u", "v"], "left_anti")
    new_edges = materialize(new_edges.withColumn("step", lit(1))).rows
    new_triangles = net_triangle_changes(stored.update(batch, new_edges), arrived.by)
    return union_by_name(
        new_edges.selectExpr(*arrived.by, "step AS edges"),
        new_triangles.selectExpr(*arrived.by, "step AS triangles"),
    )
