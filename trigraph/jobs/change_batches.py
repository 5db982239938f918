"""Incrementally update stored tables from a change log, batched by arrival time.

Completed batches are skipped, so a job can be rerun after an interruption or when new changes arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trigraph.graph import Graph, symmetrize_edges
from trigraph.jobs import edge_ledger
from trigraph.operators.changes import arrival_batches, invalid_changes, valid_changes
from trigraph.operators.clustering import vertex_triangles
from trigraph.operators.triangles import triangle_corners
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize
from trigraph.sources.store import Batch, Table, TableStore
from trigraph.sources.tables import SCHEMAS

REJECTED_CHANGES = Table(
    "rejected_changes", f"{SCHEMAS['edge_changes']}, reason string", key=("change_id",)
)
VERTEX_COUNTS = Table(
    "vertex_counts",
    "vertex bigint, degree bigint, triangles bigint",
    key=("vertex",),
    live="degree > 0",
)


def merge_edge_changes(
    store: TableStore, base: Graph, changes: DataFrame, batch_days: int = 1
) -> DataFrame:
    """Merge changes into the stored edge table and return the current edges as ``u, v, last_change_id``.

    Invalid changes are written to :data:`REJECTED_CHANGES`.
    """
    store.run_once("base", edge_ledger.load_base, base)
    for batch_name, arrived in arrival_batches(changes, batch_days):
        store.run_once(batch_name, _merge_batch, arrived)
    return edge_ledger.read_current_edges(store)


def maintain_vertex_triangles(
    store: TableStore, base: Graph, changes: DataFrame, batch_days: int = 1
) -> DataFrame:
    """Incrementally update and return the stored ``degree`` and ``triangles`` of every ``vertex``.

    Only the base graph is counted in full. Each batch processes the triangles on the edges that it
    adds or removes, and upserts the affected vertices.
    """
    store.run_once("base", _count_base, base)
    for batch_name, arrived in arrival_batches(changes, batch_days):
        store.run_once(batch_name, _update_vertex_counts, arrived)
    return store.read(VERTEX_COUNTS)


def _merge_batch(batch: Batch, arrived: DataFrame) -> None:
    changes = materialize(arrived).rows
    batch.write(REJECTED_CHANGES, invalid_changes(changes))
    edge_ledger.merge_changes(batch, valid_changes(changes))


def _count_base(batch: Batch, base: Graph) -> None:
    batch.replace(
        VERTEX_COUNTS,
        vertex_triangles(edge_ledger.load_base_with_adjacency(batch, base)),
    )


def _update_vertex_counts(batch: Batch, arrived: DataFrame) -> None:
    edge_deltas = edge_ledger.merge_changes(
        batch, materialize(valid_changes(arrived)).rows
    )
    triangle_deltas = triangle_corners(edge_ledger.apply_edge_flips(batch, edge_deltas))
    vertex_deltas = union_and_sum(
        symmetrize_edges(edge_deltas).selectExpr("vertex", "step AS degree"),
        triangle_deltas.selectExpr("vertex", "step AS triangles"),
        by=["vertex"],
    )
    vertex_deltas = materialize(vertex_deltas).rows
    existing_counts = batch.store.read(
        VERTEX_COUNTS, matching=vertex_deltas.select("vertex")
    )
    batch.write(
        VERTEX_COUNTS, union_and_sum(existing_counts, vertex_deltas, by=["vertex"])
    )
