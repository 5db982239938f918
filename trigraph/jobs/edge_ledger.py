"""A stored edge table with idempotent merges that tolerate out-of-order changes.

The ledger holds the latest change for each vertex pair. A deleted edge is kept as a tombstone, so an older
add that arrives late can't restore it. Each batch rewrites only the buckets of the pairs that it updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trigraph.graph import Graph
from trigraph.jobs.stored_graph import StoredGraph
from trigraph.operators.changes import latest_changes, net_triangle_changes
from trigraph.sources.store import Batch, Table, TableStore

# ``step`` is the edge count delta (-1, 0 or 1) of the row's latest change at the time it was merged.
PAIRS = Table(
    "pairs",
    "u bigint, v bigint, present boolean, changed_at timestamp_ntz, change_id bigint, step int",
    key=("u", "v"),
)
# Jobs that track triangles also maintain adjacency lists.
NEIGHBORS = StoredGraph()


def load_base(batch: Batch, base: Graph) -> Graph:
    """Write the initial graph snapshot and return a graph backed by the stored rows."""
    base.require_single()
    rows = base.edges.selectExpr(
        "u",
        "v",
        "true AS present",
        "NULL AS changed_at",
        "NULL AS change_id",
        "1 AS step",
    )
    # Bucket the table up front so that no later batch has to shuffle the whole ledger.
    return Graph(batch.replace(PAIRS, rows, size=base.pairs.count()).select("u", "v"))


def load_base_with_adjacency(batch: Batch, base: Graph) -> Graph:
    """Run :func:`load_base` and also write the adjacency lists required by :func:`apply_edge_flips`."""
    base_graph = load_base(batch, base)
    NEIGHBORS.load(batch, base_graph, edges=batch.stored_rows(PAIRS))
    return base_graph


def apply_edge_flips(batch: Batch, edge_deltas: DataFrame) -> DataFrame:
    """Apply the deltas from :func:`merge_changes` to the adjacency lists; return added and removed triangles."""
    return net_triangle_changes(NEIGHBORS.update(batch, edge_deltas))


def merge_changes(batch: Batch, changes: DataFrame) -> DataFrame:
    """Upsert validated changes that are newer than the stored state; return those that add or remove an edge."""
    existing = batch.store.read(PAIRS, matching=changes.select("u", "v"))
    existing = existing.selectExpr(
        "u",
        "v",
        "present AS was_present",
        "struct(changed_at, change_id) AS known_as_of",
    )
    joined = latest_changes(changes).join(existing, ["u", "v"], "left")
    # Base graph rows have null timestamps, which sort before every change.
    updates = joined.filter(
        "known_as_of IS NULL OR struct(changed_at, change_id) > known_as_of"
    )
    upserted = batch.write(
        PAIRS,
        updates.selectExpr(
            "*", "int(present) - int(coalesce(was_present, false)) AS step"
        ),
    )
    return upserted.filter("step != 0").select("u", "v", "step")


def read_current_edges(store: TableStore) -> DataFrame:
    """Return the current edges (``u < v``) with ``last_change_id``, which is null for unchanged base edges."""
    return (
        store.read(PAIRS)
        .filter("present")
        .selectExpr("u", "v", "change_id AS last_change_id")
    )
