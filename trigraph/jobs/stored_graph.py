"""A graph persisted in a table store, bucketed so that a batch reads only the neighborhoods it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from trigraph.graph import Graph, Neighborhoods, symmetrize_edges
from trigraph.operators.changes import triangles_on_seed_edges
from trigraph.plans.aggregates import union_and_sum, count_by, union_by_name
from trigraph.plans.skew import LookupTable
from trigraph.sources.store import Batch, Table, TableStore


class StoredGraph:
    """Adjacency and degree tables, both bucketed by vertex.

    ``by`` is the DDL definition of an optional column that identifies the graph, such as
    ``dataset string``. ``attribute`` defines an optional edge attribute column in the same way.
    """

    def __init__(self, by: str = "", attribute: str = ""):
        self.by = tuple(by.split()[:1])
        self.carry = attribute.partition(" ")[0] or None
        self._vertex = (*self.by, "vertex")
        arc_ddl = ", ".join(
            filter(None, [by, "vertex bigint, neighbor bigint, step int", attribute])
        )
        degree_ddl = ", ".join(filter(None, [by, "vertex bigint, degree bigint"]))
        self.arcs = Table(
            "arcs",
            arc_ddl,
            key=(*self._vertex, "neighbor"),
            live="step >= 0",
            bucket_by=self._vertex,
        )
        self.degrees = Table("degrees", degree_ddl, key=self._vertex, live="degree > 0")

    def load(self, batch: Batch, graph: Graph, edges: int) -> None:
        """Write the initial graph snapshot. ``edges`` is its approximate edge count."""
        batch.replace(self.arcs, graph.arcs.withColumn("step", lit(1)), size=2 * edges)
        batch.replace(self.degrees, count_by(graph.arcs, self._vertex, "degree"))

    def edges_among(self, store: TableStore, pairs: DataFrame) -> DataFrame:
        """Return the stored edges that match ``pairs``, whose rows have ``u < v``."""
        matched = store.read(
            self.arcs,
            matching=pairs.selectExpr(*self.by, "u AS vertex", "v AS neighbor"),
        )
        return matched.withColumnsRenamed({"vertex": "u", "neighbor": "v"}).drop("step")

    def update(self, batch: Batch, changes: DataFrame) -> DataFrame:
        """Apply materialized, distinct edge changes: ``step`` is +1 (insert), -1 (delete) or 0 (attribute update).

        Returns the triangles containing those edges, once per changed edge, in the graph that includes
        both the inserted and the deleted edges.
        """
        arcs = symmetrize_edges(changes)
        batch.write(self.arcs, arcs)
        old_degrees = batch.store.read(
            self.degrees, matching=arcs.select(*self._vertex)
        )
        deltas = arcs.selectExpr(
            *self._vertex, "int(step > 0) AS degree", "int(step < 0) AS lost"
        )
        degrees = LookupTable(
            union_and_sum(old_degrees, deltas, by=self._vertex),
            self._vertex,
            load="degree",
        )
        batch.write(
            self.degrees, degrees.rows.withColumn("degree", expr("degree - lost"))
        )

        adjacency = Neighborhoods(
            union_by_name(
                batch.read(self.arcs, near=degrees.rows), arcs.filter("step < 0")
            ),
            self.by,
        )
        return triangles_on_seed_edges(
            adjacency, changes, degrees.view(lambda df: df.drop("lost")), self.carry
        )

    def size(self, batch: Batch) -> int:
        """Return an upper bound on the edge count."""
        return (
            batch.stored_rows(self.arcs) // 2 if self.arcs.name in batch.versions else 0
        )

    def edges(self, store: TableStore) -> DataFrame:
        """Return all stored edges, with ``u < v``."""
        return (
            store.read(self.arcs)
            .filter("vertex < neighbor")
            .selectExpr(*self.by, "vertex AS u", "neighbor AS v")
        )
