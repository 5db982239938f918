"""The undirected graph type that every operator takes as input."""

from __future__ import annotations

from collections.abc import Sequence
from contextvars import Context, copy_context
from dataclasses import dataclass, field
from functools import cached_property
from operator import methodcaller

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, greatest, least
from pyspark.sql.types import IntegralType

from trigraph.plans.aggregates import count_by
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import HotKeys, LookupTable

# The degree sketch samples 1 in 16 edges and keeps the vertices with an estimated degree of at least 64.
# The probability of missing a vertex of degree 512 is less than one in ten billion.
_SKETCH_STRIDE = 16
_HIGH_DEGREE_THRESHOLD = 64
# If the result is too large to broadcast, use the first of these thresholds that makes it fit.
_STRICTER_DEGREE_THRESHOLDS = (128, 256, 512)
# Operators add columns with these names, so they can't be used as grouping columns.
_RESERVED_NAMES = frozenset(
    "a b c p u v w x y id ids value values weight position place vertex neighbor degree slice third "
    "run runs seed color coloring num_colors estimate support triangles".split()
)


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Emit each ``u, v`` row in both directions as ``vertex, neighbor``, keeping its other columns."""
    both_directions = "inline(array(struct(u AS vertex, v AS neighbor), struct(v AS vertex, u AS neighbor)))"
    return pairs.selectExpr("*", both_directions).drop("u", "v")


@dataclass(frozen=True, eq=False)
class DegreeSketch:
    """Approximate degree statistics computed from a sample of a graph's edges.

    These are enough to order vertices for the triangle search, detect hubs and size joins, and they
    shuffle 1/16 as much data as exact degrees. The sketch only affects the query plan: any vertex
    order finds the same triangles, and the search still uses all rows.

    Attributes:
        heavy: The estimated degree (``weight``) of each high-degree ``vertex``.
        pairs: The estimated number of edge rows.
        dense: Whether most edges connect two high-degree vertices.
    """

    heavy: LookupTable
    pairs: int
    dense: bool

    @classmethod
    def of(cls, pairs: DataFrame) -> DegreeSketch:
        """Build and materialize the sketch in a single scan of the ``u, v`` rows."""
        sample = pairs.sample(1 / _SKETCH_STRIDE, seed=0)
        sample_degrees = (
            sample.selectExpr("explode(array(u, v)) AS vertex")
            .groupBy("vertex")
            .count()
        )
        weights = sample_degrees.selectExpr(
            "vertex", f"count * {_SKETCH_STRIDE} AS weight"
        )
        observation = Observation()
        degree_sum = expr("coalesce(sum(weight), 0)")
        candidates = weights.observe(observation, degree_sum.alias("ends")).filter(
            f"weight >= {_HIGH_DEGREE_THRESHOLD}"
        )
        counts = {
            f"from_{degree}": expr(f"count_if(weight >= {degree})")
            for degree in _STRICTER_DEGREE_THRESHOLDS
        }
        heavy = LookupTable(
            candidates, ["vertex"], load="weight", ends=degree_sum, **counts
        )
        for degree in () if heavy.fits_broadcast else _STRICTER_DEGREE_THRESHOLDS:
            filtered = heavy.view(
                methodcaller("where", f"weight >= {degree}"),
                heavy.stored.metrics[f"from_{degree}"],
            )
            if filtered.size and filtered.fits_broadcast:
                heavy = filtered
                break
        total_degree = observation.get["ends"]
        return cls(
            heavy,
            pairs=total_degree // 2,
            dense=heavy.stored.metrics["ends"] > 0.75 * total_degree,
        )


@dataclass(frozen=True, eq=False)
class Neighborhoods:
    """The complete adjacency of a subset of a graph's vertices, as ``vertex, neighbor`` rows in ``arcs``."""

    arcs: DataFrame
    by: tuple[str, ...] = ()


@dataclass(frozen=True, eq=False)
class Graph:
    """An undirected graph without self-loops, represented as rows of 64-bit vertex IDs with ``u < v``.

    Use :meth:`from_edges` to build one from raw input.

    Attributes:
        pairs: The edge rows. Columns other than ``by``, ``u`` and ``v`` are edge attributes.
        by: Non-null grouping columns that identify each graph in the table, such as a dataset or a day.
        repeats: Whether ``pairs`` may contain duplicate edges. Operators that do their own
            deduplication read ``pairs`` to save a shuffle; the others read :attr:`edges`.
    """

    pairs: DataFrame
    by: tuple[str, ...] = ()
    repeats: bool = False
    # Cached tables belong to the scratch scope that created the graph, not the one that first accesses them.
    _origin: Context = field(default_factory=copy_context, init=False, repr=False)

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        src: str = "src",
        dst: str = "dst",
        by: Sequence[str] = (),
    ) -> Graph:
        """Build a graph from two integer columns, ignoring direction, duplicates, self-loops and nulls."""
        for column in edges.select(src, dst).schema:
            if not isinstance(column.dataType, IntegralType):
                raise ValueError(
                    f"endpoint {column.name} is {column.dataType.simpleString()}, not an integer"
                )
        for name in by:
            if name.lower() in _RESERVED_NAMES or not name.isidentifier():
                raise ValueError(
                    f"can't tell graphs apart by a column named {name!r}; rename it"
                )
        src_id = col(src).cast("bigint")
        dst_id = col(dst).cast("bigint")
        canonical_cols = [
            least(src_id, dst_id).alias("u"),
            greatest(src_id, dst_id).alias("v"),
        ]
        return cls(
            edges.filter(src_id != dst_id).select(*by, *canonical_cols),
            tuple(by),
            repeats=True,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.pairs.sparkSession

    @cached_property
    def edges(self) -> DataFrame:
        """The deduplicated edges, with ``u < v``."""
        return self.pairs.distinct() if self.repeats else self.pairs

    @cached_property
    def arcs(self) -> DataFrame:
        """Each edge in both directions, as ``vertex, neighbor``, with its attributes."""
        return symmetrize_edges(self.edges)

    @cached_property
    def endpoints(self) -> DataFrame:
        """One ``vertex`` row per endpoint in ``pairs``, so every vertex appears at least once."""
        return self.pairs.selectExpr(*self.by, "explode(array(u, v)) AS vertex")

    @cached_property
    def degrees(self) -> LookupTable:
        """The exact ``degree`` of every ``vertex``, materialized on first access."""
        key_cols = [*self.by, "vertex"]
        return self._origin.copy().run(
            LookupTable,
            count_by(self.arcs, key_cols, "degree"),
            key_cols,
            load="degree",
        )

    @cached_property
    def sketch(self) -> DegreeSketch:
        """Approximate degrees from a sample, materialized on first access."""
        return self._origin.copy().run(DegreeSketch.of, self.pairs)

    @property
    def hubs(self) -> HotKeys:
        """The hot keys: vertices with too many edges for a single task."""
        return self.sketch.heavy.hot

    def subgraph(self, pairs: DataFrame) -> Graph:
        """Build a graph from a subset of this graph's ``pairs``."""
        return Graph(pairs, self.by, self.repeats)

    def stored(self) -> Graph:
        """Return this graph with its deduplicated edges materialized, for jobs that read them repeatedly."""
        return Graph(materialize(self.edges).rows, self.by)

    def require_single(self) -> None:
        """Raise ``ValueError`` if there are grouping columns, for operators that only support a single graph."""
        if self.by:
            raise ValueError(
                f"expected a single graph, got one per {', '.join(self.by)}"
            )
