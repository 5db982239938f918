"""Compute the effect of an edge change log on a graph and its triangles.

A change has ``change_id, src, dst, op, changed_at, arrived_at``. For each unordered pair, the valid
change with the greatest ``(changed_at, change_id)`` determines whether it is an edge, regardless of
arrival order. A *flip* is an effective insertion (``step`` +1) or deletion (``step`` -1) of an edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    unix_date,
)

from trigraph.functions.measures import sorted_triple
from trigraph.graph import Graph, Neighborhoods
from trigraph.operators.links import common_neighbors
from trigraph.operators.triangles import CORNERS, triangles
from trigraph.plans.aggregates import union_and_sum, count_by, union_by_name
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

_INVALID_REASON_SQL = """CASE
    WHEN change_id IS NULL OR src IS NULL OR dst IS NULL OR op IS NULL
        OR changed_at IS NULL OR arrived_at IS NULL THEN 'null_field'
    WHEN src = dst THEN 'loop'
    WHEN op NOT IN ('add', 'remove') THEN 'unknown_op'
END"""
# Sentinel day numbers that sort before and after every date.
_FIRST_DAY, _LAST_DAY = -(2**31) + 1, 2**31 - 1


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with endpoints ``u < v`` and ``present`` true for an add. Duplicates are kept."""
    return changes.filter(f"({_INVALID_REASON_SQL}) IS NULL").selectExpr(
        "least(src, dst) AS u",
        "greatest(src, dst) AS v",
        "op = 'add' AS present",
        "changed_at",
        "change_id",
        "arrived_at",
    )


def valid_additions(changes: DataFrame) -> DataFrame:
    """Return the valid changes that add an edge."""
    return valid_changes(changes).filter("present").drop("present")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct invalid changes, each with its rejection ``reason``."""
    return (
        changes.withColumn("reason", expr(_INVALID_REASON_SQL))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def arrival_batches(changes: DataFrame, days: int) -> Iterator[tuple[str, DataFrame]]:
    """Split a change log into calendar windows of ``arrived_at``, oldest first, each with a stable name.

    The name includes the row count, so a window that has grown since it was applied counts
    as a new batch. Applying a change is idempotent.
    """
    day = col("arrived_at").cast("date")
    windows = changes.groupBy(date_sub(day, pmod(unix_date(day), lit(days)))).count()
    # Safe to collect: one row per calendar window, regardless of the number of changes.
    for start, row_count in sorted(windows.collect()):
        start_ts = lit(start).cast("timestamp_ntz")
        in_window = (col("arrived_at") >= start_ts) & (
            col("arrived_at") < start_ts + make_dt_interval(lit(days))
        )
        yield f"{start}_{days}d_{row_count}", changes.filter(in_window)


def latest_changes(valid_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the latest change for each pair: ``changed_at``, ``change_id`` and ``present``."""
    latest = valid_df.groupBy(*by, "u", "v").agg(
        expr("max(struct(changed_at, change_id, present)) AS newest")
    )
    return latest.select(*by, "u", "v", "newest.*")


def triangles_on_seed_edges(
    graph: Graph | Neighborhoods,
    seeds: DataFrame,
    degrees: LookupTable,
    carry: str | None = None,
) -> DataFrame:
    """List the triangles ``u < v < w`` on a subset of the graph's edges, once per seed edge they contain.

    ``degrees`` has the ``degree`` of each seed endpoint. Other columns of ``seeds`` are preserved; for
    ``carry`` see :func:`common_neighbors`.
    """
    triangles_df = common_neighbors(graph, degrees.join_each(seeds, ("u", "v")), carry)
    extra_columns = [
        name
        for name in triangles_df.columns
        if name not in (*CORNERS, "degree_u", "degree_v")
    ]
    return triangles_df.select(*sorted_triple(CORNERS, CORNERS), *extra_columns)


def net_triangle_changes(triangles_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce triangles listed once per flipped edge to those created (``step`` +1) or destroyed (-1).

    Each row includes its number of ``changed_edges``. A triangle with both an added and a removed edge
    is dropped, since it exists neither before nor after.
    """
    net = triangles_df.groupBy(*by, *CORNERS).agg(
        expr("sum(step) AS net"), expr("int(count(1)) AS changed_edges")
    )
    return (
        net.filter("abs(net) = changed_edges")
        .withColumn("step", expr("int(sign(net))"))
        .drop("net")
    )


def triangle_changes_from_flips(before: Graph, flips: DataFrame) -> DataFrame:
    """Compute a graph's :func:`net_triangle_changes`. With few flips, the graph is scanned but not shuffled."""
    edge_key = [*before.by, "u", "v"]
    vertex_key = [*before.by, "vertex"]
    combined = Graph(
        before.edges.select(*edge_key).union(
            flips.filter("step = 1").select(*edge_key)
        ),
        before.by,
    )
    # When the flips are small enough to broadcast, Spark pushes this join below the aggregation.
    degrees_df = count_by(combined.arcs, vertex_key, "degree").join(
        Graph(flips, before.by).endpoints.distinct(), vertex_key, "left_semi"
    )
    degrees = LookupTable(degrees_df, vertex_key, load="degree")
    return net_triangle_changes(
        triangles_on_seed_edges(combined, flips.select(*edge_key, "step"), degrees),
        before.by,
    )


def triangle_changes(base: Graph, changes: DataFrame) -> DataFrame:
    """List the triangles whose ``status`` after applying the whole log is ``created`` or ``destroyed``."""
    base.require_single()
    base = base.stored()
    latest = latest_changes(valid_changes(changes))
    existing = base.edges.join(latest, ["u", "v"], "left_semi")
    deltas = union_and_sum(
        latest.selectExpr("u", "v", "int(present) AS step"),
        existing.selectExpr("u", "v", "-1 AS step"),
        by=["u", "v"],
    )
    changed_triangles = triangle_changes_from_flips(
        base, materialize(deltas.filter("step != 0")).rows
    )
    return changed_triangles.selectExpr(
        *CORNERS, "if(step = 1, 'created', 'destroyed') AS status", "changed_edges"
    )


def triangle_count_by_day(base: Graph, changes: DataFrame) -> DataFrame:
    """Count ``edges`` and ``triangles`` at the end of each date, ``as_of``, that has a valid change.

    A single search covers the whole history: every edge carries its validity intervals in days,
    and a triangle exists where the intervals of its three edges overlap.
    """
    base.require_single()
    valid_df = valid_changes(changes).withColumn(
        "day", expr("unix_date(date(changed_at))")
    )
    history = _edge_validity_intervals(base.stored(), valid_df)
    unbounded = f"array(named_struct('since', {_FIRST_DAY}, 'until', {_LAST_DAY}))"

    triangles_df = triangles(history, carry="spans").selectExpr(
        "*", f"inline(coalesce(spans_1, {unbounded}))"
    )
    for spans_column in ("spans_2", "spans_3"):
        triangles_df = triangles_df.selectExpr(
            "*", f"explode(coalesce({spans_column}, {unbounded})) AS span"
        )
        overlap = {
            "since": greatest("since", "span.since"),
            "until": least("until", "span.until"),
        }
        triangles_df = (
            triangles_df.withColumns(overlap).filter("since < until").drop("span")
        )

    def to_daily_deltas(spans: DataFrame, name: str) -> DataFrame:
        return spans.selectExpr(
            f"inline(array(struct(since AS day, 1 AS {name}), struct(until AS day, -1 AS {name})))"
        )

    per_day = union_and_sum(
        to_daily_deltas(
            history.edges.selectExpr(f"inline(coalesce(spans, {unbounded}))"), "edges"
        ),
        to_daily_deltas(triangles_df, "triangles"),
        valid_df.selectExpr("day", "1 AS changes"),
        by=["day"],
    )
    # There is one row per date, so the unpartitioned window for the running totals is cheap.
    totals = per_day.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("day"))
            for name in ("edges", "triangles")
        }
    )
    return totals.filter("changes > 0").selectExpr(
        "date_from_unix_date(day) AS as_of", "edges", "triangles"
    )


def _edge_validity_intervals(base: Graph, valid_df: DataFrame) -> Graph:
    """Return each pair that is ever an edge, with its ``spans`` of days ``[since, until)``; null means unbounded."""
    daily = materialize(
        latest_changes(valid_df, by=["day"]).select("u", "v", "day", "present")
    ).rows
    changed, unchanged = (
        base.edges.join(daily, ["u", "v"], how) for how in ("left_semi", "left_anti")
    )
    states = daily.union(
        changed.selectExpr("u", "v", f"{_FIRST_DAY} AS day", "true AS present")
    )
    # A pair has at most one state per date, no matter how often it changes.
    timelines = states.groupBy("u", "v").agg(
        expr("sort_array(collect_set(struct(day, present))) AS states")
    )
    flip_days = "filter(states, (state, i) -> state.present != coalesce(get(states, i - 1).present, false)).day"
    spans = f"""transform(
        sequence(0, size(flips) - 1, 2),
        i -> named_struct('since', flips[i], 'until', coalesce(get(flips, i + 1), {_LAST_DAY})))"""
    ever_present = timelines.selectExpr("u", "v", f"{flip_days} AS flips").filter(
        "size(flips) > 0"
    )
    return Graph(
        union_by_name(ever_present.selectExpr("u", "v", f"{spans} AS spans"), unchanged)
    ).stored()
