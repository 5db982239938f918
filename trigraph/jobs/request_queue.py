"""Process a queue of triangle count requests, tolerating invalid requests and restarts.

A request has the columns ``request_id, colors_arg, runs_arg, flag_arg, dataset``, with unparsed arguments.
The ``status`` of its report is ``ok``, ``bad_arguments``, ``no_input`` or ``bad_input``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, when

from trigraph.functions.coloring import DEFAULT_MODULUS, LinearColoring
from trigraph.functions.edge_text import parse_non_negative_int
from trigraph.graph import Graph
from trigraph.operators.coloring_table import numbered_coefficients
from trigraph.operators.estimates import median_estimate
from trigraph.operators.triangles import CORNERS, triangles
from trigraph.plans.scratch import materialize, scratch_scope
from trigraph.plans.skew import HotKeys, LookupTable
from trigraph.sources.edge_files import line_counts, parse_lines
from trigraph.sources.store import Batch, Table, TableStore

REPORTS = Table(
    "reports", "request_id bigint, status string, num_edges bigint, triangles double"
)


def process_requests(
    store: TableStore,
    requests: DataFrame,
    lines: DataFrame,
    colorings: DataFrame,
    per_batch: int = 500,
) -> DataFrame:
    """Write a report for each unprocessed request and return all reports.

    ``lines`` holds the datasets as ``dataset, line_text``. A request for R runs uses the first R
    stored ``colorings`` with the default modulus. Requests are processed in batches, and all
    requests in a batch share one scan and one triangle enumeration.
    """
    runs = LookupTable(numbered_coefficients(colorings), ["run"])
    while True:
        with scratch_scope():
            unprocessed = requests.join(store.read(REPORTS), "request_id", "left_anti")
            pending = materialize(
                _parse_arguments(
                    unprocessed.orderBy("request_id").limit(per_batch), runs.size
                )
            )
            if pending.count:
                store.run_once(
                    f"requests_{store.finished}",
                    _process_request_batch,
                    pending.rows,
                    lines,
                    runs,
                )
        if pending.count < per_batch:
            return store.read(REPORTS)


def _parse_arguments(requests: DataFrame, available_runs: int) -> DataFrame:
    """Parse request arguments and add a ``valid`` flag. An exact count becomes one run with one color."""
    colors, repetitions, flag = (
        parse_non_negative_int(col(name))
        for name in ("colors_arg", "runs_arg", "flag_arg")
    )
    is_valid = (
        colors.between(1, DEFAULT_MODULUS)
        & repetitions.between(1, available_runs)
        & (flag <= 1)
    )
    return requests.select(
        "request_id",
        "dataset",
        coalesce(is_valid, lit(False)).alias("valid"),
        when(is_valid, when(flag == 1, 1).otherwise(colors).cast("int")).alias(
            "colors"
        ),
        when(is_valid, when(flag == 1, 1).otherwise(repetitions).cast("int")).alias(
            "repetitions"
        ),
    )


def _process_request_batch(
    batch: Batch, requests: DataFrame, lines: DataFrame, runs: LookupTable
) -> None:
    datasets = LookupTable(
        requests.filter("valid").select("dataset").distinct(), ["dataset"]
    )
    parsed = materialize(
        parse_lines(datasets.join(lines, how="left_semi")).select(
            "dataset", "src", "dst"
        )
    ).rows
    status_expr = """CASE WHEN NOT valid THEN 'bad_arguments' WHEN bad_lines IS NULL THEN 'no_input'
        WHEN bad_lines > 0 THEN 'bad_input' ELSE 'ok' END AS status"""
    validated = materialize(
        requests.join(line_counts(parsed), "dataset", "left").selectExpr(
            "*", status_expr
        )
    ).rows

    run_df = validated.filter("status = 'ok'").withColumn(
        "run", expr("explode(sequence(1, repetitions))")
    )
    # Each request in the batch references a run at most once, so the join has no hot keys.
    run_df = runs.join(run_df, hot=HotKeys()).selectExpr(
        "request_id", "dataset", "colors AS num_colors", "a", "b", "p"
    )
    run_keys = run_df.columns[1:]
    counts = _count_monochromatic_triangles(
        Graph.from_edges(parsed, by=["dataset"]), run_df.select(*run_keys)
    )
    estimate = expr("coalesce(count, 0) * num_colors * num_colors")
    estimates = run_df.join(counts, run_keys, "left").withColumn("estimate", estimate)
    reports = validated.join(
        median_estimate(estimates, ["request_id"]), "request_id", "left"
    ).selectExpr(
        "request_id",
        "status",
        "if(status = 'ok', num_edges, NULL) AS num_edges",
        "estimate AS triangles",
    )
    batch.write(REPORTS, reports)


def _count_monochromatic_triangles(
    graph: Graph, requested_colorings: DataFrame
) -> DataFrame:
    """Count the monochromatic triangles in each dataset under each coloring requested for it."""
    colorings = LookupTable(requested_colorings.distinct(), ["dataset"])
    # If the colorings are too large to broadcast, prefiltering the edges costs more than it saves.
    if colorings.fits_broadcast:
        join_cond = (
            graph.pairs["dataset"] == colorings.rows["dataset"]
        ) & LinearColoring.same_color_in_row("u", "v")
        graph = graph.subgraph(
            graph.pairs.join(broadcast(colorings.rows), join_cond, "left_semi")
        )
    monochromatic = colorings.join(triangles(graph)).filter(
        LinearColoring.same_color_in_row(*CORNERS)
    )
    return monochromatic.groupBy(*requested_colorings.columns).count()
