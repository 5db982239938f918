"""The triangle counting job: reads edges and reports the exact count or the median estimate.

A report has one row per dataset: ``dataset``, ``num_edges`` (all input rows, including duplicates and
self-loops), ``num_colors``, ``repetitions``, ``mode`` and ``triangles``. A timed report adds
``mean_run_ms``: the total run time divided by the number of runs, excluding input loading.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit

from trigraph.functions.coloring import (
    ONE_COLOR,
    LinearColoring,
    Runs,
    draw_linear_runs,
)
from trigraph.functions.literals import explode_parameters, single_row_df, struct_array
from trigraph.graph import Graph
from trigraph.operators.baskets import BasketGraph, basket_link_count
from trigraph.operators.estimates import (
    MAX_PLANNED_RUNS,
    approx_triangle_count,
    median_estimate,
    run_estimates,
    sparsify_graph,
)
from trigraph.operators.four_cycles import four_cycle_census
from trigraph.operators.triangles import triangle_count_in_colors
from trigraph.plans.aggregates import union_and_sum, union_by_name
from trigraph.plans.scratch import materialize
from trigraph.sources.edge_files import (
    DatasetFolders,
    clean_datasets,
    parse_lines,
    read_edge_list,
)
from trigraph.sources.tables import write_table

APPROX, EXACT = "approx", "exact"
# Maps the job's F flag to a counting mode.
MODES = {0: APPROX, 1: EXACT}
_COMMA_OUTSIDE_BRACES = re.compile(r",(?![^{]*})")


@dataclass(frozen=True)
class CountSettings:
    """Counting configuration: the ``mode`` and one coloring per repetition. Build it with :meth:`of`."""

    mode: str
    runs: Runs

    @classmethod
    def of(
        cls,
        colors: int | str,
        repetitions: int | str,
        flag: int | str,
        coefficients: Sequence[tuple[int, int]] | None = None,
        seed: int | None = None,
    ) -> CountSettings:
        """Validate the arguments C, R and F, given as integers or strings, and build the colorings.

        ``flag`` may also be a mode name. ``coefficients`` specifies each run's ``(a, b)``. If it is
        omitted, the colorings are sampled at random; pass ``seed`` to make them reproducible.
        """
        num_colors = _parse_non_negative_arg("C", colors)
        num_runs = _parse_non_negative_arg("R", repetitions)
        mode = (
            flag
            if flag in MODES.values()
            else MODES.get(_parse_non_negative_arg("F", flag))
        )
        if mode is None:
            raise ValueError(f"F must be 0 (approximate) or 1 (exact), got {flag!r}")
        if num_runs < 1:
            raise ValueError("R must be at least 1")
        if coefficients is None:
            return cls(mode, draw_linear_runs(num_colors, num_runs, seed))
        if len(coefficients) != num_runs:
            raise ValueError(
                f"R is {num_runs}, but {len(coefficients)} colorings were given"
            )
        return cls(
            mode, Runs([LinearColoring(num_colors, a, b) for a, b in coefficients])
        )

    @property
    def heading(self) -> dict[str, int | str]:
        """The report columns that describe these settings."""
        return {
            "num_colors": self.runs.colorings[0].num_colors,
            "repetitions": len(self.runs),
            "mode": self.mode,
        }


def report_edge_files(
    spark: SparkSession, settings: CountSettings, path: str, output: str | None = None
) -> DataFrame:
    """Build a timed report from edge files. A malformed line fails the job.

    ``path`` is a file, directory or glob pattern, or a comma-separated list of them.
    """
    return report_table(read_edge_paths(spark, path), path, settings, output=output)


def report_table(
    table: DataFrame,
    dataset: str,
    settings: CountSettings,
    src: str = "src",
    dst: str = "dst",
    output: str | None = None,
) -> DataFrame:
    """Build a timed report from any table with two integer vertex ID columns."""
    observation = Observation()
    graph = Graph.from_edges(
        table.select(src, dst).observe(observation, expr("count(1) AS count")), src, dst
    )
    # Read and count the input in a single scan, keeping only the edges that at least one run needs.
    pairs = materialize(
        (
            sparsify_graph(graph, settings.runs) if settings.mode == APPROX else graph
        ).pairs
    ).rows
    sizes = single_row_df(table.sparkSession).selectExpr(
        f"{observation.get['count']}L AS num_edges"
    )
    return _write_if_requested(
        _with_dataset_name(
            _build_timed_report(Graph(pairs, repeats=True), sizes, settings), dataset
        ),
        output,
    )


def report_datasets(
    folders: DatasetFolders, settings: CountSettings, output: str | None = None
) -> DataFrame:
    """Build a timed report for all datasets at once, skipping any dataset with a malformed line."""
    return _write_if_requested(
        _build_timed_report(*_load_valid_graphs(folders), settings), output
    )


def report_four_cycles(folders: DatasetFolders, output: str | None = None) -> DataFrame:
    """Run :func:`four_cycle_census` on all datasets at once, skipping any dataset with a malformed line."""
    return _write_if_requested(four_cycle_census(*_load_valid_graphs(folders)), output)


def compare_settings(
    table: DataFrame,
    dataset: str,
    settings: Sequence[CountSettings],
    src: str = "src",
    dst: str = "dst",
    output: str | None = None,
) -> DataFrame:
    """Compare ``settings`` on a table with two integer columns, using a shared triangle search and no timing."""
    estimate_fn = partial(run_estimates, Graph.from_edges(table, src, dst))
    report = _build_combined_report(
        estimate_fn, table.agg(expr("count(1) AS num_edges")), settings
    )
    return _write_if_requested(
        _with_dataset_name(report, dataset).withColumn(
            "triangles", col("triangles").cast("double")
        ),
        output,
    )


def report_baskets(
    entries: DataFrame, dataset: str, settings: Sequence[CountSettings]
) -> DataFrame:
    """Compare ``settings`` on the co-purchase graph built from ``basket, line, item`` rows.

    The report also includes ``simple_edges``. All counts are decimals, so large values stay exact.
    """
    graph = BasketGraph.of(entries)
    sizes = union_and_sum(basket_link_count(entries), graph.edge_count())
    return _with_dataset_name(
        _build_combined_report(graph.estimates, sizes, settings), dataset
    )


def time_runs(
    edges: DataFrame,
    settings: Sequence[CountSettings],
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Load a graph once, then execute and time every run of each setting in full, sequentially.

    Returns each ``mode`` and ``run`` with its ``triangles``, its wall-clock ``elapsed_ms``, and
    the ``mean_ms`` of its setting, truncated to whole milliseconds.
    """
    graph = Graph.from_edges(edges, src, dst).stored()
    records = []
    for setting in settings:
        results = [
            (df.first().triangles, elapsed_ms)
            for df, elapsed_ms in _execute_runs_sequentially(graph, setting)
        ]
        mean_ms = int(sum(elapsed_ms for _, elapsed_ms in results) / len(results))
        records += [
            {
                "mode": setting.mode,
                "run": run,
                "triangles": count,
                "elapsed_ms": elapsed_ms,
                "mean_ms": mean_ms,
            }
            for run, (count, elapsed_ms) in enumerate(results, 1)
        ]
    schema = "mode string, run int, triangles bigint, elapsed_ms double, mean_ms bigint"
    return explode_parameters(graph.spark, struct_array(records, schema))


def read_edge_paths(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated files, directories or glob patterns as ``src, dst``, failing on malformed lines."""
    return read_edge_list(spark, *_COMMA_OUTSIDE_BRACES.split(path))


def _load_valid_graphs(folders: DatasetFolders) -> tuple[Graph, DataFrame]:
    """Return the graphs of the datasets with no malformed lines, and each such ``dataset`` with its ``num_edges``."""
    parsed = materialize(
        parse_lines(folders.lines()).select("dataset", "src", "dst")
    ).rows
    valid_datasets = clean_datasets(parsed)
    return (
        Graph.from_edges(valid_datasets.join(parsed, how="left_semi"), by=["dataset"]),
        valid_datasets.rows,
    )


def _build_timed_report(
    graph: Graph, sizes: DataFrame, settings: CountSettings
) -> DataFrame:
    """Execute and time all runs on each graph that has a ``num_edges`` row in ``sizes``.

    Approximate mode evaluates the runs together and reports their median. Exact mode executes them
    sequentially and reports the last result.
    """
    if settings.mode == APPROX:
        estimates, elapsed_ms = _materialize_timed(
            partial(run_estimates, graph, settings.runs, groups=sizes)
        )
        counts = median_estimate(estimates, graph.by).selectExpr(
            *graph.by, "estimate AS triangles"
        )
    else:
        results = list(_execute_runs_sequentially(graph, settings))
        counts = results[-1][0]
        elapsed_ms = sum(run_ms for _, run_ms in results)
    config_cols = [lit(value).alias(name) for name, value in settings.heading.items()]
    mean_ms = expr(f"{int(elapsed_ms / len(settings.runs))}L AS mean_run_ms")
    return union_and_sum(sizes, counts, by=graph.by).select(
        *graph.by, "num_edges", *config_cols, "triangles", mean_ms
    )


def _execute_runs_sequentially(
    graph: Graph, settings: CountSettings
) -> Iterator[tuple[DataFrame, float]]:
    """Yield each run's materialized ``triangles`` count and its elapsed time in milliseconds."""
    count_fn = (
        approx_triangle_count if settings.mode == APPROX else triangle_count_in_colors
    )
    for coloring in settings.runs.colorings:
        counts, elapsed_ms = _materialize_timed(partial(count_fn, graph, coloring))
        yield counts.withColumnRenamed("estimate", "triangles"), elapsed_ms


def _materialize_timed(compute_fn: Callable[[], DataFrame]) -> tuple[DataFrame, float]:
    start_time = time.perf_counter()
    df = materialize(compute_fn()).rows
    return df, (time.perf_counter() - start_time) * 1000


def _build_combined_report(
    estimate_fn: Callable[[Runs], DataFrame],
    sizes: DataFrame,
    settings: Sequence[CountSettings],
) -> DataFrame:
    """Build one report row per setting, including the columns of the single-row ``sizes``.

    Settings with few runs are batched into one ``estimate_fn`` call. Those with many runs are evaluated
    separately, so their colorings are never expanded into a list on the driver. Exact runs all return
    the same count, so they are replaced by one single-color run.
    """
    runs_per_setting = [
        setting.runs if setting.mode == APPROX else Runs([ONE_COLOR])
        for setting in settings
    ]
    estimates = []
    batched_colorings = []
    run_to_setting = []
    for index, runs in enumerate(runs_per_setting):
        if len(runs) > MAX_PLANNED_RUNS:
            estimates.append(
                estimate_fn(runs).select(lit(index).alias("setting"), "estimate")
            )
        else:
            batched_colorings += runs.colorings
            run_to_setting += [{"setting": index}] * len(runs)
    if batched_colorings:
        setting_id = element_at(
            struct_array(run_to_setting, "setting int"), col("run")
        )["setting"].alias("setting")
        estimates.append(
            estimate_fn(Runs(batched_colorings)).select(setting_id, "estimate")
        )

    configs = struct_array(
        [setting.heading for setting in settings],
        "num_colors int, repetitions int, mode string",
    )
    sizes_per_setting = sizes.withColumn(
        "setting", expr(f"explode(sequence(0, {len(settings) - 1}))")
    )
    totals = union_and_sum(
        sizes_per_setting,
        _compute_exact_medians(union_by_name(*estimates)),
        by=["setting"],
    )
    return totals.withColumn("heading", configs[col("setting")]).select(
        *sizes.columns, "heading.*", "triangles"
    )


def _compute_exact_medians(estimates: DataFrame) -> DataFrame:
    """Return each ``setting``'s median as ``triangles``, using a decimal histogram so large integers stay exact."""
    histogram = estimates.groupBy(
        "setting", expr("CAST(estimate AS decimal(38, 0)) AS value")
    ).count()
    window = Window.partitionBy("setting")
    ranks = {
        "last": F.sum("count").over(window.orderBy("value")),
        "runs": F.sum("count").over(window),
    }
    middle_sum = (
        "min(if(2 * last >= runs, value, NULL)) + min(if(2 * last > runs, value, NULL))"
    )
    return (
        histogram.withColumns(ranks)
        .groupBy("setting")
        .agg(expr(f"CAST(({middle_sum}) / 2 AS decimal(38, 1)) triangles"))
    )


def _with_dataset_name(report: DataFrame, dataset: str) -> DataFrame:
    return report.select(lit(dataset).alias("dataset"), "*")


def _write_if_requested(report: DataFrame, output: str | None) -> DataFrame:
    return report if output is None else write_table(report, output)


def _parse_non_negative_arg(name: str, value: int | str) -> int:
    text = str(value)
    if not (text.isascii() and text.isdecimal()):
        raise ValueError(f"{name} must be written in digits, got {value!r}")
    return int(text)
