"""Command-line interface, run with ``python -m trigraph COMMAND ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trigraph.functions.coloring import draw_linear_runs
from trigraph.graph import Graph
from trigraph.jobs.color_units import count_files_in_units
from trigraph.jobs.ingest import ingest_lines
from trigraph.jobs.report import (
    MODES,
    CountSettings,
    read_edge_paths,
    report_edge_files,
    report_table,
    time_runs,
)
from trigraph.operators.four_cycles import four_cycle_census
from trigraph.operators.rewiring import triangle_significance
from trigraph.queries import (
    changes,
    clustering,
    cohesion,
    counting,
    estimates,
    files,
    models,
    reports,
    streams,
)
from trigraph.session import build_session
from trigraph.sources.edge_files import DatasetFolders, export_edge_list
from trigraph.sources.store import TableStore
from trigraph.sources.tables import write_table


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`trigraph.queries`, keyed by name."""
    return {
        name: job
        for module in (
            reports,
            files,
            counting,
            estimates,
            clustering,
            changes,
            streams,
            cohesion,
            models,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Invalid arguments are rejected before Spark starts."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        if "C" in arguments:
            modes = [arguments.F] if "F" in arguments else MODES
            arguments.settings = [
                CountSettings.of(arguments.C, arguments.R, mode, seed=arguments.seed)
                for mode in modes
            ]
        if "colors" in arguments:
            (arguments.coloring,) = draw_linear_runs(
                arguments.colors, 1, arguments.seed
            ).colorings
    except ValueError as error:
        parser.error(str(error))
    arguments.command(arguments)


def _count(arguments: argparse.Namespace) -> None:
    """Count the triangles in edge list files."""
    _print_report(
        report_edge_files(
            build_session(), *arguments.settings, arguments.path, arguments.output
        )
    )


def _count_table(arguments: argparse.Namespace) -> None:
    """Count the triangles in a Parquet table with two integer columns."""
    edges_df = build_session().read.parquet(arguments.path)
    endpoint_cols = arguments.src, arguments.dst
    _print_report(
        report_table(
            edges_df,
            arguments.path,
            *arguments.settings,
            *endpoint_cols,
            output=arguments.output,
        )
    )


def _count_units(arguments: argparse.Namespace) -> None:
    """Count the triangles in edge list files exactly, partitioned by color triple into work units of bounded size."""
    _print_report(
        count_files_in_units(
            build_session(), arguments.path, arguments.coloring, arguments.budget
        )
    )


def _count_cycles(arguments: argparse.Namespace) -> None:
    """Count the 4-cycles in edge list files."""
    _print_report(
        four_cycle_census(
            Graph.from_edges(read_edge_paths(build_session(), arguments.path))
        )
    )


def _significance(arguments: argparse.Namespace) -> None:
    """Compare the triangle count of a Parquet table against random graphs with the same degree sequence."""
    graph = Graph.from_edges(
        build_session().read.parquet(arguments.path), arguments.src, arguments.dst
    )
    triangle_significance(graph, arguments.runs, arguments.seed).orderBy("run").show(
        arguments.runs
    )


def _time(arguments: argparse.Namespace) -> None:
    """Time each run of the approximate and exact modes on edge list files."""
    timings_df = time_runs(
        read_edge_paths(build_session(), arguments.path), arguments.settings
    )
    timings_df.show(sum(len(settings.runs) for settings in arguments.settings))


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest edge list files, one folder per dataset, into a table store."""
    spark = build_session()
    ingest_lines(
        TableStore(spark, arguments.store),
        DatasetFolders(spark, arguments.path).lines(),
    ).show(truncate=False)


def _export(arguments: argparse.Namespace) -> None:
    """Export a Parquet table as cleaned edge list files."""
    graph = Graph.from_edges(
        build_session().read.parquet(arguments.path), arguments.src, arguments.dst
    )
    export_edge_list(graph, arguments.target)


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of tables."""
    result_df = get_builtin_jobs()[arguments.job](build_session(), arguments.path)
    (write_table(result_df, arguments.output) if arguments.output else result_df).show()


def _list(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in get_builtin_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _print_report(report_df: DataFrame) -> None:
    for name, value in report_df.first().asDict().items():
        print(f"{name} = {value}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trigraph", description="Count and analyze triangles in large graphs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    count = add_command("count", _count)
    count_table = add_command("count-table", _count_table)
    ingest = add_command("ingest", _ingest)
    export = add_command("export", _export)
    run = add_command("run", _run)
    count_units = add_command("count-units", _count_units)
    timing = add_command("time", _time)
    count_cycles = add_command("count-cycles", _count_cycles)
    significance = add_command("significance", _significance)
    add_command("list", _list)

    for command_parser in (count, count_table, timing):
        command_parser.add_argument("C", help="number of colors, 1 to 8191")
        command_parser.add_argument("R", help="number of repetitions")
    for command_parser in (count, count_table):
        command_parser.add_argument(
            "F", help="0 for the median estimate, 1 for the exact count"
        )
    for command_parser in (count, count_table, timing, count_units):
        command_parser.add_argument(
            "--seed", type=int, help="makes the drawn colorings repeatable"
        )
    size_group = count_units.add_mutually_exclusive_group()
    size_group.add_argument(
        "--budget",
        type=int,
        help="the most edges in a unit; picks the number of colors",
    )
    size_group.add_argument(
        "--colors", type=int, default=1, help="the number of colors"
    )
    significance.add_argument(
        "--runs", type=int, default=5, help="the number of random graphs"
    )
    significance.add_argument(
        "--seed", type=int, default=0, help="picks the random graphs"
    )
    run.add_argument(
        "job",
        choices=get_builtin_jobs(),
        metavar="job",
        help="a name from the list command",
    )
    for command_parser in (
        count,
        count_table,
        count_units,
        count_cycles,
        significance,
        timing,
        ingest,
        export,
        run,
    ):
        command_parser.add_argument(
            "path", help="the input, on any file system that Spark can read"
        )
    for command_parser in (count_table, significance, export):
        command_parser.add_argument(
            "--src", default="src", help="first endpoint column"
        )
        command_parser.add_argument(
            "--dst", default="dst", help="second endpoint column"
        )
    for command_parser in (count, count_table, run):
        command_parser.add_argument(
            "--output", help="a new folder to store the result in, as Parquet"
        )
    ingest.add_argument(
        "store", help="folder of the edge, quarantine and account tables"
    )
    export.add_argument("target", help="folder to publish as")
    return parser
