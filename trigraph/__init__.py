"""Triangle counting and triangle-based analytics for very large undirected graphs, on Spark."""

from trigraph.functions.coloring import (
    LinearColoring,
    MixedColoring,
    Runs,
    draw_linear_runs,
    draw_mixed_runs,
)
from trigraph.graph import Graph
from trigraph.jobs.report import CountSettings, report_edge_files, report_table
from trigraph.operators.estimates import (
    approx_triangle_count,
    median_estimate,
    run_estimates,
)
from trigraph.operators.triangles import triangle_count, triangles
from trigraph.sources.edge_files import export_edge_list, read_edge_list
from trigraph.sources.store import TableStore

__all__ = [
    "CountSettings",
    "Graph",
    "LinearColoring",
    "MixedColoring",
    "Runs",
    "TableStore",
    "approx_triangle_count",
    "draw_linear_runs",
    "draw_mixed_runs",
    "export_edge_list",
    "median_estimate",
    "read_edge_list",
    "report_edge_files",
    "report_table",
    "run_estimates",
    "triangle_count",
    "triangles",
]
