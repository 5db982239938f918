"""Ingest raw edge files into a clean edge table, with stats that reconcile to the input line count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trigraph.graph import Graph
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable
from trigraph.sources.edge_files import bad_lines, parse_lines
from trigraph.sources.store import Batch, Table, TableStore

EDGES = Table("edges", "dataset string, u bigint, v bigint", key=("dataset",))
QUARANTINE = Table(
    "quarantine",
    "dataset string, file_name string, line_text string, reason string",
    key=("dataset",),
)
INGEST_STATS = Table(
    "accounts",
    "dataset string, total_lines bigint, bad_lines bigint, loops bigint, repeats bigint, edges bigint, "
    "fingerprint decimal(38, 0)",
    key=("dataset",),
)


def ingest_lines(store: TableStore, lines: DataFrame) -> DataFrame:
    """Ingest ``lines`` (``dataset, file_name, line_text``) and return the stats for all stored datasets.

    A previously loaded dataset is overwritten if its lines have changed and skipped otherwise.
    Datasets that aren't in ``lines`` are left unchanged.
    """
    store.run_once(f"load_{store.finished}", _load, lines)
    return read_ingest_stats(store)


def read_ingest_stats(store: TableStore) -> DataFrame:
    """Return line counts per ``dataset``, where ``total_lines = bad_lines + loops + repeats + edges``."""
    return store.read(INGEST_STATS).drop("fingerprint")


def read_ingested_edges(store: TableStore) -> DataFrame:
    """Return the deduplicated edges (``u < v``) of each ``dataset``."""
    return store.read(EDGES)


def read_quarantined_lines(store: TableStore) -> DataFrame:
    """Return each malformed ``line_text`` with its ``dataset``, ``file_name`` and rejection ``reason``."""
    return store.read(QUARANTINE)


def _load(batch: Batch, lines: DataFrame) -> None:
    # Materialize so the files are read only once. Keep raw text only for malformed lines to limit the size.
    parsed = materialize(
        parse_lines(lines).withColumn(
            "line_text", expr("if(src IS NULL, line_text, NULL)")
        )
    ).rows
    changed_datasets = _compute_line_stats(parsed).join(
        batch.store.read(INGEST_STATS),
        ["dataset", "total_lines", "fingerprint"],
        "left_anti",
    )
    changed_datasets = LookupTable(changed_datasets, ["dataset"], load="total_lines")
    if not changed_datasets.size:
        return
    lines_to_load = changed_datasets.join(parsed, how="left_semi")
    batch.write(QUARANTINE, bad_lines(lines_to_load), keys=changed_datasets)
    edges = batch.write(
        EDGES,
        Graph.from_edges(lines_to_load, by=["dataset"]).edges,
        keys=changed_datasets,
    )
    totals = union_and_sum(
        changed_datasets.rows, edges.selectExpr("dataset", "1 AS edges"), by=["dataset"]
    )
    batch.write(
        INGEST_STATS,
        totals.withColumn("repeats", expr("total_lines - bad_lines - loops - edges")),
    )


def _compute_line_stats(parsed: DataFrame) -> DataFrame:
    """Count each dataset's lines and sum their hashes into an order-independent fingerprint."""
    line_stats = parsed.selectExpr(
        "dataset",
        "1 AS total_lines",
        "int(src IS NULL) AS bad_lines",
        "int(src = dst) AS loops",
        "CAST(xxhash64(file_name, src, dst, line_text) AS decimal(28, 0)) AS fingerprint",
    )
    return union_and_sum(line_stats, by=["dataset"])
