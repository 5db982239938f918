"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates the lineage, survives executor loss and gives the optimizer accurate
size statistics. Each application creates its own subdirectory, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from trigraph.filesystem import resolve_hadoop_path

_application_folders: dict[tuple[str, str], str] = {}
_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may only be unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_local_temp_dir().name}"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a private temporary directory that is removed when this process exits."""
    return tempfile.TemporaryDirectory(prefix="trigraph-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    root = shared_root(spark)
    app_key = (spark.sparkContext.applicationId, root)
    if app_key not in _application_folders:
        app_dir = f"{root}/trigraph-{uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[app_key] = app_dir
    return f"{_application_folders[app_key]}/{prefix}-{uuid4().hex}"


@dataclass(frozen=True, eq=False)
class ScratchTable:
    """A table written by :func:`materialize`, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: Mapping[str, Any]
    _path: str

    def read_with(self, spark: SparkSession) -> DataFrame:
        """Read the table from another session of this application."""
        return spark.read.schema(self.rows.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files. DataFrames that read the table can't be evaluated afterwards."""
        fs, hadoop_path = resolve_hadoop_path(self.rows.sparkSession, self._path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, **metrics: Column) -> ScratchTable:
    """Write ``df`` to a scratch table, computing its row count and the ``metrics`` aggregates in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    observation = Observation()
    aggregates = [value.alias(name) for name, value in metrics.items()]
    writer = df.observe(observation, expr("count(1) AS _count"), *aggregates).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    observed = observation.get
    table = ScratchTable(
        spark.read.schema(df.schema).parquet(path), observed["_count"], observed, path
    )
    if scope := _current_scope.get():
        scope.tables.append(table)
    return table


@dataclass
class ScratchScope:
    """Tracks the tables to delete when a :func:`scratch_scope` exits."""

    outer: ScratchScope | None
    tables: list[ScratchTable] = field(default_factory=list)

    def keep(self, table: ScratchTable) -> None:
        """Exclude a table from this scope's cleanup and move it to the enclosing scope, if any."""
        self.tables.remove(table)
        if self.outer:
            self.outer.tables.append(table)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the tables materialized inside the block on exit, so they don't accumulate in long jobs."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.tables:
            table.discard()
