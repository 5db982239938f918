"""Parquet tables with atomic, exactly-once batch updates.

A table is a plain Parquet directory, partitioned by the ``_batch`` that wrote each row and, if it has a
key, by the key's hash ``_bucket``. A batch uses a join to rewrite the affected buckets into its own
partition (copy-on-write). It then publishes one small commit marker recording which batches hold the
current rows, and readers turn that marker into a partition filter. Readers therefore see all of a
batch's writes or none, and an interrupted batch is safe to retry. A store supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit
from pyspark.sql.types import StructType

from trigraph import filesystem
from trigraph.plans.limits import BUCKET_ROWS
from trigraph.plans.scratch import scratch_scope
from trigraph.plans.sieve import split_by_candidate_keys
from trigraph.plans.skew import HotKeys, LookupTable

# Limits the commit marker size and the bucket IDs collected to the driver. Larger tables get larger buckets.
MAX_BUCKETS = 1 << 16
# A large upsert adds a file to each bucket, so compact the buckets once per this many batches.
_COMPACTION_INTERVAL = 8


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: Directory name within the store.
        schema: DDL schema string, such as ``u bigint, v bigint``.
        key: If set, writes are upserts that replace all existing rows with the same key. Otherwise they append.
        live: Optional SQL predicate. Rows that fail it are tombstones: they delete their key and aren't stored.
        bucket_by: SQL expressions over key columns, hashed to assign a row's bucket. Defaults to the key.
        partition_by: Low-cardinality partition columns, for tables without a key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    live: str | None = None
    bucket_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def bucket(self, num_buckets: int) -> Column:
        """Return an expression that assigns each row to one of ``num_buckets`` hash buckets."""
        hash_args = ", ".join(self.bucket_by or self.key)
        return (
            expr(f"int(pmod(xxhash64({hash_args}), {num_buckets}))")
            if num_buckets > 1
            else lit(0)
        )

    def buckets_of(self, df: DataFrame, num_buckets: int) -> set[int]:
        """Return the distinct bucket IDs of the rows in ``df``."""
        if num_buckets <= 1:
            return {0}
        return {
            bucket
            for (bucket,) in self.typed(df)
            .select(self.bucket(num_buckets))
            .distinct()
            .collect()
        }

    def typed(self, df: DataFrame, every_column: bool = False) -> DataFrame:
        """Select and cast columns to match the table schema, skipping missing ones unless ``every_column`` is set."""
        columns = [
            column
            for column in StructType.fromDDL(self.schema)
            if every_column or column.name in df.columns
        ]
        return df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in columns
            )
        )


@dataclass(frozen=True)
class _TableVersion:
    """The batches holding a table's current rows: ``first`` to ``last``, or one per bucket in ``writers``.

    ``rows`` is an upper bound on the row count.
    """

    first: int
    last: int
    rows: int
    writers: list[int] = field(default_factory=list)

    def uses(self, batch_id: int) -> bool:
        return (
            batch_id in self.writers
            if self.writers
            else self.first <= batch_id <= self.last
        )


class TableStore:
    """One job's tables under the directory ``root``. ``finished`` is the number of committed batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Commit markers are numbered consecutively, so exponential search finds the latest without a listing.
        upper_bound = 1
        while self._has_marker(upper_bound - 1):
            upper_bound *= 2
        self.finished = bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_id: not self._has_marker(batch_id),
        )
        marker_path = f"{root}/commits/{self.finished - 1}.json"
        marker = (
            json.loads(filesystem.read_text(spark, marker_path))
            if self.finished
            else {"name": None, "tables": {}}
        )
        self._last_name = marker["name"]
        self._versions = {
            name: _TableVersion(**version) for name, version in marker["tables"].items()
        }
        self._written_here: set[tuple[str, int]] = set()

    def has_finished(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return name == self._last_name or filesystem.exists(
            self.spark, f"{self.root}/finished/{quote(name, '')}"
        )

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch; empty if nothing has been written yet.

        If given, ``matching`` filters the table with a semi join on all of its columns. These must be
        key columns that determine the bucket, and only the matching buckets are scanned. The result
        remains valid until two more batches have been committed.
        """
        version = self._versions.get(table.name)
        df = self._near(table, version, matching)
        if matching is None:
            return df
        if version is None or version.rows <= BUCKET_ROWS.within(self.spark):
            return df.join(matching.distinct(), matching.columns, "left_semi")
        keys = table.typed(matching).distinct()
        return split_by_candidate_keys(df, keys, matching.count())[0].join(
            keys, matching.columns
        )

    def run_once(
        self, name: str, write_fn: Callable[..., object], *args: object
    ) -> None:
        """Call ``write_fn(batch, *args)`` and commit its writes, unless batch ``name`` is already committed."""
        if self.has_finished(name):
            return
        if self._has_marker(self.finished):
            raise FileExistsError(
                f"another writer has changed {self.root} since it was opened"
            )
        batch = Batch(self, dict(self._versions))
        with scratch_scope():
            write_fn(batch, *args)
        finished_dir = f"{self.root}/finished"
        previous_name = quote(self._last_name or "", "")
        if previous_name and not filesystem.exists(
            self.spark, f"{finished_dir}/{previous_name}"
        ):
            filesystem.publish_text(self.spark, finished_dir, previous_name, "")
        marker = {
            "name": name,
            "tables": {
                table: asdict(version) for table, version in batch.versions.items()
            },
        }
        filesystem.publish_text(
            self.spark,
            f"{self.root}/commits",
            f"{self.finished}.json",
            json.dumps(marker),
        )
        stale_partitions = {
            (table, batch_id)
            for table, batch_id in self._written_here
            if not self._versions[table].uses(batch_id)
        }
        self._written_here = self._written_here - stale_partitions | {
            (table, self.finished) for table in batch.written
        }
        self.finished, self._last_name, self._versions = (
            self.finished + 1,
            name,
            batch.versions,
        )
        for table, batch_id in stale_partitions:
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self.spark, f"{self.root}/{table}/_batch={batch_id}"
            )
            fs.delete(hadoop_path, True)

    def _has_marker(self, batch_id: int) -> bool:
        return filesystem.exists(self.spark, f"{self.root}/commits/{batch_id}.json")

    def _near(
        self, table: Table, version: _TableVersion | None, keys_df: DataFrame | None
    ) -> DataFrame:
        full_scan = version is None or keys_df is None
        return self._scan(
            table,
            version,
            None if full_scan else table.buckets_of(keys_df, len(version.writers)),
        )

    def _scan(
        self,
        table: Table,
        version: _TableVersion | None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], table.schema).limit(0)
        if table.key:
            batch_ids = [
                batch_id if buckets is None or i in buckets else None
                for i, batch_id in enumerate(version.writers)
            ]
            is_current = col("_batch") == get(
                from_json(lit(json.dumps(batch_ids)), "array<int>"), "_bucket"
            )
        else:
            is_current = col("_batch").between(version.first, version.last)
        df = self.spark.read.schema(f"{table.schema}, _batch int, _bucket int").parquet(
            f"{self.root}/{table.name}"
        )
        return table.typed(df.filter(is_current))


@dataclass
class Batch:
    """The pending writes of one batch, at most one per table. Store readers don't see them until the commit."""

    store: TableStore
    versions: dict[str, _TableVersion]
    written: set[str] = field(default_factory=set)

    def write(
        self, table: Table, df: DataFrame, keys: LookupTable | None = None
    ) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the rows as stored.

        ``keys`` lists the keys whose existing rows are removed, when that is a superset of the keys in ``df``.
        """
        previous = self.versions.get(table.name)
        if not table.key:
            self.versions[table.name] = appended = self._save(table, df)
            if previous:
                self.versions[table.name] = _TableVersion(
                    previous.first, appended.last, previous.rows + appended.rows
                )
            return self.store._scan(table, appended)
        updates = LookupTable(table.typed(df, every_column=True), table.key)
        if previous and (keys or updates).size:
            self.versions[table.name] = self._upsert(
                table, previous, updates, keys or updates
            )
        elif updates.size:
            self.versions[table.name] = self._save(
                table, updates.rows, self._buckets_for(updates.size)
            )
        return updates.rows

    def replace(self, table: Table, df: DataFrame, size: int = 0) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored.

        ``size`` is the estimated row count. Without it, a keyed table is split into buckets on its first upsert.
        """
        self.versions[table.name] = self._save(
            table, df, self._buckets_for(size) if table.key else 0
        )
        return self.read(table)

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table, including this batch's uncommitted writes. ``near`` prunes the scan to its rows' buckets."""
        return self.store._near(table, self.versions.get(table.name), near)

    def stored_rows(self, table: Table) -> int:
        """Return an upper bound on the row count of a table that has been written; exact after :meth:`replace`."""
        return self.versions[table.name].rows

    def _upsert(
        self,
        table: Table,
        previous: _TableVersion,
        updates: LookupTable,
        keys: LookupTable,
    ) -> _TableVersion:
        """Rewrite the buckets containing ``keys``, or rebucket the whole table if it needs more buckets."""
        num_buckets = max(
            len(previous.writers), self._buckets_for(previous.rows + updates.size)
        )
        affected_buckets = (
            table.buckets_of(keys.rows, num_buckets)
            if num_buckets == len(previous.writers)
            else range(num_buckets)
        )
        existing_df = self.store._scan(table, previous, affected_buckets)
        bucketed_df = None
        if keys.fits_broadcast:
            unmatched_df = keys.join(existing_df, how="left_anti")
        else:
            candidates_df, bucketed_df = split_by_candidate_keys(
                existing_df, table.typed(keys.rows.select(*keys.key)), keys.size
            )
            replaced_keys = keys.view(
                lambda df: df.selectExpr(*keys.key, "true AS _replaced")
            )
            unmatched_df = replaced_keys.join(
                candidates_df,
                how="left",
                hot=HotKeys() if keys.key == table.key else None,
            )
            unmatched_df = unmatched_df.filter("_replaced IS NULL").drop("_replaced")
            if (
                num_buckets != len(previous.writers)
                or self.store.finished % _COMPACTION_INTERVAL == 0
            ):
                unmatched_df = unmatched_df.unionByName(bucketed_df)
                bucketed_df = None
        new_version = self._save(
            table, unmatched_df.unionByName(updates.rows), num_buckets, bucketed_df
        )
        if len(affected_buckets) == num_buckets:
            return new_version
        batch_ids = [
            new_version.last if i in affected_buckets else batch_id
            for i, batch_id in enumerate(previous.writers)
        ]
        return _TableVersion(
            previous.first, new_version.last, previous.rows + updates.size, batch_ids
        )

    def _buckets_for(self, size: int) -> int:
        return min(
            1
            << (max(size - 1, 0) // BUCKET_ROWS.within(self.store.spark)).bit_length(),
            MAX_BUCKETS,
        )

    def _save(
        self,
        table: Table,
        df: DataFrame,
        num_buckets: int = 0,
        bucketed_df: DataFrame | None = None,
    ) -> _TableVersion:
        """Write this batch's partition and return a table version that references only that partition.

        ``bucketed_df`` holds additional rows read from the table's existing buckets, which need no shuffle.
        """
        if table.name in self.written:
            raise ValueError(f"a batch can write {table.name} only once")
        spark = self.store.spark
        batch_id = self.store.finished
        table_dir = f"{self.store.root}/{table.name}"
        if filesystem.exists(spark, partition_dir := f"{table_dir}/_batch={batch_id}"):
            filesystem.rename(
                spark, partition_dir, f"{table_dir}/_stopped-{uuid4().hex}"
            )
        df = table.typed(df, every_column=True).filter(table.live or "true")
        partition_cols = table.partition_by
        if num_buckets:
            df = df.withColumn("_bucket", table.bucket(num_buckets))
            partition_cols = ["_bucket"]
        # Rebalancing splits a hot key's bucket across several tasks.
        df = df.hint("rebalance", "_bucket") if num_buckets > 1 else df
        observation = Observation()
        if bucketed_df is not None:
            df = df.unionByName(
                bucketed_df.withColumn("_bucket", table.bucket(num_buckets))
            )
        writer = df.observe(observation, expr("count(1) AS rows")).write
        writer.parquet(partition_dir, partitionBy=partition_cols, compression="zstd")
        self.written.add(table.name)
        return _TableVersion(
            batch_id, batch_id, observation.get["rows"], [batch_id] * num_buckets
        )
