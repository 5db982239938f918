"""Write a stream to a table store with exactly-once semantics.

A new edge forms triangles with edges under other keys, which per-key streaming state can't access.
These jobs therefore keep their state in tables and join each micro-batch against them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trigraph.operators.changes import arrival_batches
from trigraph.plans.scratch import materialize
from trigraph.sources.store import Batch, TableStore
from trigraph.sources.tables import SCHEMAS


def read_change_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in ``input_dir`` as a stream of edge changes."""
    reader = spark.readStream.schema(SCHEMAS["edge_changes"])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in the same store.

    Spark replays the last micro-batch after a restart. The store tracks committed batches,
    so input is neither lost nor duplicated.
    """

    def __init__(self, store: TableStore):
        self.store = store

    def initialize(self, batch: Batch) -> None:
        """Write the initial state. By default all tables start empty."""

    @abstractmethod
    def update(self, batch: Batch, batch_df: DataFrame) -> None:
        """Update the state tables from the micro-batch ``batch_df``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        self.store.run_once("base", self.initialize)
        checkpoint_dir = f"{self.store.root}/checkpoint"
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", checkpoint_dir
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def replay(
        self, changes: DataFrame, input_dir: str, batch_days: int = 1
    ) -> DataFrame:
        """Backfill from an archived change log by writing it to ``input_dir`` in arrival order."""
        self.store.run_once("base", self.initialize)
        for _, batch_df in arrival_batches(changes, batch_days):
            batch_df.write.mode("append").parquet(input_dir)
            self.catch_up(read_change_stream(self.store.spark, input_dir))
        return self.result()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, skipping it if it is already committed."""

        def write_batch(batch: Batch) -> None:
            # Materialize so the source is read once and joins against state are planned with the actual batch size.
            self.update(batch, materialize(batch_df).read_with(self.store.spark))

        self.store.run_once(f"stream_{batch_id}", write_batch)
