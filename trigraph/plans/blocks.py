"""Shuffle integer rows as *messages*, each holding one task's rows for one block in a single compressed value.

A shuffled pair of ids takes several times the bytes of the ids themselves, which adds up in iterative jobs.
Here keys are hash-partitioned into bounded blocks, Spark shuffles the messages, and a *step* function uses NumPy
to transform one block's messages into new ones. Tables needed by every iteration are cogrouped without reshuffling.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trigraph.plans.arrays import (
    Columns,
    run_start_mask,
    factorize,
    argsort_rows,
    xxhash64,
)
from trigraph.plans.limits import TASK_ROWS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MESSAGE_SCHEMA = "block int, sender int, topic string, size bigint, ascending boolean, length bigint, content binary"
_ARROW_TYPES = {"int": "int32", "bigint": "int64"}
# A step holds several arrays per row, so each block gets only a fraction of a task's row limit.
_BLOCKS_PER_TASK = 4
# Smaller blocks don't justify the task overhead, even if cores are idle.
_MIN_BLOCK_ROWS = 100_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions keys into ``count`` blocks, each limited to roughly ``rows`` rows."""

    count: int
    rows: int

    @classmethod
    def of(cls, df: DataFrame, num_rows: int) -> BlockPartitioner:
        """Create a partitioner sized for about ``num_rows`` rows, using the session settings of ``df``."""
        rows_per_block = math.ceil(TASK_ROWS.of(df) / _BLOCKS_PER_TASK)
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism, num_rows // _MIN_BLOCK_ROWS
        )
        return cls(
            max(math.ceil(num_rows / rows_per_block), parallelism, 2), rows_per_block
        )

    def feed(
        self, step: Callable[[Block, np.ndarray], Batches], df: DataFrame
    ) -> DataFrame:
        """Build messages by applying ``step`` to block-sized chunks of the non-null integer columns of ``df``."""

        def process_partition(batches: Batches) -> Batches:
            for columns in _coalesce_chunks(
                (np.array(batch.columns, np.int64) for batch in batches), self.rows
            ):
                yield from step(Block(self, -1, []), columns)

        return df.mapInArrow(process_partition, MESSAGE_SCHEMA)

    def deal(self, df: DataFrame, topic: str, key_columns: int = 1) -> DataFrame:
        """Pack non-null integer rows into messages, using the first ``key_columns`` columns as the partition key."""
        return self.feed(
            lambda block, columns: [
                block.send(topic, block.home(*columns[:key_columns]), *columns)
            ],
            df,
        )

    @staticmethod
    def unpack(
        messages_df: DataFrame, topic: str, column_names: list[str]
    ) -> DataFrame:
        """Decode one topic's messages into rows without shuffling them."""

        def decode_partition(batches: Batches) -> Batches:
            for batch in batches:
                for message in batch.to_pylist():
                    yield pa.record_batch(
                        list(_decompress_rows(message, len(column_names))), column_names
                    )

        return messages_df.filter(col("topic") == topic).mapInArrow(
            decode_partition, ", ".join(f"{name} bigint" for name in column_names)
        )

    def deliver(self, *message_dfs: DataFrame) -> DataFrame:
        """Shuffle messages to their destination blocks."""
        return reduce(DataFrame.union, message_dfs).repartitionById(self.count, "block")

    @contextmanager
    def held(self, *message_dfs: DataFrame) -> Iterator[DataFrame]:
        """Shuffle messages once and cache the result for all jobs inside the ``with`` block."""
        shuffled_df = self.deliver(*message_dfs).sortWithinPartitions("block").persist()
        try:
            # Spark relies on a cache's partitioning only once it is materialized.
            shuffled_df.count()
            yield shuffled_df
        finally:
            shuffled_df.unpersist()

    def run(
        self,
        step: Callable[[Block], Batches],
        shuffled_df: DataFrame,
        schema: str = MESSAGE_SCHEMA,
        stream: str | None = None,
    ) -> DataFrame:
        """Apply ``step`` to each non-empty block. The ``stream`` topic is read lazily to bound memory use."""

        def process_partition(batches: Batches) -> Batches:
            messages = (message for batch in batches for message in batch.to_pylist())
            buffered = []
            for message in messages:
                if message["topic"] == stream:
                    return step(
                        Block(
                            self, message["block"], buffered, chain([message], messages)
                        )
                    )
                buffered.append(message)
            return (
                step(Block(self, buffered[0]["block"], buffered))
                if buffered
                else iter(())
            )

        input_df = (
            shuffled_df.sortWithinPartitions(col("topic") == stream)
            if stream
            else shuffled_df
        )
        return input_df.mapInArrow(process_partition, schema)

    def run_both(
        self,
        step: Callable[[Block], Batches],
        left_df: DataFrame,
        right_df: DataFrame,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup two co-partitioned DataFrames and apply ``step`` to each block, without reshuffling either."""

        def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
            messages = left.to_pylist() + right.to_pylist()
            return pa.Table.from_batches(
                step(Block(self, messages[0]["block"], messages)), _arrow_schema(schema)
            )

        return _cogroup(left_df, right_df, process_cogroup, schema)

    @staticmethod
    def together(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Merge two co-partitioned DataFrames for :meth:`run`, which unlike :meth:`run_both` streams a step's output."""
        return _cogroup(
            left_df,
            right_df,
            lambda left, right: _to_message_table(left.to_pylist() + right.to_pylist()),
            MESSAGE_SCHEMA,
        )


class Block:
    """Context passed to a step for reading the messages of block ``number`` by topic and creating new ones.

    To look up keys, a block deduplicates them with :meth:`distinct` and sends them to their owning blocks with
    :meth:`ask`. The owners :meth:`reply` with values only, which are read in the order of the requested keys.
    This limits skew: even a hot key is requested at most once per block.
    """

    def __init__(
        self,
        partitioner: BlockPartitioner,
        number: int,
        messages: list[dict],
        streamed: Iterable[dict] = (),
    ):
        self.blocks = partitioner
        self.number = number
        self._streamed = streamed
        self._parcels = sorted(messages, key=lambda message: message["sender"])

    def home(self, *keys: np.ndarray) -> np.ndarray:
        """Return the id of the block that owns each key."""
        return xxhash64(*keys) % self.blocks.count

    def read(self, topic: str, num_columns: int) -> np.ndarray:
        """Return a topic's rows as ``num_columns`` columns, ordered by sender."""
        chunks = [
            _decompress_rows(message, num_columns)
            for message in self._parcels
            if message["topic"] == topic
        ]
        return (
            chunks[0]
            if len(chunks) == 1
            else np.hstack([np.empty((num_columns, 0), np.int64), *chunks])
        )

    def stream(self, num_columns: int) -> Iterator[np.ndarray]:
        """Iterate over the streamed topic in roughly block-sized chunks of ``num_columns`` columns."""
        return _coalesce_chunks(
            (_decompress_rows(message, num_columns) for message in self._streamed),
            self.blocks.rows,
        )

    def senders(self, topic: str) -> np.ndarray:
        """Return the id of the block that sent each row of a topic."""
        sender_counts = [
            (message["sender"], message["size"])
            for message in self._parcels
            if message["topic"] == topic
        ]
        return np.repeat(*np.array(sender_counts, np.int64).reshape(-1, 2).T)

    def distinct(self, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys as columns, sorted by owning block, and each input row's index into them."""
        first_indices, codes = factorize(*keys)
        order = argsort_rows(self.home(*(column[first_indices] for column in keys)))
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            np.stack([column[first_indices[order]] for column in keys]),
            inverse_order[codes],
        )

    def ask(self, topic: str, keys: Columns, *values: np.ndarray) -> pa.RecordBatch:
        """Send keys from :meth:`distinct`, along with any ``values``, to their owning blocks."""
        return self.send_in_order(
            topic, self.home(*keys), *keys, *values, ascending=True
        )

    def reply(
        self, request_topic: str, topic: str, *values: np.ndarray
    ) -> pa.RecordBatch:
        """Send a response to the sender of each row in ``request_topic``."""
        return self.send_in_order(topic, self.senders(request_topic), *values)

    def keep(
        self, topic: str, *columns: np.ndarray, ascending: bool = False
    ) -> pa.RecordBatch:
        """Pack rows into a message addressed to this block."""
        return self.send_in_order(
            topic, np.full(len(columns[0]), self.number), *columns, ascending=ascending
        )

    def send(
        self, topic: str, destinations: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Pack rows into one message per destination block, each sorted by the first column."""
        order = argsort_rows(destinations, columns[0])
        return self.send_in_order(
            topic,
            destinations[order],
            *(column[order] for column in columns),
            ascending=True,
        )

    def send_in_order(
        self,
        topic: str,
        destinations: np.ndarray,
        *columns: np.ndarray,
        ascending: bool = False,
    ) -> pa.RecordBatch:
        """Pack rows already sorted by destination. Set ``ascending`` to delta-encode a mostly sorted first column."""
        rows = np.stack(columns, dtype=np.int64)
        starts = np.flatnonzero(run_start_mask(destinations)).tolist()
        messages = [
            {
                "block": int(destinations[start]),
                "sender": self.number,
                "topic": topic,
                **_compress_rows(rows[:, start:end], ascending),
            }
            for start, end in zip(starts, [*starts[1:], len(destinations)])
        ]
        return pa.RecordBatch.from_pylist(messages, _arrow_schema(MESSAGE_SCHEMA))


def _cogroup(
    left_df: DataFrame, right_df: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    # Fresh column ids avoid ambiguous references when one side is derived from the other.
    left, right = (df.toDF(*df.columns).groupBy("block") for df in (left_df, right_df))
    return left.cogroup(right).applyInArrow(func, schema)


def _to_message_table(messages: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(messages, _arrow_schema(MESSAGE_SCHEMA))


def _arrow_schema(schema: str) -> pa.Schema:
    return pa.schema(
        [
            (name, _ARROW_TYPES.get(type_name, type_name))
            for name, type_name in map(str.split, schema.split(","))
        ]
    )


def _coalesce_chunks(
    chunks: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += chunk.shape[1]
        if buffered_rows >= target_rows:
            yield np.hstack(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield np.hstack(buffer)


def _compress_rows(rows: np.ndarray, ascending: bool) -> dict:
    """Compress rows with zstd after run-length, optional delta, zigzag and byte-shuffle encoding to create long zero runs."""
    change_mask = np.ones(rows.shape, bool)
    change_mask[:, 1:] = rows[:, 1:] != rows[:, :-1]
    values = rows[change_mask]
    if ascending:
        keys = values[: np.count_nonzero(change_mask[0])]
        keys[1:] = keys[1:] - keys[:-1]
    byte_planes = (values << 1 ^ values >> 63).view(np.uint8).reshape(-1, 8).T
    content = (
        np.packbits(change_mask).tobytes() + np.ascontiguousarray(byte_planes).tobytes()
    )
    compressed = pa.compress(content, "zstd", asbytes=True)
    return {
        "size": rows.shape[1],
        "ascending": ascending,
        "length": len(content),
        "content": compressed,
    }


def _decompress_rows(message: dict, num_columns: int) -> np.ndarray:
    content = pa.decompress(message["content"], message["length"], "zstd")
    num_cells = num_columns * message["size"]
    content = np.frombuffer(content, np.uint8)
    change_mask = np.unpackbits(content, count=num_cells)
    zigzag_values = (
        content[(num_cells + 7) // 8 :].reshape(8, -1).T.ravel().view(np.uint64)
    )
    values = (zigzag_values >> 1).view(np.int64) ^ -(zigzag_values & 1).view(np.int64)
    if message["ascending"]:
        keys = values[: np.count_nonzero(change_mask[: message["size"]])]
        keys[:] = np.cumsum(keys)
    change_mask[0] = 0
    return values[change_mask.astype(np.int64).cumsum()].reshape(num_columns, -1)
