"""Stable, weighted sharding with rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard gets a hash score for a record's key, scaled by the shard's weight, and the record goes to the
highest-scoring shard (Schindelhauer and Schomaker, 2005). Scores don't depend on other shards, so adding a
shard or raising its weight only moves records to that shard, and removing one moves only its own records.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    left,
    length,
    lit,
    log,
    regexp_extract,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from trigraph.functions.literals import struct_array
from trigraph.plans.aggregates import count_by
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable

_HASH_BLOCK_BITS = 12
_STRETCH_ROWS = 1 << 16


@dataclass(frozen=True, eq=False)
class SlotOrder:
    """Sort order within a shard: by ``block``, then by ``rank``. Each block fits in a single task."""

    block: Column
    rank: Column

    @classmethod
    def shuffled(cls, *columns: str) -> SlotOrder:
        """Return a deterministic pseudorandom order from a hash of ``columns``, which should be nearly unique."""
        row_hash = xxhash64(*columns)
        return cls(
            shiftright(row_hash, 64 - _HASH_BLOCK_BITS),
            struct(row_hash.alias("draw"), struct(*columns)),
        )

    @classmethod
    def as_stored(cls, df: DataFrame) -> SlotOrder:
        """Return the file and row order of ``df``, which must be read from a Parquet table.

        Within a directory, files are sorted by part number, then name length, then name. Spark pads
        part numbers to only five digits, so sorting by name alone would misorder larger part numbers.
        """
        metadata = df.metadataColumn("_metadata")
        path = metadata["file_path"]
        file_name = metadata["file_name"]
        row_index = metadata["row_index"]
        block = struct(
            left(path, length(path) - length(file_name)).alias("folder"),
            coalesce(
                regexp_extract(file_name, "^part-([0-9]+)", 1).try_cast("bigint"),
                lit(-1),
            ).alias("part"),
            length(file_name).alias("length"),
            file_name.alias("name"),
            floor(row_index / _STRETCH_ROWS).alias("stretch"),
        )
        return cls(block, row_index)


def rendezvous_shard(key: Column, shards: int | Mapping[int, float]) -> Column:
    """Return the shard id for ``key``.

    ``shards`` is a mapping of shard id to weight, or a count of equally weighted shards numbered from 0.
    Keys are cast to string before hashing, so their type doesn't matter. Null is a valid key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("expected at least one shard, and positive finite weights")

    def score_shard(shard: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard["number"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (log(uniform) / shard["weight"]).alias("draw"),
            shard["number"].alias("number"),
        )

    shard_specs = [
        {"number": shard_id, "weight": float(weight)}
        for shard_id, weight in weights.items()
    ]
    return array_max(
        transform(struct_array(shard_specs, "number int, weight double"), score_shard)
    )["number"]


def assign_shards(
    df: DataFrame,
    shards: int | Mapping[int, float],
    key: str = "doc_id",
    order: SlotOrder | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard. The result is sorted by both.

    Slots follow ``order``, which defaults to a pseudorandom order of the keys. Block sizes are computed
    from the keys alone, so the full records are shuffled only once and no task processes a whole shard.

    Rows with equal keys, including null, go to the same shard and by default get adjacent slots. All
    other columns, including texts of any length, pass through unchanged, but an existing ``shard`` or
    ``slot`` column is replaced. Empty input returns no rows.
    """
    slot_order = order or SlotOrder.shuffled(key)
    payload_columns = df.drop("shard", "slot").columns
    sharded_df = df.select(
        struct(*(f"`{name.replace('`', '``')}`" for name in payload_columns)).alias(
            "record"
        ),
        rendezvous_shard(col(key), shards).alias("shard"),
        slot_order.block.alias("block"),
        slot_order.rank.alias("rank"),
    )
    if order is None:
        sharded_df = _split_hot_keys(sharded_df)
    block_keys = ["shard", "block"]
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - col(
        "rows"
    )
    block_offsets = LookupTable(
        count_by(sharded_df, block_keys, "rows").withColumn("first_slot", first_slot),
        block_keys,
        load="rows",
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy(*block_keys).orderBy("rank"))
        - 1
    )
    return (
        block_offsets.join(sharded_df)
        .repartitionByRange(*block_keys)
        .select("record.*", "shard", slot.alias("slot"))
    )


def assign_shards_in_order(
    df: DataFrame, shards: int | Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Like :func:`assign_shards`, but preserve the input order within each shard.

    Input read from a Parquet table uses its file and row order. Any other input is materialized first.
    """
    try:
        order = SlotOrder.as_stored(df)
    except AnalysisException:
        df = materialize(df).rows
        order = SlotOrder.as_stored(df)
    return assign_shards(df, shards, key, order)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as a new Parquet table, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _split_hot_keys(sharded_df: DataFrame) -> DataFrame:
    """Split each hot key's rows into dedicated blocks of bounded size, preserving key order."""
    hot_keys = (
        sharded_df.groupBy("block", "rank.draw")
        .count()
        .filter(col("count") > _STRETCH_ROWS)
    )
    skewed_blocks = LookupTable(
        hot_keys.groupBy("block").agg(collect_list("draw").alias("cuts")), ["block"]
    )
    if not skewed_blocks.size:
        return sharded_df

    def split_blocks(df: DataFrame, salt_expr: str) -> DataFrame:
        segment_expr = "aggregate(coalesce(cuts, array()), 0, (n, cut) -> n + int(cut <= rank.draw) + int(cut < rank.draw))"
        return df.withColumn(
            "block",
            expr(f"struct(block, {segment_expr} AS piece, {salt_expr} AS stretch)"),
        ).drop("cuts")

    # Generated row ids can change when a task is retried, so materialize the salted rows before using them.
    sharded_df = skewed_blocks.join(sharded_df, how="left")
    is_hot_key = expr("array_contains(cuts, rank.draw) IS TRUE")
    salted = materialize(
        split_blocks(
            sharded_df.filter(is_hot_key),
            f"monotonically_increasing_id() DIV {_STRETCH_ROWS}",
        )
    )
    return split_blocks(sharded_df.filter(~is_hot_key), "0L").union(salted.rows)
