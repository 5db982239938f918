"""Low-cost message-passing rounds of the level iteration, for groups that don't fit in one block.

Items are hash-partitioned once into size-bounded blocks, with one row per item and group, and the blocks
are never reshuffled. A row's ``cap`` is the lowest known level in its group. In each round, a block lowers
the levels of items with too few groups left and notifies their partners' blocks, so only level updates and
compressed caps are shuffled. Any two blocks sort their shared edges identically, so messages identify an
edge by its position in that order.

An update propagates one edge per round. Iteration stops when no level changes, or when convergence
stalls, as on a long chain. Until then, a hub (an item that would fill a block by itself) is treated as
having an unbounded level.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, when

from trigraph.operators._blocks import h_index, map_blocks
from trigraph.plans.aggregates import count_by
from trigraph.plans.limits import TASK_ROWS
from trigraph.plans.scratch import ScratchTable, materialize
from trigraph.plans.skew import LookupTable, estimate_key_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNBOUNDED = 2**31 - 1
# Bounds both the query plan depth and the amount of recomputation after an executor is lost.
_ROUNDS_PER_CHECKPOINT = 4
# Stop early if the number of level updates hasn't halved within this many checkpoints.
_MAX_STALLED_ROUNDS = 8
# A block passes its own caps to the next round in a state row with a null sender.
_MESSAGE_SCHEMA = (
    "block int, sender int, gaps binary, caps binary, fell_from binary, fallen int"
)
_MESSAGE_FIELDS = [
    (name, "int32" if dtype == "int" else dtype)
    for name, dtype in map(str.split, _MESSAGE_SCHEMA.split(","))
]


@contextmanager
def lowered_levels(groups: DataFrame, count: int, floor: int) -> Iterator[DataFrame]:
    """Yield each ``item`` with its ``size`` and its level before (``level``) and after (``settled``) the last round.

    ``count`` is the number of groups. With a non-zero ``floor``, every level is either ``floor`` or 0, and
    ``intact`` counts the groups still at ``floor``. The DataFrame is only valid inside the ``with`` block.
    """
    group_size = len(groups.columns)
    task_rows = TASK_ROWS.of(groups)
    max_level = floor or _UNBOUNDED
    num_blocks = math.ceil(count * group_size * group_size / task_rows)
    sizes = estimate_key_counts(groups, ["item"], task_rows, _explode_group_items)
    # Safe to collect: there are fewer hubs than blocks.
    hubs = [row.item for row in sizes.filter(col("size") > task_rows).collect()]

    def get_block_id(col_name: str) -> Column:
        return when(col(col_name).isin(hubs), -1).otherwise(
            expr(f"int(pmod(xxhash64({col_name}), {num_blocks}))")
        )

    rows = _explode_group_items(groups)
    partitioned = rows.filter(~col("item").isin(hubs)).repartitionById(
        num_blocks, get_block_id("item")
    )
    partitioned = partitioned.withColumns(
        {f"home_{col_name}": get_block_id(col_name) for col_name in rows.columns}
    )
    blocks = map_blocks(
        partitioned,
        _build_block_layout,
        "block int, ids binary, sizes binary, links binary, bounds binary",
    )
    blocks = (
        blocks.repartitionById(num_blocks, "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        # Materialize the cache, since Spark only relies on its partitioning once it is populated.
        blocks.count()
        messages = _run_rounds(blocks.drop("ids"), num_blocks, max_level)
        states = (
            messages.rows.filter("sender IS NULL")
            .repartitionById(num_blocks, "block")
            .groupBy("block")
        )
        items = (
            blocks.select("block", "ids", "sizes")
            .groupBy("block")
            .cogroup(states)
            .applyInArrow(
                lambda block, state: _emit_item_levels(block, state, max_level),
                "item bigint, size bigint, level bigint, settled bigint, intact bigint",
            )
        )
        yield (
            _add_hubs(items, rows.filter(col("item").isin(hubs)), max_level)
            if hubs
            else items
        )
        messages.discard()
    finally:
        blocks.unpersist()


def _explode_group_items(groups: DataFrame) -> DataFrame:
    """Explode each group into one row per member ``item``, with the other members as partner columns."""
    members = groups.columns
    rotations = [
        member
        for shift in range(len(members))
        for member in members[shift:] + members[:shift]
    ]
    partners = ", ".join(f"partner{index}" for index in range(1, len(members)))
    return groups.selectExpr(
        f"stack({len(members)}, {', '.join(rotations)}) AS (item, {partners})"
    )


def _run_rounds(blocks: DataFrame, num_blocks: int, max_level: int) -> ScratchTable:
    """Run rounds until the levels converge or progress stalls, and return the last round's messages."""
    messages = blocks.sparkSession.createDataFrame([], _MESSAGE_SCHEMA)
    checkpoint = None
    update_counts = []
    while True:
        for _ in range(_ROUNDS_PER_CHECKPOINT):
            cogrouped = blocks.groupBy("block").cogroup(
                messages.repartitionById(num_blocks, "block").groupBy("block")
            )
            messages = cogrouped.applyInArrow(
                lambda block, inbox: _run_block_round(block, inbox, max_level),
                _MESSAGE_SCHEMA,
            )
        previous = checkpoint
        checkpoint = materialize(messages, fallen=F.sum("fallen"))
        if previous:
            previous.discard()
        messages = checkpoint.rows
        update_counts.append(checkpoint.metrics["fallen"])
        if not update_counts[-1] or (
            len(update_counts) > _MAX_STALLED_ROUNDS
            and 2 * update_counts[-1] > update_counts[-1 - _MAX_STALLED_ROUNDS]
        ):
            return checkpoint


def _add_hubs(items: DataFrame, hub_rows: DataFrame, max_level: int) -> DataFrame:
    """Append the hubs, with levels computed from a histogram of their groups and ``max_level`` as the prior level."""
    item_lookup = LookupTable(items, ["item"], load="size")
    partners = hub_rows.columns[1:]
    joined = item_lookup.view(lambda rows: rows.select("item", "settled")).join_each(
        hub_rows, partners, "left"
    )
    cap = least(lit(max_level), *(f"settled_{partner}" for partner in partners)).alias(
        "cap"
    )
    cum_weight = expr("sum(weight) OVER (PARTITION BY item ORDER BY cap DESC)")
    histograms = count_by(joined, ["item", cap], "weight").withColumn(
        "reach", cum_weight
    )
    hubs = histograms.groupBy("item").agg(
        expr("sum(weight) AS size"),
        expr("max(least(cap, reach)) AS settled"),
        expr(f"sum(if(cap = {max_level}, weight, 0)) AS intact"),
    )
    return item_lookup.rows.unionByName(hubs.withColumn("level", lit(max_level)))


def _build_block_layout(rows: pa.Table) -> pa.Table:
    """Pack a block into one row: item ``ids`` and ``sizes``, plus each edge's row index, grouped by partner block."""
    rows = rows.combine_chunks().take(np.argsort(rows["item"].to_numpy()))
    ids, sizes = np.unique(rows["item"].to_numpy(), return_counts=True)
    partners = [name for name in rows.column_names if name.startswith("partner")]
    src = np.tile(rows["item"].to_numpy(), len(partners))
    dst, dst_blocks = (
        np.concatenate([rows[prefix + name].to_numpy() for name in partners])
        for prefix in ("", "home_")
    )
    order = np.lexsort((np.minimum(src, dst), np.maximum(src, dst), dst_blocks))[
        np.count_nonzero(dst_blocks < 0) :
    ]
    offsets = np.append(0, np.cumsum(np.bincount(dst_blocks[order])))
    arrays = {"sizes": sizes, "links": order % len(rows), "bounds": offsets}
    columns = {
        name: [values.astype(np.int32).tobytes()] for name, values in arrays.items()
    }
    return pa.table({"block": rows["home_item"][:1], "ids": [ids.tobytes()], **columns})


def _run_block_round(block: pa.Table, inbox: pa.Table, max_level: int) -> pa.Table:
    """Run one round on a block, returning its new state and a message per peer with the edges whose caps decreased."""
    block_id = block["block"][0].as_py()
    messages = {row["sender"]: row for row in inbox.to_pylist()}
    state = messages.pop(None, None)
    if state and not (messages or state["fallen"]):
        return inbox
    sizes, edge_rows, offsets = (
        np.frombuffer(block[name][0].as_buffer(), np.int32)
        for name in ("sizes", "links", "bounds")
    )
    first_row = np.cumsum(sizes) - sizes
    cap = (
        _decompress_ints(state["caps"])
        if state
        else np.full(sizes.sum(), max_level, np.int32)
    )
    level = np.maximum.reduceat(cap, first_row)
    for sender, row in messages.items():
        # Within a block, the two directions of an edge are adjacent, so XOR with 1 selects the reverse edge.
        positions = np.cumsum(_decompress_ints(row["gaps"])) ^ int(sender == block_id)
        np.minimum.at(
            cap, edge_rows[offsets[sender] + positions], _decompress_ints(row["caps"])
        )

    needs_update = (
        np.add.reduceat(cap == np.repeat(level, sizes), first_row, dtype=np.int32)
        < level
    )
    counts = sizes[needs_update]
    is_lowered = np.zeros(len(cap), bool)
    if counts.size:
        starts = np.cumsum(counts) - counts
        segment_ids = np.repeat(np.arange(counts.size), counts)
        row_indices = (first_row[needs_update] - starts)[segment_ids] + np.arange(
            segment_ids.size
        )
        row_levels = cap[row_indices].astype(np.int64)
        new_levels = (
            h_index(segment_ids, starts, row_levels, np.ones_like(row_levels))[
                segment_ids
            ]
            if max_level == _UNBOUNDED
            else 0
        )
        is_lowered[row_indices], cap[row_indices] = row_levels > new_levels, np.minimum(
            row_levels, new_levels
        )

    outbox = [
        {
            "block": block_id,
            "caps": _compress_ints(cap),
            "fell_from": _compress_ints(level * needs_update),
            "fallen": counts.size,
        }
    ]
    for peer, positions in enumerate(
        np.split(
            changed := np.flatnonzero(is_lowered[edge_rows]),
            np.searchsorted(changed, offsets[1:]),
        )
    ):
        if positions.size:
            gaps = _compress_ints(np.diff(positions, prepend=offsets[peer]))
            caps = _compress_ints(cap[edge_rows[positions]])
            outbox.append(
                {"block": peer, "sender": block_id, "gaps": gaps, "caps": caps}
            )
    return pa.Table.from_pylist(outbox, pa.schema(_MESSAGE_FIELDS))


def _emit_item_levels(block: pa.Table, state: pa.Table, max_level: int) -> pa.Table:
    sizes = np.frombuffer(block["sizes"][0].as_buffer(), np.int32).astype(np.int64)
    cap, previous_level = (
        _decompress_ints(state[name][0].as_py()).astype(np.int64)
        for name in ("caps", "fell_from")
    )
    first_row = np.cumsum(sizes) - sizes
    final_level = np.maximum.reduceat(cap, first_row)
    num_intact = np.add.reduceat(cap == max_level, first_row, dtype=np.int64)
    items = np.frombuffer(block["ids"][0].as_buffer(), np.int64)
    level = np.maximum(previous_level, final_level)
    return pa.table(
        {
            "item": items,
            "size": sizes,
            "level": level,
            "settled": final_level,
            "intact": num_intact,
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Downcast non-negative integers to the narrowest dtype that holds them and compress them."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    return bytes([downcast.itemsize]) + zlib.compress(downcast.tobytes(), 1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(compressed[1:]), f"u{compressed[0]}").astype(
        np.int32
    )
