"""Fixed-point iteration shared by the core number and truss number computations.

*Items* (vertices, or edges) are supported by the *groups* they belong to (edges, or triangles).
An item's *level* is the largest ``k`` for which it remains after iteratively removing items with
fewer than ``k`` intact groups.

Levels start at the group count and only decrease: an item keeps level ``k`` while ``k`` of its
groups have all members at ``k`` or above (Sariyuce, Seshadhri and Pinar, 2018). A decrease mostly
affects items of a similar level, so adjacent levels share one bounded block, where the whole
cascade converges within a single pass.

Passes process progressively less data. A decrease cannot affect items above its old level, or
lower any item below its new level. Items outside that range are final: they are written out, and
remain in their groups only as a ``cap`` on the level that the group can support.

A level too large for one block is partitioned by *clusters* of neighboring items, which grow by
random contraction in each pass until they fill a sizable fraction of a block. A cascade then
crosses a whole cluster per pass, and clusters unaffected by any decrease are skipped.

Each pass shuffles all open (non-final) groups. If they exceed one block, the much cheaper rounds of
:mod:`trigraph.operators._level_rounds` run first, leaving only long chains and the largest hubs to the passes.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    when,
)

from trigraph.functions.literals import struct_array
from trigraph.operators._blocks import map_blocks, settle_levels
from trigraph.operators._level_rounds import lowered_levels
from trigraph.plans.aggregates import count_by
from trigraph.plans.limits import HOT_KEY_ROWS, TASK_ROWS
from trigraph.plans.scratch import materialize, scratch_path, scratch_scope
from trigraph.plans.skew import LookupTable, with_join_hint

# Levels are bucketed into at most about 500 narrow bands for sizing. Bands in the same octave share
# a block if they fit; octave boundaries shift in each pass, so no two levels stay separated for long.
_BANDS_PER_OCTAVE = 8
_OCTAVE_SHIFT = 5
_CLUSTERS_PER_BLOCK = 4


def peeling_levels(groups: DataFrame) -> DataFrame:
    """Return the ``size`` and ``level`` of every ``item`` in ``groups``, a materialized table of member columns.

    No two groups may share more than one member.
    """
    return _final_levels(groups, _initial_level_bounds(groups, floor=0), floor=0)


def surviving_items(groups: DataFrame, floor: int) -> DataFrame:
    """Return every ``item`` whose level is at least ``floor``, with its ``intact`` group count at that level."""
    state = _initial_level_bounds(groups, floor)
    if "intact" in state.rows.columns and not state.stored.metrics["fallen"]:
        return state.rows.filter("level > 0").select("item", "intact")
    survivors = LookupTable(_final_levels(groups, state, floor), ["item"], load="size")
    survivors = survivors.view(lambda df: df.filter("level > 0").select("item"))
    intact_groups = survivors.join_each(groups, groups.columns, "left_semi")
    return count_by(
        intact_groups.select(explode(array(*groups.columns)).alias("item")),
        ["item"],
        "intact",
    )


def _initial_level_bounds(groups: DataFrame, floor: int) -> LookupTable:
    """Compute an upper bound for every level, along with the decreases that may still need to propagate."""
    if (num_groups := groups.count()) * len(groups.columns) > TASK_ROWS.of(groups):
        with lowered_levels(groups, num_groups, floor) as items:
            return _materialize_levels(
                items.withColumn("cluster", col("item")), floor, "intact"
            )
    sizes = count_by(
        groups.select(explode(array(*groups.columns)).alias("item")), ["item"], "size"
    )
    # Mark every item as just decreased so that the first pass processes all of them.
    return _materialize_levels(
        sizes.selectExpr(
            "*", "size + 1 AS level", "size AS settled", "item AS cluster"
        ),
        floor,
    )


def _final_levels(groups: DataFrame, state: LookupTable, floor: int) -> DataFrame:
    """Run passes until the levels in ``state`` converge.

    With a ``floor``, only the groups that survive at that level matter, so iteration stops as soon
    as they are known: they are the groups with no member at level 0.
    """
    members = groups.columns
    finalized_path = scratch_path(groups.sparkSession, "levels")
    groups = groups.withColumn("cap", lit(None).cast("bigint"))
    stored_groups = None
    for step in itertools.count():
        metrics = state.stored.metrics
        if not metrics["knocked_out" if floor else "fallen"]:
            levels = state.rows.select("item", "size", "level")
            finalized = (
                groups.sparkSession.read.schema(levels.schema).parquet(finalized_path)
                if step
                else levels.limit(0)
            )
            return levels.union(finalized)
        is_open = col("level").between(
            metrics["lowest_landing"] + 1, metrics["highest_fall"]
        )
        state.rows.filter(~is_open).select("item", "size", "level").write.mode(
            "append"
        ).parquet(finalized_path)

        with scratch_scope() as scope:
            band = when(is_open, F.floor(_BANDS_PER_OCTAVE * log2("level")))
            items = state.view(lambda df: df.withColumn("band", band))
            if not (step or state.fits_broadcast):
                groups = _prefilter_groups(groups, members, state.rows.filter(is_open))
            open_groups = materialize(_open_groups(items, groups, members))
            next_state = _materialize_levels(
                _settle(items, open_groups.rows, members, step), floor
            )
            scope.keep(open_groups)
            scope.keep(next_state.stored)
        for table in filter(None, (state.stored, stored_groups)):
            table.discard()
        state, stored_groups = next_state, open_groups
        groups = open_groups.rows.filter("cap > 0").select(*members, "cap")


def _materialize_levels(items: DataFrame, floor: int, *kept: str) -> LookupTable:
    """Update each item to its ``settled`` level, if any, and record the old level in ``fell_from`` if it decreased."""
    new_level = f"if(settled < {floor}, 0, coalesce(settled, level))"
    fell_from = f"if({new_level} < level, level, 0) AS fell_from"
    return LookupTable(
        items.selectExpr(
            "item", "size", "cluster", f"{new_level} AS level", fell_from, *kept
        ),
        ["item"],
        load="size",
        highest_fall=F.max("fell_from"),
        lowest_landing=expr("min(if(fell_from > 0, level, NULL))"),
        fallen=expr("count_if(fell_from > 0)"),
        knocked_out=expr("count_if(fell_from > 0 AND level = 0)"),
    )


def _prefilter_groups(
    groups: DataFrame, members: list[str], items: DataFrame
) -> DataFrame:
    """Drop groups that contain none of ``items``, provided ``items`` can be broadcast to avoid a shuffle."""
    item_lookup = LookupTable(items.selectExpr("item", "true AS mark"), ["item"])
    if not item_lookup.fits_broadcast:
        return groups
    marked = item_lookup.join_each(groups, members, "left")
    return marked.filter(coalesce(*(f"mark_{member}" for member in members))).select(
        groups.columns
    )


def _open_groups(
    items: LookupTable, groups: DataFrame, members: list[str]
) -> DataFrame:
    """Return the groups with at least one open member, meaning one with a non-null ``band``.

    The first open member also replaces any final members. A repeated member has a band only in its first position.
    """
    first_open = f"coalesce({', '.join(f'if(band_{member} IS NULL, NULL, {member})' for member in members)})"
    deduplicated_bands = {
        f"band_{member}": when(
            ~col(member).isin(*map(col, members[:position])), col(f"band_{member}")
        )
        for position, member in enumerate(members[1:], 1)
    }
    joined = (
        items.join_each(groups, members)
        .withColumns(deduplicated_bands)
        .filter(f"{first_open} IS NOT NULL")
    )
    return joined.select(
        *(
            expr(f"if(band_{member} IS NULL, {first_open}, {member}) AS {member}")
            for member in members
        ),
        *(
            f"{field}_{member}"
            for member in members
            for field in ("band", "size", "cluster")
        ),
        least("cap", *(f"level_{member}" for member in members)).alias("cap"),
        (greatest(*(f"fell_from_{member}" for member in members)) > 0).alias("shaken"),
    )


def _settle(
    items: LookupTable, groups: DataFrame, members: list[str], step: int
) -> DataFrame:
    """Run one pass and return the open items, with a ``settled`` level for those that might decrease."""
    open_items = items.rows.dropna(subset="band")
    rows = _explode_open_members(groups, members, step)
    band_blocks = _assign_blocks_to_bands(items, step)
    if any(len(block_range) > 1 for block_range in band_blocks.values()):
        clusters = _merge_clusters(rows)
        rows = clusters.join(rows).filter("awake").withColumn("cluster", col("grown"))
        open_items = clusters.join(open_items, how="left").withColumn(
            "cluster", coalesce("grown", "cluster")
        )
    rows = _repartition_by_block(
        _weighted_block_rows(rows, len(members), items), band_blocks, step
    )
    settled = map_blocks(rows, settle_levels, "item bigint, settled bigint")
    return open_items.join(with_join_hint(settled, items.size), "item", "left")


def _assign_blocks_to_bands(items: LookupTable, step: int) -> dict[int, range]:
    """Map each band to its range of block ids."""
    task_rows = TASK_ROWS.of(items.rows)
    rows_per_item = least("size", lit(HOT_KEY_ROWS.of(items.rows)))
    band_loads = (
        items.rows.dropna(subset="band")
        .groupBy("band")
        .agg(F.sum(rows_per_item))
        .collect()
    )
    band_blocks = {}
    current_range = range(0)
    current_load = 0
    current_octave = None
    for band, load in sorted(band_loads, reverse=step % 2 == 1):
        octave = (band + step * _OCTAVE_SHIFT) // _BANDS_PER_OCTAVE
        if octave != current_octave or current_load + load > task_rows:
            current_range = range(
                current_range.stop, current_range.stop + math.ceil(load / task_rows)
            )
            current_load, current_octave = 0, octave
        band_blocks[band] = current_range
        current_load += load
    return band_blocks


def _repartition_by_block(
    rows: DataFrame, band_blocks: dict[int, range], step: int
) -> DataFrame:
    """Shuffle the rows so that each partition is one block."""
    ranges = [
        band_blocks.get(band, range(1))
        for band in range(max(band_blocks, default=0) + 1)
    ]
    range_array = struct_array(
        [{"first": ids.start, "count": len(ids)} for ids in ranges],
        "first int, count int",
    )
    band_range = range_array[col("band")]
    block_id = band_range["first"] + pmod(
        F.hash("cluster", lit(step)), band_range["count"]
    )
    return rows.repartitionById(max(ids.stop for ids in ranges), block_id).drop(
        "band", "cluster"
    )


def _explode_open_members(
    groups: DataFrame, members: list[str], step: int
) -> DataFrame:
    """Explode each group into one row per open ``item``, with the other members as partners.

    ``rival`` is the smallest cluster hash among the group's members in the item's band.
    """

    def build_member_struct(member: str) -> str:
        others = [other for other in members if other != member]
        peers = [
            f"if(band_{other} = band_{member}, cluster_{other}, cluster_{member})"
            for other in members
        ]
        fields = [
            f"{field}_{member} AS {field}" for field in ("band", "size", "cluster")
        ]
        fields += [
            f"{other} AS partner{index}" for index, other in enumerate(others, 1)
        ]
        min_cluster_hash = (
            f"least({', '.join(f'xxhash64({step}, {peer})' for peer in peers)})"
        )
        return f"struct({member} AS item, {', '.join(fields)}, {min_cluster_hash} AS rival)"

    rows = groups.select(
        "cap",
        "shaken",
        expr(f"inline(array({', '.join(map(build_member_struct, members))}))"),
    )
    return rows.filter("band IS NOT NULL")


def _merge_clusters(rows: DataFrame) -> LookupTable:
    """Return each ``cluster`` with its id after merging (``grown``) and whether a decrease affects it (``awake``).

    Clusters with the same minimum hash over themselves and their neighbors merge, subject to a size limit.
    """
    stats = rows.groupBy("cluster").agg(F.min("rival"), count("*"), F.max("shaken"))
    stats = materialize(stats.toDF("cluster", "rival", "load", "awake")).rows
    totals = LookupTable(
        stats.groupBy("rival").agg(F.sum("load").alias("total")),
        ["rival"],
        load="total",
    )
    merged_id = f"if(total <= {TASK_ROWS.of(rows) // _CLUSTERS_PER_BLOCK}, rival, cluster) AS grown"
    return LookupTable(
        totals.join(stats).selectExpr("cluster", "load", "awake", merged_id),
        ["cluster"],
        load="load",
    )


def _weighted_block_rows(
    rows: DataFrame, group_size: int, items: LookupTable
) -> DataFrame:
    """Select the columns that a block needs. A row's ``weight`` is the number of groups it represents."""
    key = ["band", "cluster", "item", "cap"]
    partners = [f"partner{index}" for index in range(1, group_size)]
    columns = [*key, *partners, lit(1).cast("bigint").alias("weight")]
    if not items.hot:
        return rows.select(*columns)
    # A hub's groups don't fit in one block, so aggregate them into a histogram. Decreases reach it one pass later.
    is_hub = col("size") > HOT_KEY_ROWS.of(rows)
    histograms = count_by(rows.filter(is_hub), key, "weight").withColumns(
        dict.fromkeys(partners, col("item"))
    )
    return rows.filter(~is_hub).select(*columns).unionByName(histograms)
