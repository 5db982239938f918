"""Graph contraction from :mod:`trigraph.operators.components` for link sets too large to broadcast.

Links are hash-partitioned into blocks by both endpoints and shuffled as packed batches.
"""

from __future__ import annotations

import sys
from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from trigraph.operators._blocks import label_components
from trigraph.plans.arrays import factorize, argmin_by, replace_values, xxhash64
from trigraph.plans.blocks import Batches, Block, BlockPartitioner
from trigraph.plans.limits import FINISH_LINKS
from trigraph.plans.scratch import ScratchTable, materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packed_component_labels(
    pairs: DataFrame, num_rows: int, hubs: Collection[int]
) -> DataFrame:
    """Return the component ``label`` of each ``vertex`` in about ``num_rows`` rows ``u, v``. ``hubs`` are id hashes."""
    partitioner = BlockPartitioner.of(pairs, num_rows)
    max_local_links = FINISH_LINKS.of(pairs)

    def contract(links: DataFrame, step: int) -> ScratchTable:
        seed = pairs.sparkSession.sql(f"SELECT xxhash64({step})").first()[0]
        rank = partial(_merge_priority, seed=seed, hubs=np.array(list(hubs), np.int64))
        selected = partitioner.run(
            partial(_select_merges, rank),
            partitioner.deliver(partitioner.run(partial(_propose_merges, rank), links)),
        )
        link_count = expr("coalesce(sum(if(topic = 'links', size, 0)), 0)")
        return materialize(
            partitioner.run_both(_relabel_links, links, partitioner.deliver(selected)),
            links=link_count,
        )

    passes = [
        contract(
            partitioner.deliver(partitioner.deal(pairs, "links", key_columns=2)), 0
        )
    ]
    while passes[-1].metrics["links"] > max_local_links:
        with partitioner.held(passes[-1].rows.filter("topic = 'links'")) as links:
            if (
                partitioner.run(_count_links, links, "links bigint")
                .agg(F.sum("links"))
                .first()[0]
                <= max_local_links
            ):
                break
            passes.append(contract(links, len(passes)))

    # The remaining links are known to fit in one task. Label them, then propagate the labels back through the merges.
    remaining = partitioner.run(
        _send_to_first_block,
        partitioner.deliver(passes[-1].rows.filter("topic = 'links'")),
    )
    labels = partitioner.run(_solve_components_locally, partitioner.deliver(remaining))
    for pass_table in reversed(passes):
        merges = partitioner.deliver(pass_table.rows.filter("topic = 'merges'"))
        responses = partitioner.run(
            _look_up_labels,
            partitioner.deliver(partitioner.run(_request_labels, merges), labels),
        )
        labels = partitioner.run_both(
            _propagate_labels, merges, partitioner.deliver(responses)
        )
    return partitioner.unpack(labels, "labels", ["vertex", "label"])


def _merge_priority(
    ids: np.ndarray, seed: int, hubs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ~np.isin(xxhash64(ids), hubs), xxhash64(ids, seed=seed)


def _deduplicate_links(links: np.ndarray) -> np.ndarray:
    return links[:, factorize(*links)[0]]


def _count_links(block: Block) -> Batches:
    yield pa.record_batch(
        {"links": [_deduplicate_links(block.read("links", 2)).shape[1]]}
    )


def _propose_merges(rank: partial, block: Block) -> Batches:
    """Send each endpoint's best merge target in this block, XOR-encoded so that 0 means the endpoint itself."""
    links = block.read("links", 2)
    ids, codes = block.distinct(links.ravel())
    candidates = np.concatenate([ids[0], links[::-1].ravel()])
    best = candidates[
        argmin_by(np.concatenate([np.arange(ids.size), codes]), *rank(candidates))
    ]
    yield block.ask("proposals", ids, best ^ ids[0])


def _select_merges(rank: partial, block: Block) -> Batches:
    vertex, xor_delta = block.read("proposals", 2)
    first_rows, codes = factorize(vertex)
    best_delta = xor_delta[argmin_by(codes, *rank(vertex ^ xor_delta))]
    yield block.reply("proposals", "leaders", best_delta[codes])
    yield block.keep(
        "merges", vertex[first_rows], vertex[first_rows] ^ best_delta, ascending=True
    )


def _relabel_links(block: Block) -> Batches:
    ids, codes = block.distinct(block.read("links", 2).ravel())
    endpoints = (ids ^ block.read("leaders", 1))[0][codes.reshape(2, -1)]
    links = _deduplicate_links(
        np.stack([endpoints.min(axis=0), endpoints.max(axis=0)])[
            :, endpoints[0] != endpoints[1]
        ]
    )
    yield block.send("links", block.home(*links), *links)
    yield block.keep("merges", *block.read("merges", 2), ascending=True)


def _send_to_first_block(block: Block) -> Batches:
    u, v = _deduplicate_links(block.read("links", 2))
    yield block.send("links", np.zeros_like(u), u, v)


def _solve_components_locally(block: Block) -> Batches:
    labels = label_components(pa.table(dict(zip("uv", block.read("links", 2)))))
    vertex, label = (column.to_numpy() for column in labels.columns)
    yield block.send("labels", block.home(vertex), vertex, label)


def _request_labels(block: Block) -> Batches:
    yield block.ask("asked", block.distinct(block.read("merges", 2)[1])[0])


def _look_up_labels(block: Block) -> Batches:
    yield block.reply(
        "asked",
        "answers",
        replace_values(*block.read("asked", 1), *block.read("labels", 2)),
    )


def _propagate_labels(block: Block) -> Batches:
    vertex, leader = block.read("merges", 2)
    yield block.keep(
        "labels",
        vertex,
        block.read("answers", 1)[0][block.distinct(leader)[1]],
        ascending=True,
    )
