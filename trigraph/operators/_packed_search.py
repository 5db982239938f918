"""Triangle search over forward adjacency lists that are shuffled as packed batches.

Lists are partitioned into blocks by vertex and split into one sublist per color. An edge ``a, b`` fetches a
64-bit signature of ``b``'s list, and sends each higher-ranked neighbor of ``a`` that matches it to ``b``'s sublist
for that neighbor's color. These *wedges* are generated and checked in block-sized chunks, so a dense part of the
graph takes more time but no more memory.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trigraph.plans.arrays import find_rows, run_start_mask, factorize, sum_by, xxhash64
from trigraph.plans.blocks import Batches, Block, BlockPartitioner

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANY_COLOR = -1


def closed_wedges(arcs: DataFrame, num_rows: int, counted: bool = False) -> DataFrame:
    """List the triangles ``a, b, c`` for each ``_graph`` id, with their vertices in rank order.

    If ``counted``, omit ``c`` and return the number of ``triangles`` per ``color`` of the third vertex instead.

    ``arcs`` has about ``num_rows`` rows from ``a`` to an ``id`` with its ``weight`` and ``color``, and may contain
    duplicates. An arc is used as side ``a, b`` only if ``third`` is the color of ``c`` or is ``ANY_COLOR``.
    """
    partitioner = BlockPartitioner.of(arcs, num_rows)
    rows = arcs.select("a", "_graph", "id", "weight", "color", "third")
    adjacency = partitioner.deliver(partitioner.deal(rows, "arcs", key_columns=2))
    signatures = partitioner.run_both(
        _reply_with_signatures,
        adjacency,
        partitioner.deliver(partitioner.run(_request_signatures, adjacency)),
    )
    wedges = partitioner.deliver(
        partitioner.run(
            _send_wedges,
            partitioner.together(adjacency, partitioner.deliver(signatures)),
        )
    )
    emit, result_fields = (
        (_emit_triangle_counts, "color bigint, triangles bigint")
        if counted
        else (_emit_triangles, "c bigint")
    )
    return partitioner.run(
        emit,
        wedges,
        f"_graph bigint, a bigint, b bigint, {result_fields}",
        stream="wedges",
    )


class _AdjacencyLists:
    """A block's distinct arcs in rank order. ``open`` indexes those that may form a wedge with a later arc."""

    def __init__(self, block: Block):
        a, graph, b, weight, color, third = block.read("arcs", 6)
        rows = factorize(a, graph, weight, b)[0]
        self.a, self.graph, self.b, self.color, self.third = (
            column[rows] for column in (a, graph, b, color, third)
        )
        is_list_start = run_start_mask(self.a, self.graph)
        starts = np.flatnonzero(is_list_start)
        list_index = np.cumsum(is_list_start) - 1
        self.later = (
            np.append(starts[1:], len(rows))[list_index] - np.arange(len(rows)) - 1
        )
        color_masks = np.bitwise_or.reduceat(1 << (self.color & 63), starts)[list_index]
        has_third = (self.third == ANY_COLOR) | (
            color_masks >> (self.third & 63) & 1 == 1
        )
        self.open = np.flatnonzero((self.later > 0) & has_third)


def _request_signatures(block: Block) -> Batches:
    adjacency = _AdjacencyLists(block)
    yield block.ask(
        "asked",
        block.distinct(adjacency.b[adjacency.open], adjacency.graph[adjacency.open])[0],
    )


def _reply_with_signatures(block: Block) -> Batches:
    a, graph, b, *_ = block.read("arcs", 6)
    first_rows, codes = factorize(
        *map(np.concatenate, zip((a, graph), block.read("asked", 2)))
    )
    signatures = np.zeros(len(first_rows), np.int64)
    np.bitwise_or.at(signatures, codes[: len(a)], _signature_bit(b))
    yield block.reply("asked", "signatures", signatures[codes[len(a) :]])


def _send_wedges(block: Block) -> Batches:
    adjacency = _AdjacencyLists(block)
    sublist_key = adjacency.a, adjacency.graph, adjacency.color
    yield block.send("pieces", block.home(*sublist_key), *sublist_key, adjacency.b)
    codes = block.distinct(
        adjacency.b[adjacency.open], adjacency.graph[adjacency.open]
    )[1]
    signatures = block.read("signatures", 1)[0][codes]
    bits = _signature_bit(adjacency.b)
    counts = adjacency.later[adjacency.open] * (signatures != 0)
    chunk_starts = np.flatnonzero(
        run_start_mask(np.cumsum(counts) // (2 * block.blocks.rows))
    )
    for chunk in np.split(np.arange(len(counts)), chunk_starts[1:]):
        probe = np.repeat(chunk, counts[chunk])
        offsets = np.repeat(np.cumsum(counts[chunk]) - counts[chunk], counts[chunk])
        ab = adjacency.open[probe]
        ac = ab + 1 + np.arange(len(probe)) - offsets
        third = adjacency.third[ab]
        matches = (signatures[probe] & bits[ac] != 0) & (
            (third == ANY_COLOR) | (third == adjacency.color[ac])
        )
        ab, ac = ab[matches], ac[matches]
        sublist_key = adjacency.b[ab], adjacency.graph[ab], adjacency.color[ac]
        yield block.send(
            "wedges",
            block.home(*sublist_key),
            *sublist_key,
            adjacency.b[ac],
            adjacency.a[ab],
        )


def _iter_closed_wedges(block: Block) -> Iterator[np.ndarray]:
    sublists = block.read("pieces", 4)
    return (
        wedges[:, find_rows(wedges[:4], sublists) < sublists.shape[1]]
        for wedges in block.stream(5)
    )


def _emit_triangles(block: Block) -> Batches:
    for b, graph, _, c, a in _iter_closed_wedges(block):
        yield pa.record_batch({"_graph": graph, "a": a, "b": b, "c": c})


def _emit_triangle_counts(block: Block) -> Batches:
    for b, graph, color, _, a in _iter_closed_wedges(block):
        yield pa.record_batch(
            sum_by((graph, a, b, color), np.ones_like(a)),
            ["_graph", "a", "b", "color", "triangles"],
        )


def _signature_bit(ids: np.ndarray) -> np.ndarray:
    return 1 << (xxhash64(ids) >> 32 & 63)
