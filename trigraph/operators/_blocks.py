"""NumPy helpers that process one size-bounded block of rows in memory within a task.

This module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_blocks(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty partition of ``rows``. The caller must bound the partition sizes."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if block := list(batches):
            yield from func(pa.Table.from_batches(block)).to_batches()

    return rows.mapInArrow(process_partition, schema)


def label_components(links: pa.Table) -> pa.Table:
    """Return each ``vertex`` of the edges ``u, v`` with the smallest id in its connected component as ``label``."""
    ids, endpoints = np.unique(
        np.stack([links["u"].to_numpy(), links["v"].to_numpy()]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        # Union each root with its smallest neighbor, compress the paths, and drop edges within a component.
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"vertex": ids, "label": ids[root]})


def label_components_with_degrees(links: pa.Table) -> pa.Table:
    """Run :func:`label_components` and add each vertex's ``degree`` within ``links``."""
    _, degrees = np.unique(
        np.concatenate([links["u"].to_numpy(), links["v"].to_numpy()]),
        return_counts=True,
    )
    return label_components(links).append_column("degree", pa.array(degrees))


def count_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count ``triangles`` and 4-``cliques`` per vertex ``a`` from its ``fans``; ``lone`` lists triangles in none."""
    for batch in batches:
        b_ids, c_lists = batch["fans"].flatten().flatten()
        edges = np.stack(
            [
                b_ids.take(pc.list_parent_indices(c_lists)).to_numpy(),
                c_lists.flatten().to_numpy(),
            ]
        )
        row_indices = (
            pc.list_parent_indices(batch["fans"])
            .take(pc.list_parent_indices(c_lists))
            .to_numpy()
        )
        offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
        clique_counts = np.zeros(len(row_indices), np.int64)
        for row in np.flatnonzero(np.diff(offsets) >= 3):
            clique_counts[offsets[row] : offsets[row + 1]] = _common_neighbor_counts(
                edges[:, offsets[row] : offsets[row + 1]]
            )
        uncovered = np.flatnonzero(clique_counts == 0)
        pairs = pa.StructArray.from_arrays(
            [edges[0, uncovered], edges[1, uncovered]], names=["b", "c"]
        )
        counts = {
            "triangles": np.diff(offsets),
            "cliques": np.add.reduceat(clique_counts, offsets[:-1]) // 3,
        }
        pair_lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(uncovered, offsets), pa.int32()), pairs
        )
        yield pa.record_batch({"a": batch["a"], **counts, "lone": pair_lists})


def _common_neighbor_counts(links: np.ndarray) -> np.ndarray:
    """Count the common neighbors of each edge's endpoints. Each column of ``links`` is one edge."""
    ids, endpoints = np.unique(links, return_inverse=True)
    u, v = endpoints.reshape(2, -1)
    bitsets = np.zeros((len(ids) // 64 + 1, len(ids)), np.uint64)
    for src, dst in ((u, v), (v, u)):
        np.add.at(
            bitsets.reshape(-1),
            dst // 64 * len(ids) + src,
            np.uint64(1) << (dst % 64).astype(np.uint64),
        )
    return sum(np.bitwise_count(word[u] & word[v]).astype(np.int64) for word in bitsets)


def settle_levels(rows: pa.Table) -> pa.Table:
    """Iteratively lower each ``item``'s level to the h-index of its groups' levels until convergence.

    Each row represents ``weight`` groups of its item. A row's level is the minimum of its ``cap``
    and the current levels of any items in this block that its ``partner`` columns reference.
    """
    rows = rows.combine_chunks().take(np.argsort(rows["item"].to_numpy()))
    items, first_row, row_counts = np.unique(
        rows["item"].to_numpy(), return_index=True, return_counts=True
    )
    cap = rows["cap"].to_numpy()
    weight = rows["weight"].to_numpy()
    sentinel = len(items)
    partner_cols = [
        rows[name] for name in rows.column_names if name.startswith("partner")
    ]
    partners = np.stack(
        [
            pc.index_in(ids, pa.array(items)).fill_null(sentinel).to_numpy()
            for ids in partner_cols
        ]
    )

    level = np.append(np.maximum.reduceat(cap, first_row), np.iinfo(np.int64).max)
    stale = np.arange(sentinel)
    while stale.size:
        # Recompute only the rows of stale items. When an item's level decreases, its partners become stale.
        counts = row_counts[stale]
        starts = np.cumsum(counts) - counts
        segment_ids = np.repeat(np.arange(stale.size), counts)
        row_indices = (first_row[stale] - starts)[segment_ids] + np.arange(
            segment_ids.size
        )
        row_levels = np.minimum(
            cap[row_indices], level[partners[:, row_indices]].min(axis=0)
        )
        new_levels = h_index(segment_ids, starts, row_levels, weight[row_indices])
        is_lowered = new_levels < level[stale]
        level[stale] = new_levels
        stale = np.unique(
            partners[
                :,
                row_indices[
                    is_lowered[segment_ids] & (row_levels > new_levels[segment_ids])
                ],
            ]
        )
        stale = stale[stale != sentinel]
    return pa.table({"item": items, "settled": level[:sentinel]})


def h_index(
    segment_ids: np.ndarray, starts: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return, per contiguous segment, the largest ``h`` such that values ``>= h`` have total weight ``>= h``."""
    desc_order = np.argsort(segment_ids * (values.max() + 1) - values)
    cum_weights = np.cumsum(weights[desc_order])
    cum_weights -= (cum_weights[starts] - weights[desc_order[starts]])[segment_ids]
    return np.maximum.reduceat(np.minimum(values[desc_order], cum_weights), starts)
