"""NumPy routines that count the edges and triangles between tiles of item classes within a task.

A class has one *slot* in each of its large baskets: either the basket itself or one of its long lines.
Two classes are adjacent if they share a basket in which they aren't on the same long line. For each pair
of classes, the number of items adjacent to both comes from a subset-sum table when the slots fit in a
bitmask, and from a matrix product otherwise. Paths between classes are never enumerated.

This module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row's role in its work unit: the class of a triangle's first, second or third item, or a corrected class pair.
FIRST, SECOND, THIRD, CORRECTED = range(4)
# Up to this many slots, a lookup table with one entry per subset of slots fits in a task's memory.
MAX_BITMASK_SLOTS = 20
_CELLS_PER_CHUNK = 1 << 22
_SLOTS_PER_CHUNK = 1 << 10
_LIMB_BITS = 20


@dataclass(frozen=True)
class SlotIncidence:
    """A sparse incidence matrix of rows (``owners``) and slots (``seats``).

    Each slot belongs to a ``basket`` and may be a ``long_line``.
    """

    rows: int
    owners: np.ndarray
    seats: np.ndarray
    basket: np.ndarray
    long_line: np.ndarray

    @staticmethod
    def of(slot_lists: pa.ListArray) -> SlotIncidence:
        """Build the incidence matrix, assigning a slot id to each distinct ``basket, line`` in ``slot_lists``."""
        codes = (
            values.dictionary_encode().indices.fill_null(-1).to_numpy()
            for values in slot_lists.flatten().flatten()
        )
        basket, line = (values.astype(np.int64) for values in codes)
        keys, slot_ids = np.unique(basket << 32 | (line + 1), return_inverse=True)
        cls = BitmaskSlotIncidence if len(keys) <= MAX_BITMASK_SLOTS else SlotIncidence
        return cls(
            len(slot_lists),
            pc.list_parent_indices(slot_lists).to_numpy(),
            slot_ids,
            keys >> 32,
            keys & 0xFFFFFFFF > 0,
        )

    @cached_property
    def self_linked(self) -> np.ndarray:
        """1 for each row whose items are adjacent to one another, otherwise 0."""
        return np.minimum(
            np.bincount(self.owners[~self.long_line[self.seats]], minlength=self.rows),
            1,
        )

    def linked(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the boolean adjacency matrix between the rows ``first`` and the rows ``second``."""
        on_line = self.long_line[self.seats]
        shared_baskets = self._shared(
            first, second, self.owners, self.basket[self.seats]
        )
        return shared_baskets > self._shared(
            first, second, self.owners[on_line], self.seats[on_line]
        )

    def counter(
        self, second: np.ndarray, third: np.ndarray, sizes: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that counts the items in ``third`` adjacent to both an input row and a ``second`` row."""
        # float64 represents integers exactly up to 2**53.
        weighted = self.linked(third, second) * sizes[third, None].astype(np.float64)
        return lambda first: (
            self.linked(first, third).astype(np.float64) @ weighted
        ).astype(np.int64)

    def _shared(
        self,
        first: np.ndarray,
        second: np.ndarray,
        row_indices: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        shared_counts = np.zeros((len(first), len(second)), np.float32)
        for start in range(0, codes.max(initial=-1) + 1, _SLOTS_PER_CHUNK):
            in_chunk = (codes >= start) & (codes < start + _SLOTS_PER_CHUNK)
            incidence = np.zeros(
                (self.rows, min(_SLOTS_PER_CHUNK, codes.max() + 1 - start)), np.float32
            )
            incidence[row_indices[in_chunk], codes[in_chunk] - start] = 1
            shared_counts += incidence[first] @ incidence[second].T
        return shared_counts


class BitmaskSlotIncidence(SlotIncidence):
    """Bitmask variant for few slots. Two rows are adjacent if one's ``reached`` mask overlaps the other's ``held``."""

    @cached_property
    def held(self) -> np.ndarray:
        """Each row's slots as a bitmask."""
        return self._masks(1 << np.arange(len(self.basket)))

    @cached_property
    def reached(self) -> np.ndarray:
        """Each row's adjacent slots as a bitmask: all slots in its baskets except its own long lines."""
        bits = 1 << np.arange(len(self.basket))
        return self._masks(
            (self.basket[:, None] == self.basket) @ bits - self.long_line * bits
        )

    def linked(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.reached[first, None] & self.held[second] != 0

    def counter(
        self, second: np.ndarray, third: np.ndarray, sizes: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        subset_sums = np.zeros(1 << len(self.basket), np.int64)
        np.add.at(subset_sums, self.held[third], sizes[third])
        for bit in range(len(self.basket)):
            halves = subset_sums.reshape(-1, 2, 1 << bit)
            halves[:, 1] += halves[:, 0]
        # Reversing the table complements its masks, so each entry counts the items with no slot in that mask.
        disjoint = subset_sums[::-1]
        second_masks = self.reached[second]

        def count_common_neighbors(first: np.ndarray) -> np.ndarray:
            first_masks = self.reached[first, None]
            return (
                disjoint[0]
                - disjoint[first_masks]
                - disjoint[second_masks]
                + disjoint[first_masks | second_masks]
            )

        return count_common_neighbors

    def _masks(self, slot_masks: np.ndarray) -> np.ndarray:
        masks = np.zeros(self.rows, np.int32)
        np.bitwise_or.at(masks, self.owners, slot_masks[self.seats].astype(np.int32))
        return masks


def count_unit(unit: pa.Table) -> pa.Table:
    """Count ordered ``pairs`` of adjacent items and ordered triangles (``orders``) with at most one correction.

    Each row of the work unit is either a class with its slots (``places``) and item count ``n``, or a
    ``class, partner`` pair whose corrections sum to ``n``. Terms that involve no third class are counted
    only when the third tile is 0.
    """
    incidence = SlotIncidence.of(unit["places"].combine_chunks())
    sizes = unit["n"].to_numpy()
    roles = unit["role"].to_numpy()
    class_ids = unit["class"].to_numpy()
    is_tile_zero = unit["third"][0].as_py() == 0
    first, second, third, corrected = (
        np.flatnonzero(roles == role) for role in (FIRST, SECOND, THIRD, CORRECTED)
    )
    endpoints = [unit[name].take(corrected) for name in ("class", "partner")]
    row, column = (
        pc.index_in(ids, pa.array(class_ids[tile])).to_numpy()
        for ids, tile in zip(endpoints, (first, second))
    )

    count_common = incidence.counter(second, third, sizes)
    chunk_size = max(1, _CELLS_PER_CHUNK // max(len(second), 1))
    num_pairs = num_triangles = 0
    for start in range(0, len(first), chunk_size):
        chunk = first[start : start + chunk_size]
        adjacency = incidence.linked(chunk, second)
        common = count_common(chunk)
        neighbor_counts = adjacency * (
            sizes[second] - (class_ids[chunk, None] == class_ids[second])
        )
        if is_tile_zero:
            # The third item must be distinct from the first two.
            common -= adjacency * (
                incidence.self_linked[chunk, None] + incidence.self_linked[second]
            )
            num_pairs += _exact_dot(sizes[chunk], neighbor_counts.sum(axis=1))
        # Sum the high and low bits of the counts separately to avoid int64 overflow for up to 2**41 items.
        for shift, limb in (
            (_LIMB_BITS, common >> _LIMB_BITS),
            (0, common & (1 << _LIMB_BITS) - 1),
        ):
            num_triangles += (
                _exact_dot(sizes[chunk], np.einsum("ij,ij->i", neighbor_counts, limb))
                << shift
            )
        in_chunk = (row >= start) & (row < start + chunk_size)
        num_triangles += 6 * _exact_dot(
            sizes[corrected[in_chunk]], common[row[in_chunk] - start, column[in_chunk]]
        )
    totals = (
        pa.array([Decimal(total)], pa.decimal128(38, 0))
        for total in (num_pairs, num_triangles)
    )
    return pa.table(
        [unit["run"][:1], unit["num_colors"][:1], *totals],
        ["run", "num_colors", "pairs", "orders"],
    )


def _exact_dot(left: np.ndarray, right: np.ndarray) -> int:
    return sum(map(mul, left.tolist(), right.tolist()))
