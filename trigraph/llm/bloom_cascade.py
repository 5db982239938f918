"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

Level 0 holds the member keys. Level 1 holds the false positives of level 0 among the rest of the
universe, level 2 the members that are false positives of level 1, and so on until a level has none.
A key is a member if and only if it passes an odd number of levels. The cascade takes a few bytes per
member and grows only logarithmically with the universe, so it can be shipped with the tasks of a plain scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or

from trigraph.llm._arrays import (
    hash_strings,
    to_list_array,
    run_start_mask,
    splitmix64_mix,
)
from trigraph.plans.scratch import ScratchTable, materialize, scratch_scope

_BITS_PER_KEY_AND_PROBE = 1 / math.log(2)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, in which each key sets ``probes`` bits."""

    words: np.ndarray
    probes: int
    seed: int

    def passing(self, keys: pa.Array) -> np.ndarray:
        """Return the indices of the keys whose bits are all set."""
        hashes = hash_strings(keys, self.seed)
        candidates = np.arange(len(keys))
        for probe in range(self.probes):
            bits = _probe_bit_positions(hashes[candidates], probe, len(self.words))
            candidates = candidates[(self.words[bits >> 6] >> (bits & 63)) & 1 == 1]
        return candidates


@dataclass(frozen=True)
class BloomCascade:
    """A set of keys whose membership test is exact only for keys in the universe it was built over."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask for an array of non-null keys."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passing(keys.take(candidates))]
            is_member[candidates] = ~is_member[candidates]
        return is_member

    def select(self, keys: Column) -> Column:
        """Filter an array column of non-null keys to the members of the set, preserving order."""

        def filter_members(arrays: pa.Array) -> pa.Array:
            flat_keys = arrays.flatten()
            encoded = flat_keys.dictionary_encode()
            is_member = self.contains(encoded.dictionary)[encoded.indices.to_numpy()]
            row_indices = pc.list_parent_indices(arrays).to_numpy()[is_member]
            return to_list_array(
                flat_keys.filter(is_member),
                np.bincount(row_indices, minlength=len(arrays)),
            )

        return arrow_udf(filter_members, "array<string>")(keys)


def build_cascade(
    member_keys: DataFrame, universe: DataFrame, universe_size: int, max_bytes: int
) -> BloomCascade:
    """Build a cascade for the strings in ``member_keys.key`` over ``universe.key``, which is scanned once.

    Nulls and duplicates are ignored. ``universe_size`` only tunes the first level, so an estimate
    is enough. Raises ``ValueError`` if the cascade would exceed ``max_bytes``.
    """
    levels, total_bytes = [], 0
    with scratch_scope():
        members = materialize(member_keys.select("key").dropna().distinct())
        candidates = universe.select("key").dropna()
        # The first level yields about one false positive per member; later levels have a 25% false positive rate.
        probes = max(
            2, math.ceil(math.log2(max(universe_size, 1) / max(members.count, 1)))
        )
        while members.count:
            num_words = max(
                64, math.ceil(members.count * probes * _BITS_PER_KEY_AND_PROBE / 64)
            )
            if (total_bytes := total_bytes + 8 * num_words) > max_bytes:
                raise ValueError(
                    f"the cascade needs more than {max_bytes} bytes; raise max_bytes"
                )
            levels.append(
                _build_filter(members.rows, num_words, probes, seed=len(levels))
            )
            members, candidates, probes = (
                _find_false_positives(levels[-1], members, candidates),
                members.rows,
                2,
            )
    return BloomCascade(tuple(levels))


def _build_filter(
    keys: DataFrame, num_words: int, probes: int, seed: int
) -> BloomFilter:
    """Build a filter of ``num_words`` words. Executors set the bits, and only the merged words are collected."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = hash_strings(batch["key"], seed)
            bits = np.sort(
                np.concatenate(
                    [
                        _probe_bit_positions(hashes, probe, num_words)
                        for probe in range(probes)
                    ]
                )
            )
            starts = np.flatnonzero(run_start_mask(bits >> 6))
            yield pa.record_batch(
                {
                    "at": bits[starts] >> 6,
                    "word": np.bitwise_or.reduceat(1 << (bits & 63), starts),
                }
            )

    partial_words = keys.mapInArrow(set_bits, "at bigint, word bigint")
    merged = partial_words.groupBy("at").agg(bit_or("word").alias("word")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[merged["at"].to_numpy()] = merged["word"].to_numpy()
    return BloomFilter(words, probes, seed)


def _probe_bit_positions(hashes: np.ndarray, probe: int, num_words: int) -> np.ndarray:
    return (
        splitmix64_mix(hashes + np.uint64(probe)) % np.uint64(64 * num_words)
    ).astype(np.int64)


def _find_false_positives(
    level: BloomFilter, members: ScratchTable, candidates: DataFrame
) -> ScratchTable:
    def apply_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(level.passing(batch["key"]))

    positives = candidates.mapInArrow(apply_filter, "key string").distinct()
    return materialize(positives.join(members.rows, "key", "left_anti"))
