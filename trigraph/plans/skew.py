"""Skew-resistant joins based on key salting.

Salts are hashes of the row content rather than random numbers, so a retried task assigns every row
to the same partition as the failed attempt.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trigraph.plans.limits import HOT_KEY_ROWS, TASK_ROWS
from trigraph.plans.scratch import ScratchTable, materialize
from trigraph.plans.sizes import can_broadcast, estimate_row_bytes, estimate_total_bytes

# Maximum number of hot keys inlined in the query plan. The rest are tracked by slot (hash modulo
# _HASH_SLOTS). This bounds the plan size, at the cost of also salting other keys in the same slot.
MAX_EXPLICIT_HOT_KEYS = 2_000
_HASH_SLOTS = 1 << 16
# With this many expected sample rows, a key is almost never missed and its count is accurate to about 20%.
_SAMPLED_ROWS_PER_KEY = 30
# Shuffling one row costs about as much as 100 row comparisons inside a join.
_COMPARISONS_PER_ROW = 100


def shuffled(df: DataFrame, size: int | None) -> DataFrame:
    """Add a shuffle join hint to the smaller side of a join, which has at most about ``size`` rows.

    Uses a shuffle hash join if each partition fits in memory, which avoids sorting the other side.
    Otherwise falls back to a sort-merge join, which can spill to disk.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_in_memory = size is not None and size <= num_partitions * TASK_ROWS.of(df)
    return df.hint("shuffle_hash" if fits_in_memory else "merge")


def with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Hint the smaller side (at most ``size`` rows) of an unskewed join, preferring a broadcast if it fits."""
    return broadcast(df) if can_broadcast(df, size) else shuffled(df, size)


def estimate_key_counts(
    df: DataFrame,
    key: Sequence[str],
    threshold: float,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Estimate each key's row count as ``size``, sampling just enough for counts above ``threshold``.

    If ``transform`` is given, the estimates are for ``transform(df)``.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / threshold)
    sample = df.sample(fraction, seed=0)
    return (
        (transform(sample) if transform else sample)
        .groupBy(*key)
        .agg((count("*") / fraction).alias("size"))
    )


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets per hot key, indexed by the key's 64-bit hash or by its hash slot."""

    pieces: Mapping[int, int] = field(default_factory=dict)
    pieces_by_slot: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, key: Sequence[str], load: Column
    ) -> HotKeys:
        """Detect hot keys from a DataFrame with one row per key, where ``load`` is the key's row count."""
        rows_per_bucket = HOT_KEY_ROWS.of(counts_df)
        num_buckets = ceil(load / rows_per_bucket).alias("pieces")
        hot_df = counts_df.select(xxhash64(*key).alias("code"), num_buckets).filter(
            "pieces > 1"
        )
        top_keys = dict(
            hot_df.orderBy(desc("pieces")).limit(MAX_EXPLICIT_HOT_KEYS).collect()
        )
        if len(top_keys) < MAX_EXPLICIT_HOT_KEYS:
            return cls(top_keys)
        overflow_df = hot_df.filter(col("pieces") <= min(top_keys.values()))
        return cls(
            top_keys,
            dict(
                overflow_df.groupBy(expr(f"pmod(code, {_HASH_SLOTS})"))
                .max("pieces")
                .collect()
            ),
        )

    @classmethod
    def from_sample(
        cls,
        df: DataFrame,
        key: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> HotKeys:
        """Detect the hot keys of ``df``, or of ``transform(df)`` if given, from a small sample."""
        return cls.from_counts(
            estimate_key_counts(df, key, HOT_KEY_ROWS.of(df), transform),
            key,
            col("size"),
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds(self, key: Sequence[str]) -> Column:
        """Return a predicate that is true where ``key`` has more than one salt bucket."""
        return self._pieces_of(key) > 1

    def scatter(
        self, df: DataFrame, key: Sequence[str], salt_col: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``salt_col``, spreading hot keys across salt buckets by hashing the ``by`` columns (default: all)."""
        # Keep the salt non-nullable, or Spark evaluates it again in a null filter pushed below the join.
        return df.withColumn(
            salt_col,
            coalesce(pmod(F.hash(*(by or ["*"])), self._pieces_of(key)), lit(0)),
        )

    def replicate(self, df: DataFrame, key: Sequence[str], salt_col: str) -> DataFrame:
        """Add ``salt_col``, replicating each hot key's rows to all of its salt buckets."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self._pieces_of(key) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: Sequence[str],
        how: str = "inner",
        also: Sequence[str] = (),
        size: int | None = None,
    ) -> DataFrame:
        """Shuffle-join a skewed ``df`` with ``lookup_df``, which has about ``size`` rows and few per key.

        Joins on ``key`` and the columns in ``also``, salting any hot keys.
        """
        join_keys = [*also, *key]
        if self:
            df = self.scatter(df, key, "_salt")
            lookup_df = self.replicate(lookup_df, key, "_salt")
            join_keys.append("_salt")
        return df.join(shuffled(lookup_df, size), join_keys, how).drop("_salt")

    def _pieces_of(self, key: Sequence[str]) -> Column:
        if not self:
            return lit(1)
        hash_sql = f"xxhash64({', '.join(key)})"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.pieces.items()
        )
        by_hash = when(
            expr(f"{hash_sql} IN ({hot_hashes})"),
            expr(f"map({map_entries})[{hash_sql}]"),
        )
        if not self.pieces_by_slot:
            return by_hash.otherwise(1)
        by_slot = from_json(
            lit(str([self.pieces_by_slot.get(slot, 1) for slot in range(_HASH_SLOTS)])),
            "array<int>",
        )
        return by_hash.otherwise(by_slot[expr(f"int(pmod({hash_sql}, {_HASH_SLOTS}))")])


class LookupTable:
    """A materialized table with one row per key, for joins with large and possibly skewed DataFrames.

    Uses a broadcast join if its row count and byte size are within the limits, and a salted shuffle join otherwise.
    ``load`` names a column with the expected number of lookups per key, such as a degree. Providing
    it avoids the sampling pass otherwise needed to detect hot keys.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        load: str | None = None,
        **metrics: Column,
    ):
        if load:
            metrics["_max_load"] = F.max(load)
        if not isinstance(estimate_row_bytes(df), int):
            metrics["_bytes"] = estimate_total_bytes(df)
        self.key = tuple(key)
        self.stored = materialize(df, **metrics)
        self.rows = self.stored.rows
        self.size = self.stored.count
        self._load = load

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough for a broadcast join."""
        return can_broadcast(
            self.stored.rows, self.size, self.stored.metrics.get("_bytes")
        )

    @cached_property
    def hot(self) -> HotKeys:
        """The keys whose ``load`` exceeds the hot key threshold."""
        if (self.stored.metrics["_max_load"] or 0) <= HOT_KEY_ROWS.of(self.rows):
            return HotKeys()
        return HotKeys.from_counts(self.stored.rows, self.key, col(self._load))

    def view(
        self, transform: Callable[[DataFrame], DataFrame], size: int | None = None
    ) -> LookupTable:
        """Filter or project the table without materializing it again. ``transform`` must not add rows.

        ``size`` is the resulting row count, if known.
        """
        result = copy.copy(self)
        result.rows = transform(self.rows)
        result.size = self.size if size is None else size
        return result

    def join(
        self,
        df: DataFrame,
        on: str | None = None,
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join ``df`` with the lookup table on the table's key.

        If ``on`` is given, that column of ``df`` is matched against the last key column, and its name
        is appended to the table's non-key columns: looking up ``degree`` on ``u`` adds ``degree_u``.
        """
        key, lookup_df = list(self.key), self.rows
        if on:
            renames = {
                name: f"{name}_{on}" for name in lookup_df.columns if name not in key
            } | {key[-1]: on}
            key[-1], lookup_df = on, lookup_df.withColumnsRenamed(renames)
        if self.fits_broadcast:
            return df.join(broadcast(lookup_df), key, how)
        if hot is None:
            hot = self.hot if self._load else HotKeys.from_sample(df, key)
        return hot.join(df, lookup_df, key, how, size=self.size)

    def join_each(
        self,
        df: DataFrame,
        columns: Sequence[str],
        how: str = "inner",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join the lookup table once for each of ``columns``, such as both endpoints of an edge."""
        for column in columns:
            df = self.join(df, column, how, hot)
        return df


def tiled_self_join(table: ScratchTable, key: str, condition: Column) -> DataFrame:
    """Self-join on ``key`` and filter by ``condition``, salting large groups to split them across tasks.

    Non-key columns from the two sides get the suffixes ``_1`` and ``_2``.
    """
    return _self_join(
        table.rows, key, _find_large_groups(table.rows, key), table.count
    ).filter(condition)


def expanded_self_join(
    materialized_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    size: int,
    key: str,
    condition: Column,
) -> DataFrame:
    """Self-join ``transform(materialized_df)``, which has at most ``size`` rows, like :func:`tiled_self_join`.

    Small groups are joined separately from the salted ones so that both sides can reuse one shuffle.
    """
    df = transform(materialized_df)
    hot_keys = _find_large_groups(materialized_df, key, transform)
    cold_df = df.filter(~hot_keys.holds([key]))
    hot_df = df.filter(hot_keys.holds([key]))
    return (
        _self_join(cold_df, key, HotKeys(), size)
        .union(_self_join(hot_df, key, hot_keys, size))
        .filter(condition)
    )


def _find_large_groups(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> HotKeys:
    counts_df = estimate_key_counts(
        df, [key], math.sqrt(HOT_KEY_ROWS.of(df) * _COMPARISONS_PER_ROW), transform
    )
    return HotKeys.from_counts(
        counts_df, [key], F.pow("size", 2) / _COMPARISONS_PER_ROW
    )


def _self_join(df: DataFrame, key: str, hot_keys: HotKeys, size: int) -> DataFrame:
    left_df, right_df = (
        df.withColumnsRenamed(
            {name: f"{name}_{side}" for name in df.columns if name != key}
        )
        for side in (1, 2)
    )
    return hot_keys.join(left_df, right_df, [key], size=size)
