"""A Bloom filter that prunes most unmatched rows before a shuffle join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from trigraph.plans.limits import BROADCAST_BYTES, BROADCAST_ROWS

# A key sets one bit in each 64-bit word of its slot.
_WORDS, _SLOT_BYTES = 6, 64
# The false positive rate is 1 in 250 at the target load and 1 in 3 at the maximum, where filtering no longer helps.
_KEYS_PER_SLOT, _MOST_KEYS_PER_SLOT = 32, 112


def split_by_candidate_keys(
    df: DataFrame, keys: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely don't.

    The columns of ``keys`` must have the same names and types in ``df``. The filter stays within the
    broadcast limits; if ``num_keys`` is too large for that, all rows are candidates. Follow it with an
    inner or outer join, because Spark would push a semi or anti join below the filter.
    """
    num_slots = min(
        math.ceil(num_keys / _KEYS_PER_SLOT),
        BROADCAST_ROWS.of(df),
        BROADCAST_BYTES.of(df) // _SLOT_BYTES,
    )
    if num_keys >= num_slots * _MOST_KEYS_PER_SLOT:
        return df, df.limit(0)
    key_hash = xxhash64(*keys.columns).alias("_code")
    slot = expr(f"pmod(_code >> {6 * _WORDS}, {num_slots})")
    masks = {
        f"_word{word}": f"(1L << int((_code >> {6 * word}) & 63))"
        for word in range(_WORDS)
    }
    bloom_filter = (
        keys.select(key_hash)
        .repartition(slot)
        .withColumn("_slot", slot)
        .groupBy("_slot")
    )
    bloom_filter = bloom_filter.agg(
        *(expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    )
    joined = (
        df.select("*", key_hash)
        .withColumn("_slot", slot)
        .join(broadcast(bloom_filter), "_slot", "left")
    )
    may_match = expr(
        " AND ".join(
            f"(coalesce({word}, 0) & {mask}) != 0" for word, mask in masks.items()
        )
    )
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)
