"""Size thresholds for choosing between query plans. They are session settings and never affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """A row or byte threshold that can be tuned with ``spark.conf.set(limit.key, ...)``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Read the limit from the session that ``df`` belongs to."""
        return self.within(df.sparkSession)

    def within(self, spark: SparkSession) -> int:
        """Read the limit from a session."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows and bytes for broadcasting a lookup table. Larger tables use a shuffle join.
BROADCAST_ROWS = Limit("spark.trigraph.broadcastRows", 500_000)
BROADCAST_BYTES = Limit("spark.trigraph.broadcastBytes", 32 << 20)

# A key with more rows than this is hot, and its rows are split into groups of about this size.
HOT_KEY_ROWS = Limit("spark.trigraph.hotKeyRows", 50_000)

# Approximate maximum rows that one task holds in memory: a hash join's build side, or a block being peeled.
TASK_ROWS = Limit("spark.trigraph.taskRows", 4_000_000)

# Approximate maximum rows per bucket of a stored table. A lookup has to read at least one whole bucket.
BUCKET_ROWS = Limit("spark.trigraph.bucketRows", 2_000_000)

# Components are contracted until at most this many edges remain, then merged in a single task.
FINISH_LINKS = Limit("spark.trigraph.finishLinks", 200_000)
