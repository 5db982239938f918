"""SparkSession builder with defaults tuned for these jobs.

Other sessions work too. On a cluster, any session must set ``spark.checkpoint.dir`` to a shared directory.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Allow small partitions: adjacency lists take far more work per megabyte than flat rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Iterations and micro-batches repeat the same plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression dominates plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "trigraph", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Entries in ``conf`` extend or override the defaults."""
    settings = {**SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
