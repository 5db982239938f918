"""Encode job parameters as array literals, so rows can be exploded over them without a join."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def struct_array(records: Sequence[Mapping[str, object]], schema: str) -> Column:
    """Build an array literal with one struct per record. ``schema`` is a DDL string such as ``a int, b string``."""
    return from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns."""
    return spark.range(1, numPartitions=1).drop("id")


def explode_parameters(spark: SparkSession, parameters: Column) -> DataFrame:
    """Explode an array literal into one row per struct."""
    return single_row_df(spark).select(inline(parameters))
