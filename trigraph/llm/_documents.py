"""Helpers for filtering documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trigraph.plans.scratch import materialize
from trigraph.plans.skew import with_join_hint


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_doc_ids(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``rejected``. A small id set is broadcast to avoid shuffling text."""
    id_col = unique_column_name(documents, "rejected_id")
    ids = materialize(rejected.select(col("doc_id").alias(id_col)).distinct())
    return documents.join(
        with_join_hint(ids.rows, ids.count),
        col("doc_id").eqNullSafe(col(id_col)),
        "left_anti",
    )
