"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``, where ``sf_dir`` is the directory of
corpus tables. All stages but the last preserve the input columns. Empty input yields empty output;
see each operator's docstring for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trigraph.llm.decontamination import drop_contaminated
from trigraph.llm.mixing import mix_documents
from trigraph.llm.near_duplicates import drop_near_duplicates
from trigraph.llm.quality import drop_low_quality, fit_quality_model
from trigraph.llm.queries import SHARDS, standard_curriculum
from trigraph.llm.sharding import assign_shards_in_order
from trigraph.llm.tables import read_table
from trigraph.plans.scratch import materialize, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the ``labels`` table. Keep all if none are labeled."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each group's lowest id and all blank texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice by source weight, in training order. Blank texts are dropped."""
    return mix_documents(docs, standard_curriculum(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots preserve row order, so every shard follows the curriculum."""
    return assign_shards_in_order(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            previous_checkpoint, checkpoint = checkpoint, materialize(
                stage(spark, docs, sf_dir)
            )
            scope.keep(checkpoint)
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
    return docs
