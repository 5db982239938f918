"""Read the corpus tables in a data directory with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Default Parquet row group size. A row group is the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_all_cores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, for expensive processing that doesn't depend on row order.

    A table stored as one small file would be processed by a single task, so it is repartitioned to the
    default parallelism. Any other table is read without a shuffle.
    """
    df = read_table(spark, data_dir, name)
    files = (
        spark.read.format("binaryFile")
        .load(f"{data_dir}/{name}.parquet")
        .select("length")
        .take(2)
    )
    if len(files) == 1 and files[0].length <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
