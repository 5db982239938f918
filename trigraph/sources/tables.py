"""Read and write the Parquet tables in a data directory, using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "raw_edges": "src bigint, dst bigint",
    "edge_lines": "dataset string, file_name string, line_no bigint, line_text string",
    "edge_changes": (
        "change_id bigint, src bigint, dst bigint, op string, changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "candidate_pairs": "pair_id bigint, src bigint, dst bigint, accepted int",
    "vertex_labels": "vertex bigint, is_spam int",
    "colorings": "coloring_id bigint, num_colors int, a bigint, b bigint, p bigint",
    "job_requests": "request_id bigint, colors_arg string, runs_arg string, flag_arg string, dataset string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_linenumber int",
    "basket_items": "line_id bigint, order_id bigint, item_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
