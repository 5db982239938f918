"""Read and write edge lists as headerless text files with one ``<integer>,<integer>`` per line."""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    left,
    lit,
    raise_error,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
)

from trigraph import filesystem
from trigraph.functions.edge_text import get_rejection_reason, format_edge, parse_edge
from trigraph.graph import Graph
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import LookupTable
from trigraph.sources.text_files import (
    EXPORT_ARCHIVE,
    EXPORT_MARKER,
    InspectedLines,
    line_origin,
)

_log = logging.getLogger(__name__)

_MAX_EXCERPT_CHARS = 200


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``src`` and ``dst`` columns; both are null for a malformed line."""
    return _expand_struct(lines, parse_edge(col("line_text")))


def parse_lines_strictly(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``src`` and ``dst``, failing on a malformed line with its file name and the reason."""
    line = col("line_text")
    error_message = format_string(
        "bad edge line (%s) in %s: %s",
        get_rejection_reason(line),
        "file_name",
        left(line, lit(_MAX_EXCERPT_CHARS)),
    )
    return _expand_struct(lines, coalesce(parse_edge(line), raise_error(error_message)))


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`parse_lines` rejected, each with its ``reason``."""
    return (
        parsed_df.filter("src IS NULL")
        .drop("src", "dst")
        .withColumn("reason", get_rejection_reason(col("line_text")))
    )


def line_counts(parsed_df: DataFrame) -> DataFrame:
    """Count valid lines (``num_edges``) and malformed lines (``bad_lines``) per ``dataset``."""
    flags_df = parsed_df.selectExpr(
        "dataset", "int(src IS NOT NULL) AS num_edges", "int(src IS NULL) AS bad_lines"
    )
    return union_and_sum(flags_df, by=["dataset"])


def clean_datasets(parsed_df: DataFrame) -> LookupTable:
    """Return the datasets that have no malformed lines, with their ``num_edges``."""
    rejection_metrics = {
        "refused": expr("count_if(bad_lines > 0)"),
        "first": expr("min(if(bad_lines > 0, dataset, NULL))"),
    }
    counts = LookupTable(
        line_counts(parsed_df), ["dataset"], load="num_edges", **rejection_metrics
    )
    if counts.stored.metrics["refused"]:
        _log.warning(
            "refused %(refused)d dataset(s) that hold bad lines, first %(first)r",
            counts.stored.metrics,
        )
    return counts.view(lambda df: df.filter("bad_lines = 0").drop("bad_lines"))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read files, directories or glob patterns into one DataFrame of ``file_name, line_text``.

    Directories are read recursively. Data under a hidden name (starting with ``_`` or ``.``) raises ``ValueError``.
    """
    raw_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    lines = raw_df.select("_metadata.file_path", "value", line_origin()).toDF(
        "file_name", "line_text", "origin"
    )
    inspected = InspectedLines(lines, paths)
    inspected.refuse_hidden_files()
    return inspected.with_byte_order_marks()


def read_edge_list(spark: SparkSession, *paths: str) -> DataFrame:
    """Read edge files as ``src, dst``, one row per line. Any action that scans a malformed line fails."""
    return parse_lines_strictly(read_lines(spark, *paths)).select("src", "dst")


def export_edge_list(graph: Graph, path: str) -> None:
    """Write the simple graph's edges as text files under ``path``, replacing any previous export.

    Files are written to a staging directory that is then renamed, so readers never see a mix of two
    exports, and a failed write leaves the previous export intact. Superseded exports are archived in the
    hidden ``.trigraph-exports`` directory next to ``path``. Raises ``FileExistsError`` if ``path`` is
    non-empty and is not an export.
    """
    graph.require_single()
    spark = graph.spark
    if filesystem.list_names(spark, path, "*") and not filesystem.exists(
        spark, f"{path}/{EXPORT_MARKER}"
    ):
        raise FileExistsError(f"{path} holds something other than an export")
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    archive_prefix = f"{parent}/{EXPORT_ARCHIVE}/_{hadoop_path.getName()}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid4().hex[:8]}"
    graph.edges.select(format_edge("u", "v")).write.text(f"{archive_prefix}-draft")
    filesystem.publish_text(spark, f"{archive_prefix}-draft", EXPORT_MARKER, "")
    if filesystem.exists(spark, path):
        filesystem.rename(spark, path, f"{archive_prefix}-superseded")
    filesystem.rename(spark, f"{archive_prefix}-draft", path)


@dataclass(frozen=True)
class DatasetFolders:
    """A root with one directory of edge files per dataset, read as ``dataset, file_name, line_text``.

    The layout is ``<root>/<dataset>/<file>``. Files may be nested in subdirectories, and a file directly
    under the root is its own dataset. With ``partitioned``, the layout uses Hive-style partitioning,
    ``<root>/dataset=<name>/file_name=<name>/<parts>``, with URL-encoded names.
    """

    spark: SparkSession
    root: str
    partitioned: bool = False

    @classmethod
    def restore(cls, archive_df: DataFrame, root: str) -> DatasetFolders:
        """Write a table of archived lines as partitioned text files under the new directory ``root``."""
        partition_cols = [
            url_encode(name).alias(name) for name in ("dataset", "file_name")
        ]
        archive_df.select(*partition_cols, "line_text").write.partitionBy(
            "dataset", "file_name"
        ).text(root)
        spark = archive_df.sparkSession
        return cls(
            spark,
            root,
            partitioned=bool(filesystem.list_names(spark, root, "dataset=*")),
        )

    def lines(self) -> DataFrame:
        """Read the lines of all datasets. Hidden data files raise ``ValueError`` unless ``partitioned`` is set."""
        inspected = InspectedLines(self._load(self.spark.read), [self.root])
        if not self.partitioned:
            inspected.refuse_hidden_files()
        return inspected.with_byte_order_marks()

    def file_count(self) -> int:
        """Count the non-empty files without opening them."""
        return (
            self.spark.read.format("binaryFile")
            .load(self.root, recursiveFileLookup=True)
            .count()
        )

    def line_stream(self, files_per_batch: int) -> DataFrame:
        """Stream lines and their ``origin`` from existing and new files. Hidden files are skipped as incomplete."""
        return self._load(
            self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        )

    def clean_edges(self) -> DataFrame:
        """Return one ``dataset, src, dst`` row per line, excluding any dataset that has a malformed line."""
        parsed_df = materialize(
            parse_lines(self.lines()).select("dataset", "src", "dst")
        ).rows
        return clean_datasets(parsed_df).join(parsed_df, how="left_semi")

    def _load(self, reader) -> DataFrame:
        if self.partitioned:
            # An explicit schema prevents a partition value like 007 from being inferred as a number.
            raw_df = reader.schema(
                "value string, dataset string, file_name string"
            ).text(self.root, lineSep="\n")
            encoded_cols = [
                coalesce(name, lit("")) for name in ("dataset", "file_name")
            ]
        else:
            raw_df = reader.text(self.root, lineSep="\n", recursiveFileLookup=True)
            fs, root = filesystem.resolve_hadoop_path(self.spark, self.root)
            root_pattern = (
                f"^[^/]*(//[^/]*)?(/[^/]+){{{fs.makeQualified(root).depth()}}}/"
            )
            relative_path = replace(
                regexp_replace("_metadata.file_path", root_pattern, ""),
                lit("+"),
                lit("%2B"),
            )
            encoded_cols = [
                substring_index(relative_path, "/", 1),
                regexp_replace(relative_path, "^[^/]*/", ""),
            ]
        lines = raw_df.select(*map(url_decode, encoded_cols), "value", line_origin())
        return lines.toDF("dataset", "file_name", "line_text", "origin")


def _expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns using a generator expression.

    The optimizer neither inlines a generator into downstream filters nor prunes it, so each line is
    parsed once and is validated even when the rows are only counted.
    """
    return df.select("*", inline(array(struct_col)))
