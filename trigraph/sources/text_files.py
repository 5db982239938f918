"""Detect hidden files and byte order marks (BOMs), which Spark's text reader silently skips.

Both are detected by reconciling byte counts. Executors sum the line lengths of each file: a file larger
than that sum starts with a BOM, and a directory larger than its scanned files contains hidden ones. No
file is opened on the driver, and file names stay in DataFrames. The cost is one extra parallel scan.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    monotonically_increasing_id,
    row_number,
    substring_index,
    when,
)

from trigraph import filesystem
from trigraph.plans.aggregates import union_and_sum
from trigraph.plans.scratch import materialize
from trigraph.plans.skew import HotKeys, LookupTable

# The marker file inside an export directory, and the sibling directory for staged and superseded exports.
EXPORT_MARKER = "_EXPORT"
EXPORT_ARCHIVE = ".trigraph-exports"
# Hidden names that writers use for metadata and temporary files.
_BOOKKEEPING = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(started|committed)_.*|\..*\.crc|_.*-(draft|superseded)"
    f"|{EXPORT_MARKER}|{re.escape(EXPORT_ARCHIVE)}"
)
_HIDDEN = re.compile(r"_[^=]*|\..*", re.DOTALL)
_HIDDEN_GLOB = "[_.]*"
# File extensions that Spark decompresses automatically.
_COMPRESSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
_MARK = "\N{BYTE ORDER MARK}"


def line_origin() -> Column:
    """Build the ``origin`` struct for a text scan: source ``file``, file ``size`` and split ``start`` offset."""
    fields = "_metadata.file_path AS file, _metadata.file_size AS size, _metadata.file_block_start AS start"
    return expr(f"struct({fields}) AS origin")


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add a ``line_order`` column that increases within each split. Must be applied directly after the scan."""
    return lines.withColumn("line_order", monotonically_increasing_id())


class InspectedLines:
    """Rows with a ``line_text`` and its :func:`line_origin`, plus per-file statistics computed on the executors.

    The lines must come directly from a scan or already have a ``line_order``. ``paths`` are the scan's
    input paths. They may be omitted for a micro-batch, where the trigger limits the number of files.
    """

    def __init__(self, lines: DataFrame, paths: Sequence[str] = ()):
        self._lines = lines
        self._paths = list(paths)
        self._spark = lines.sparkSession
        line_stats = lines.selectExpr(
            "origin.file",
            "origin.size",
            "octet_length(line_text) + 1L AS seen",
            _marks(_MARK),
        )
        file_stats = union_and_sum(line_stats, by=["file", "size"])
        file_stats = file_stats.withColumn(
            "compressed", substring_index("file", ".", -1).isin(*_COMPRESSIONS)
        )
        self._files = materialize(
            file_stats.withColumn("marked", expr("size > seen AND NOT compressed")),
            size=expr("coalesce(sum(size), 0)"),
            compressed=count_if("compressed"),
            marked=count_if("marked"),
        )

    def refuse_hidden_files(self) -> None:
        """Raise ``ValueError`` if the paths contain data under a hidden name that Spark would skip."""
        sizes = [filesystem.get_total_size(self._spark, path) for path in self._paths]
        if None in sizes or sum(sizes) != self._files.metrics["size"]:
            for path in self._paths:
                _refuse_hidden_names(self._spark, path)

    def with_byte_order_marks(self) -> DataFrame:
        """Return the lines with stripped BOMs restored. Only the first split of each file with a BOM is sorted."""
        lines = self._lines
        bom_files = self._marked_files()
        if bom_files and bom_files.size:
            lines = lines if "line_order" in lines.columns else with_line_order(lines)
            first_splits = lines.filter("origin.start = 0").withColumn(
                "file", col("origin.file")
            )
            # Each join key covers at most one split, so there are no hot keys.
            bom_df, no_bom_df = (
                bom_files.join(first_splits, how=how, hot=HotKeys())
                for how in ("left_semi", "left_anti")
            )
            is_first = (
                row_number().over(Window.partitionBy("file").orderBy("line_order")) == 1
            )
            restored_df = bom_df.withColumn(
                "line_text", concat(when(is_first, _MARK).otherwise(""), "line_text")
            )
            lines = lines.filter("origin.start > 0").unionByName(
                no_bom_df.union(restored_df).drop("file")
            )
        return lines.drop("origin", "line_order")

    def _marked_files(self) -> LookupTable | None:
        bom_files = self._files.rows.filter("marked").select("file")
        if not self._files.metrics["compressed"]:
            return (
                LookupTable(bom_files, ["file"])
                if self._files.metrics["marked"]
                else None
            )
        # The size check doesn't work for compressed files, so stream them through a reader that preserves BOMs.
        compressed_df = self._files.rows.filter("compressed").selectExpr(
            "file", "-marks AS marks"
        )
        paths = self._paths or [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(row.file))
            for row in compressed_df.collect()
        ]
        reader = self._spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{{{','.join(_COMPRESSIONS)}}}"
        )
        raw_df = reader.csv(
            paths,
            "line_text string",
            "\x01",
            "ISO-8859-1",
            quote="",
            multiLine=True,
            lineSep="\n",
        )
        raw_boms = raw_df.selectExpr(
            "_metadata.file_path AS file", _marks(codecs.BOM_UTF8.decode("ISO-8859-1"))
        )
        stripped_boms = union_and_sum(raw_boms, compressed_df, by=["file"]).filter(
            "marks > 0"
        )
        return LookupTable(bom_files.union(stripped_boms.select("file")), ["file"])


def _marks(bom: str) -> str:
    return f"int(startswith(line_text, '{bom}')) AS marks"


def _refuse_hidden_names(spark: SparkSession, path: str) -> None:
    """Glob each directory level and raise on hidden data. Only hidden names are fetched into the Python process."""
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    matches = (
        fs.globStatus(hadoop_path, filesystem.make_glob_filter(spark, _HIDDEN_GLOB))
        or []
    )
    candidates = [status for status in matches if status.isFile()]
    children = True
    while True:
        for status in candidates:
            name = status.getPath().getName()
            if _HIDDEN.fullmatch(name) and not _BOOKKEEPING.fullmatch(name):
                raise ValueError(
                    f"{status.getPath().toString()} would be skipped as hidden; rename or move it"
                )
        if not children:
            return
        candidates, children = (
            fs.globStatus(filesystem.resolve_hadoop_path(spark, f"{path}/{pattern}")[1])
            or []
            for pattern in (_HIDDEN_GLOB, "*")
        )
        path = f"{path}/*"
