"""Read folders of raw files into the loaders' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64

from listingloom.sources.positions import number_rows, with_file_position


def read_raw_capture_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON Lines files as ``capture_lines``, numbering lines across files in file name order.

    Adding a file can shift existing ``line_id`` values, so each line also has a ``line_no`` within its own file.
    """
    lines = number_rows(
        with_file_position(spark.read.text(folder), col("value")), "line_id"
    )
    return lines.select(
        "line_id",
        col("file").alias("file_name"),
        col("value").alias("line_text"),
        "line_no",
    )


def read_raw_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the JSON and CSV files in a folder as ``export_files``.

    ``file_id`` is a hash of the path and content, so a file modified by a later run is imported again.
    """
    files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{json,csv}"
    )
    return files.select(
        xxhash64("path", "content").alias("file_id"),
        col("path").alias("file_name"),
        col("modificationTime").alias("written_at"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )
