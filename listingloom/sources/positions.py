"""Assign row numbers across files in file name order, without sorting the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, octet_length

from listingloom.operators.keys import broadcast_if_small
from listingloom.operators.sliced_window import with_exclusive_prefix_sum
from listingloom.storage import materialize


def with_file_position(scan: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` with each row's ``file`` name, ``split`` offset and a monotonically increasing ``line`` id."""
    return scan.select(
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        *columns,
    )


def number_rows(
    positioned_df: DataFrame, output_col: str, store: bool = True
) -> DataFrame:
    """Add zero-based row numbers: ``output_col`` across all files and ``line_no`` within each file.

    Rows are counted in one pass and numbered in a second, by default from a materialized copy. With ``store=False``
    both passes scan the source files, which suits files that are cheap to read and do not change while in use.
    """
    df = materialize(positioned_df) if store else _with_fixed_splits(positioned_df)
    counts = df.groupBy("file", "split").agg(
        F.min("line").alias("first"), count("*").alias("rows")
    )
    splits = materialize(
        with_exclusive_prefix_sum(counts, ["file", "split"], "earlier", col("rows"))
    )
    offsets = splits.select(
        "file",
        "split",
        (col("earlier") - col("first")).alias("shift"),
        F.min("earlier").over(Window.partitionBy("file")).alias("file_start"),
    )
    position = col("line") + col("shift")
    joined = df.join(
        broadcast_if_small(offsets, octet_length("file") + 32), ["file", "split"]
    )
    return joined.withColumns(
        {output_col: position, "line_no": position - col("file_start")}
    )


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's physical plan so that split assignments and ``line`` ids are stable across actions.

    Otherwise Spark recomputes the file partitions for each action from the current core count and configuration.
    """
    spark = scan.sparkSession
    rdd = scan._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, scan._jdf.schema(), False),
        spark,
    )
