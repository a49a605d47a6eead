"""Exact medians that, unlike the built-in ``median``, do not buffer all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, ln

from listingloom.operators.keys import join_null_safe

# Values in one bin differ by under 0.1%, and twenty orders of magnitude need fewer than 50,000 bins.
_BINS_PER_LOG_UNIT = 1024


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value: Column
) -> DataFrame:
    """Compute the ``size``, ``least``, ``median`` and ``greatest`` of a positive ``value`` for each key.

    A log-scale histogram locates the one or two bins that contain the median ranks, and only the distinct
    values in those bins are sorted. For an even count, the median is the mean of the two middle values.
    """
    values = df.select(*key, value.cast("double").alias("_value"))
    value_counts = values.groupBy(*key, "_value").agg(count("*").alias("_rows"))
    value_counts = value_counts.withColumn(
        "_bin", floor(ln("_value") * _BINS_PER_LOG_UNIT)
    )

    key_window = Window.partitionBy(*key)
    histogram = value_counts.groupBy(*key, "_bin").agg(
        F.sum("_rows").alias("_rows"),
        F.min("_value").alias("least"),
        F.max("_value").alias("greatest"),
    )
    median_bins = histogram.withColumns(
        {
            "_below": F.sum("_rows").over(key_window.orderBy("_bin")) - col("_rows"),
            "size": F.sum("_rows").over(key_window),
            "least": F.min("least").over(key_window),
            "greatest": F.max("greatest").over(key_window),
        }
    ).filter(_contains_median_rank())

    running_window = key_window.orderBy("_value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        join_null_safe(value_counts, median_bins.drop("_rows"), [*key, "_bin"], "inner")
        .withColumn(
            "_below",
            F.min("_below").over(running_window)
            + F.sum("_rows").over(running_window)
            - col("_rows"),
        )
        .filter(_contains_median_rank())
        .groupBy(*key, "size", "least", "greatest")
        .agg(avg("_value").alias("median"))
    )


def _contains_median_rank() -> Column:
    """Check whether the rank range ``(_below, _below + _rows]`` contains a median rank."""
    return (2 * col("_below") <= col("size")) & (
        2 * (col("_below") + col("_rows")) >= col("size")
    )
