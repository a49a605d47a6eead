"""Approximate distinct listing counts using HyperLogLog sketches that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from listingloom.functions.times import utc_month

# A sketch has 2**14 registers: at most 16 KB, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def build_monthly_sketches(records: DataFrame) -> DataFrame:
    """Return the exact row count and a HyperLogLog sketch of listing ids for each UTC month."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("listing_id"), _HLL_LG_CONFIG_K)
    by_month = records.groupBy(utc_month("seen_at").alias("month"))
    return by_month.agg(count("*").alias("received"), sketch.alias("sketch"))


def estimate_distinct_listings(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct listing counts. Expects one input row per month."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_sketches.select(
        "month",
        "received",
        hll_sketch_estimate("sketch").alias("listings"),
        hll_sketch_estimate(cumulative_sketch).alias("listings_so_far"),
    )
