"""Fetch health metrics: daily failures, outage windows and the most requested URLs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    octet_length,
    spark_partition_id,
)

from listingloom.functions.times import time_bucket_start, time_bucket, utc_day
from listingloom.operators.captures import THROTTLED_STATUS, is_answered
from listingloom.operators.records import stack_batches
from listingloom.operators.sliced_window import SlicedWindow

_MINUTE = timedelta(minutes=1)
_MINUTES_PER_DAY = 1440
_SKETCH_BUCKETS = 1000


def get_fetch_outcomes(captures: DataFrame) -> DataFrame:
    """Project captures to their fetch outcome columns, dropping page keys and bodies."""
    return captures.select(
        "capture_id",
        "fetched_at",
        "status",
        is_answered().alias("answered"),
        octet_length("body").alias("bytes"),
    )


def build_failure_aggregates() -> list[Column]:
    """Return the ``fetches``, ``failures`` and ``throttled`` aggregate expressions for fetch outcomes."""
    return [
        count("*").alias("fetches"),
        count_if(~col("answered")).alias("failures"),
        count_if(col("status") == THROTTLED_STATUS).alias("throttled"),
    ]


def is_majority_failed() -> Column:
    return 2 * col("failures") > col("fetches")


def compute_daily_health(captures: Mapping[str, DataFrame]) -> DataFrame:
    """Count requests and each type of failure per capture kind and UTC day."""
    status = col("status")
    answered = col("answered")
    return (
        _union_fetch_outcomes(captures)
        .groupBy(col("source").alias("kind"), utc_day("fetched_at").alias("day"))
        .agg(
            count("*").alias("fetches"),
            count_if(status.isNull()).alias("no_reply"),
            count_if(status.between(400, 499)).alias("client_errors"),
            count_if(status >= 500).alias("server_errors"),
            count_if((status < 400) & ~answered).alias("no_body"),
            count_if(answered).alias("answered"),
            (count_if(~answered) / count("*")).alias("failure_rate"),
            F.sum(coalesce("bytes", lit(0))).alias("body_bytes"),
        )
    )


def find_outage_windows(captures: Mapping[str, DataFrame]) -> DataFrame:
    """Find maximal runs of consecutive minutes that each have a failure rate above 50% (gaps and islands)."""
    counts = (
        _union_fetch_outcomes(captures)
        .groupBy(time_bucket("fetched_at", _MINUTE).alias("minute"))
        .agg(*build_failure_aggregates())
    )
    window = SlicedWindow([], ["minute"], floor(col("minute") / _MINUTES_PER_DAY))
    ranked = window.running_sum(counts.filter(is_majority_failed()), "rank", lit(1))
    outages = ranked.groupBy((col("minute") - col("rank")).alias("stretch")).agg(
        time_bucket_start(F.min("minute"), _MINUTE).alias("window_start"),
        time_bucket_start(F.max("minute") + 1, _MINUTE).alias("window_end"),
        *[F.sum(name).alias(name) for name in ("fetches", "failures", "throttled")],
    )
    return outages.drop("stretch")


def find_hot_urls(captures: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate row counts for URLs with at least ``min_share`` of all rows; URLs below half that are never reported.

    Tasks build fixed-size frequent-items sketches, and only the sketches are shuffled. They are merged in
    buckets so that no single task receives them all. A bucket's sketch and its top-k list each add an error of at
    most about a tenth of ``min_share``, so the error in the summed counts is less than a quarter of ``min_share``.
    """
    top_urls = call_function(
        "approx_top_k", col("url"), lit(ceil(10 / min_share)), lit(ceil(20 / min_share))
    )
    return (
        captures.select("url", (spark_partition_id() % _SKETCH_BUCKETS).alias("lane"))
        .groupBy("lane")
        .agg(top_urls.alias("top"))
        .select(inline("top"))
        .groupBy(col("item").alias("url"))
        .agg(F.sum("count").alias("fetches"))
        .withColumn("total_rows", captures.agg(count("*")).scalar())
        .filter(col("fetches") >= 0.75 * min_share * col("total_rows"))
    )


def _union_fetch_outcomes(captures: Mapping[str, DataFrame]) -> DataFrame:
    """Union the fetch outcomes of all capture kinds and deduplicate by source and capture ID."""
    outcomes = stack_batches(
        **{kind: get_fetch_outcomes(df) for kind, df in captures.items()}
    )
    return outcomes.dropDuplicates(["source", "capture_id"])
