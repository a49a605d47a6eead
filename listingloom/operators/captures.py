"""Select the latest capture per key and classify captures by response status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    max_by,
    posexplode,
    struct,
    when,
)

from listingloom.operators.extract import Extractor, extract
from listingloom.operators.keys import join_null_safe, last_per_key
from listingloom.operators.sieve import build_sieve, filter_by_bitmap
from listingloom.sources.tables import CAPTURE_ORDER

# HTTP status codes the site returns for removed listings and for rate limiting.
WITHDRAWN_STATUSES = (404, 410)
THROTTLED_STATUS = 429


def is_answered() -> Column:
    """Return whether a capture has a body and a status below 400. The result is never null."""
    return col("status").isNotNull() & (col("status") < 400) & col("body").isNotNull()


def is_withdrawn() -> Column:
    return col("status").isNotNull() & col("status").isin(*WITHDRAWN_STATUSES)


def get_latest_captures(
    captures: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest capture per key, even if it is unanswered. There is no fallback to earlier captures."""
    return last_per_key(captures, key, CAPTURE_ORDER, *aggregates)


def get_latest_captures_for_urls(captures: DataFrame, urls: DataFrame) -> DataFrame:
    """Return the latest capture for each ``url`` in ``urls``, selecting on metadata before reading any bodies."""
    metadata = captures.select("url", *CAPTURE_ORDER)
    matched_metadata = join_null_safe(
        metadata, urls.select("url").distinct(), ["url"], "left_semi"
    )
    return get_captures_by_id(captures, get_latest_captures(matched_metadata, ["url"]))


def get_captures_by_id(captures: DataFrame, capture_ids: DataFrame) -> DataFrame:
    """Return the captures whose id is in ``capture_ids``, deduplicated by id.

    A plain join would shuffle every body, so a bitmap of the ids pre-filters the captures during the scan.
    """
    distinct_ids = capture_ids.select("capture_id").distinct()
    prefiltered = filter_by_bitmap(
        captures, col("capture_id"), build_sieve(distinct_ids, col("capture_id"))
    )
    return prefiltered.dropDuplicates(["capture_id"]).join(
        distinct_ids, "capture_id", "left_semi"
    )


def parse_bodies(captures: DataFrame, **extractors: Extractor) -> DataFrame:
    """Replace ``body`` with ``answered`` and the extracted columns. Unanswered captures are parsed as empty pages."""
    passthrough_cols = [name for name in captures.columns if name != "body"]
    flagged = captures.withColumn("answered", is_answered())
    return extract(
        flagged,
        when(col("answered"), col("body")),
        [*passthrough_cols, "answered"],
        **extractors,
    )


def compact_captures(captures: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the latest capture and the latest answered capture per key, along with the key's original capture count."""
    capture = struct(*[name for name in captures.columns if name not in key])
    sort_key = struct(*CAPTURE_ORDER)
    latest_per_key = captures.groupBy(*key).agg(
        max_by(capture, sort_key).alias("latest"),
        max_by(capture, when(is_answered(), sort_key)).alias("answer"),
    )
    counts = captures.groupBy(*key).agg(
        count_distinct("capture_id").alias("key_captures")
    )
    latest_and_answered = when(
        col("answer.capture_id") != col("latest.capture_id"), array("latest", "answer")
    )
    return (
        latest_per_key.join(counts, list(key))
        .select(
            *key,
            "key_captures",
            posexplode(coalesce(latest_and_answered, array("latest"))),
        )
        .select(*key, "col.*", "pos", "key_captures")
        .select(*captures.columns, (col("pos") == 0).alias("is_latest"), "key_captures")
    )
