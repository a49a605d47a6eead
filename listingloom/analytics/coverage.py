"""Crawl coverage reports: pages to refetch and index pages that duplicate earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    posexplode,
    struct,
    try_add,
    when,
)

from listingloom.operators.captures import (
    is_answered,
    is_withdrawn,
    get_latest_captures,
)
from listingloom.operators.details import extract_details
from listingloom.operators.keys import join_lookup
from listingloom.operators.sliced_window import SlicedWindow
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import CAPTURE_ORDER, PAGE_KEY
from listingloom.storage import materialize

_OFFSETS_PER_SLICE = 2**16


def refetch_queue(
    previews: DataFrame, detail_captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Return HTTP(S) card URLs whose detail page is missing, failed, empty or older than the card, unless withdrawn."""
    cards = (
        previews.filter(col("url").rlike(r"\Ahttps?://"))
        .groupBy("url")
        .agg(count("*").alias("cards"), F.max("fetched_at").alias("last_card_at"))
    )
    last_success = F.max(when(is_answered(), struct(*CAPTURE_ORDER))).alias(
        "last_answer"
    )
    latest = cards.join(
        get_latest_captures(detail_captures, ["url"], last_success), "url", "left"
    ).filter(~is_withdrawn())
    reason = (
        when(col("capture_id").isNull(), "missing")
        .when(~col("answered"), "failed")
        .when(~col("usable"), "empty")
        .when(col("fetched_at") < col("last_card_at"), "stale")
    )
    queue = materialize(
        extract_details(latest, profile, [])
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
    failures = _count_failures_since_last_answer(
        queue.filter(col("reason") == "failed").select("url", "last_answer"),
        detail_captures,
    )
    return queue.join(failures, "url", "left").select(
        "url",
        "reason",
        "cards",
        "last_card_at",
        col("fetched_at").alias("last_fetched_at"),
        coalesce("failures", lit(0)).alias("failures_in_row"),
    )


def _count_failures_since_last_answer(
    failed_urls: DataFrame, detail_captures: DataFrame
) -> DataFrame:
    """Count each failed URL's captures after its ``last_answer``. These are all failures, so bodies are not read."""
    is_later = col("last_answer").isNull() | (
        struct(*CAPTURE_ORDER) > col("last_answer")
    )
    failures = join_lookup(
        detail_captures.select("url", *CAPTURE_ORDER), failed_urls, ["url"], "inner"
    ).filter(is_later)
    return failures.groupBy("url").agg(count_distinct("capture_id").alias("failures"))


def page_overlap(previews: DataFrame, profile: SiteProfile) -> DataFrame:
    """For each page with previews, count the URLs that are new to the crawl and those also on the previous page."""
    # Replicate each card to the next page's offset to compare adjacent pages without a self-join.
    page_offsets = array("page_start", try_add("page_start", lit(profile.stride)))
    page_urls = (
        previews.select(
            "crawl_id", "url", posexplode(page_offsets).alias("echo", "page_start")
        )
        .groupBy(*PAGE_KEY, "url")
        .agg(
            count_if(col("echo") == 0).alias("cards"),
            F.max("echo").alias("on_previous_page"),
        )
        .filter(col("cards") > 0)
    )
    page_slice = floor(col("page_start") / _OFFSETS_PER_SLICE)
    url_window = SlicedWindow(["crawl_id", "url"], ["page_start"], page_slice)
    page_urls = url_window.lag(page_urls, "earlier", col("page_start"))
    counts = page_urls.groupBy(*PAGE_KEY).agg(
        F.sum("cards").alias("cards"),
        count("*").alias("urls"),
        count_if(col("earlier").isNull()).alias("new_urls"),
        F.sum("on_previous_page").alias("on_previous_page"),
    )
    return SlicedWindow(["crawl_id"], ["page_start"], page_slice).running_sum(
        counts, "urls_so_far", col("new_urls")
    )
