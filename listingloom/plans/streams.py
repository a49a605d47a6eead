"""Jobs that replay a table as a stream of ``batches`` micro-batches and return the persisted output table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingloom.operators.listings import flatten_records
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.tables import CARD_KEY, read_crawl
from listingloom.storage import output_folder
from listingloom.streaming.arrivals import replay_table
from listingloom.streaming.detail_pages import FetchHealth, LatestDetails
from listingloom.streaming.index_pages import EnrichedListings, NewListings
from listingloom.streaming.phone_pairs import PhonePairs
from listingloom.streaming.saved_records import ListingSpells, PriceDrops

BATCHES = 3


def incremental_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    batches: int = BATCHES,
) -> DataFrame:
    """Enrich index pages as they arrive and append their listings to a table."""
    out = output_folder(spark, out_dir)
    crawl = read_crawl(spark, data_dir)
    table = EnrichedListings(
        out / "incremental_listings",
        crawl.detail_captures,
        crawl.phone_captures,
        profile,
    )
    return flatten_records(
        table.catch_up(replay_table(data_dir, "index_captures", out, batches)),
        "capture_id",
        *CARD_KEY,
    )


def stream_new_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    batches: int = BATCHES,
) -> DataFrame:
    """Record each listing the first time it appears on a card."""
    out = output_folder(spark, out_dir)
    return NewListings(out / "new_listings", profile).catch_up(
        replay_table(data_dir, "index_captures", out, batches)
    )


def stream_latest_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert each listing's latest valid details and remove withdrawn listings."""
    out = output_folder(spark, out_dir)
    return LatestDetails(out / "latest_details", profile).catch_up(
        replay_table(data_dir, "detail_captures", out, batches)
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the failure rate of detail requests over ten-minute sliding windows, alerting when most fail."""
    out = output_folder(spark, out_dir)
    return FetchHealth(out / "fetch_health").catch_up(
        replay_table(data_dir, "detail_captures", out, batches)
    )


def stream_detail_phone_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    batches: int = BATCHES,
) -> DataFrame:
    """Join each detail page to its phone lookup response, regardless of arrival order."""
    out = output_folder(spark, out_dir)
    streams = [
        replay_table(data_dir, table, out, batches)
        for table in ("detail_captures", "phone_captures")
    ]
    return PhonePairs(out / "phone_pairs", profile).catch_up(*streams)


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Track listings whose price has dropped below their peak asking price."""
    out = output_folder(spark, out_dir)
    return PriceDrops(out / "price_drops").catch_up(
        replay_table(data_dir, "saved_listings", out, batches)
    )


def stream_listing_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Sessionize each listing's observations into on-market periods to detect relistings."""
    out = output_folder(spark, out_dir)
    return ListingSpells(out / "listing_spells").catch_up(
        replay_table(data_dir, "saved_listings", out, batches)
    )
