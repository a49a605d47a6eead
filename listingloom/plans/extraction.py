"""Jobs that parse a single capture type into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from listingloom.operators.cards import get_latest_previews
from listingloom.operators.details import latest_details
from listingloom.operators.frontier import get_frontier_states
from listingloom.operators.other_sites import extract_page_links, summarize_pages
from listingloom.operators.phones import get_latest_replies, summarize_lookup_keys
from listingloom.site_profile import PLAIN_PAGES, PROPERTY_SITE, SiteProfile
from listingloom.sources.tables import (
    ARTICLE_FIELDS,
    CARD_FIELDS,
    CARD_KEY,
    HEADER_FIELDS,
    PAGE_FIELDS,
    TOKEN_PARTS,
    read_table,
)


def page_frontier(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """List the index pages that each run should fetch, with their status: missing, failed or answered."""
    runs = read_table(spark, data_dir, "crawl_runs")
    captures = read_table(spark, data_dir, "index_captures")
    return get_frontier_states(runs, captures, profile)


def preview_fields(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract the id, URL, title, category, price and image of every linked card on the index pages."""
    previews = get_latest_previews(
        read_table(spark, data_dir, "index_captures"), profile
    )
    return previews.select(*CARD_KEY, "fetched_at", *CARD_FIELDS, "image_url")


def detail_fields(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract the code, title, description, contact, date and lookup token from each detail page."""
    details = latest_details(
        read_table(spark, data_dir, "detail_captures"),
        profile,
        (*PAGE_FIELDS, "ajax_data"),
    )
    return details.select(
        "url",
        "capture_id",
        *HEADER_FIELDS,
        "has_article",
        *ARTICLE_FIELDS,
        col("ajax_data").isNotNull().alias("has_token"),
        *[col("ajax_data")[part].alias(f"token_{part}") for part in TOKEN_PARTS],
    )


def detail_attributes(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract the free-form label-value pairs from each detail page, such as city, rooms and area."""
    details = latest_details(
        read_table(spark, data_dir, "detail_captures"), profile, ["attrs"]
    )
    pairs = details.select("url", posexplode("attrs").alias("pos", "pair"))
    return pairs.select("url", "pos", col("pair.key").alias("label"), "pair.value")


def gallery_images(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """List the full-size image URLs in each listing's gallery, in page order."""
    details = latest_details(
        read_table(spark, data_dir, "detail_captures"), profile, ["images"]
    )
    return details.select("url", posexplode("images").alias("pos", "image_url"))


def decode_phone_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the latest response for each lookup token into a phone number or a failure reason."""
    replies = get_latest_replies(read_table(spark, data_dir, "phone_captures"))
    return replies.select(*TOKEN_PARTS, "capture_id", "outcome", "phone")


def phone_lookup_keys(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """List the distinct phone lookups that the detail pages require, and whether each is already resolved."""
    details = latest_details(
        read_table(spark, data_dir, "detail_captures"), profile, ["ajax_data"]
    )
    return summarize_lookup_keys(details, read_table(spark, data_dir, "phone_captures"))


def profile_extract_pages(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PLAIN_PAGES
) -> DataFrame:
    """Extract fields from other sites' messy HTML using a different site profile."""
    return summarize_pages(read_table(spark, data_dir, "pages"), profile)


def resolve_page_links(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PLAIN_PAGES
) -> DataFrame:
    """Resolve each page's links to absolute URLs against the root of its own site."""
    return extract_page_links(read_table(spark, data_dir, "pages"), profile)
