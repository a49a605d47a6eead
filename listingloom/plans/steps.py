"""Standalone jobs for each step from captures to records, for inspecting a crawl or testing a new site profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, inline, lit, when

from listingloom.functions.urls import resolve_url
from listingloom.operators import cards, listings, phones
from listingloom.operators.captures import is_answered, get_latest_captures
from listingloom.operators.details import latest_details
from listingloom.operators.frontier import generate_planned_pages
from listingloom.operators.records import stack_batches
from listingloom.operators.sliced_window import with_exclusive_prefix_sum
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.tables import (
    CAPTURE_ORDER,
    CARD_FIELDS,
    CARD_KEY,
    HEADER_FIELDS,
    PAGE_FIELDS,
    PAGE_KEY,
    TOKEN_PARTS,
    read_captures,
    read_crawl,
    read_table,
)
from listingloom.storage import materialize


def scan_index_pages(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the latest capture of each index page planned by a crawl run."""
    planned_df = generate_planned_pages(
        read_table(spark, data_dir, "crawl_runs"), profile
    )
    return _read_latest_index_pages(spark, data_dir).join(
        planned_df, list(PAGE_KEY), "left_semi"
    )


def scan_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest capture of each detail page."""
    return get_latest_captures(read_table(spark, data_dir, "detail_captures"), ["url"])


def scan_phone_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest captured response for each phone lookup token."""
    return get_latest_captures(
        read_table(spark, data_dir, "phone_captures"), TOKEN_PARTS
    )


def ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful index, detail and phone captures, excluding error responses and transport failures."""
    responses_by_kind = {
        kind: captures_df.filter(is_answered()).select(*CAPTURE_ORDER, "status")
        for kind, captures_df in read_captures(spark, data_dir).items()
    }
    return (
        stack_batches(**responses_by_kind)
        .withColumnRenamed("source", "kind")
        .distinct()
    )


def explode_cards(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return one row per index page card, linked or not, with its raw link and text fields."""
    raw_df = cards.extract_raw_cards(
        _read_latest_index_pages(spark, data_dir), profile, cards.CARD_TEXT_FIELDS
    )
    return raw_df.select(*CARD_KEY, "href", *cards.CARD_TEXT_FIELDS)


def linked_cards(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the cards that have a link; only these can become listings."""
    raw_df = cards.extract_raw_cards(
        _read_latest_index_pages(spark, data_dir), profile, []
    )
    return cards.linked_cards(raw_df).select(*CARD_KEY, "href")


def resolve_urls(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return each card's link and its resolved absolute URL."""
    return linked_cards(spark, data_dir, profile).withColumn(
        "url", resolve_url(col("href"), lit(profile.root))
    )


def listing_ids(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the listing id and card count for each distinct card URL."""
    previews_df = cards.previews(_read_latest_index_pages(spark, data_dir), profile, [])
    return previews_df.groupBy("url", "listing_id").agg(count("*").alias("cards"))


def clean_text(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return one row per card and text field, with the raw and normalized values."""
    field_structs = [
        F.struct(lit(name), name, cards.normalize_card_field(name, col(name), profile))
        for name in cards.CARD_TEXT_FIELDS
    ]
    named_structs = [
        struct.cast("struct<field:string,raw:string,clean:string>")
        for struct in field_structs
    ]
    return explode_cards(spark, data_dir, profile).select(
        *CARD_KEY, inline(array(*named_structs))
    )


def nonempty_details(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the detail pages whose latest capture has an article, a title or a listing code."""
    return _details(spark, data_dir, profile).select("url", "capture_id", "has_article")


def detail_header(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract only the listing code and full title from each detail page."""
    return _details(spark, data_dir, profile, *HEADER_FIELDS).select(
        "url", *HEADER_FIELDS
    )


def detail_description(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract only the description from each detail page."""
    return _details(spark, data_dir, profile, "description").select(
        "url", "description"
    )


def detail_contact(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract only the contact name from each detail page."""
    return _details(spark, data_dir, profile, "contact_name").select(
        "url", "contact_name"
    )


def detail_date(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract only the unparsed date string from each detail page."""
    return _details(spark, data_dir, profile, "date").select("url", "date")


def lookup_tokens(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Extract the phone lookup token from each detail page that has one."""
    return (
        _details(spark, data_dir, profile, "ajax_data")
        .dropna(subset="ajax_data")
        .select("url", "ajax_data.*")
    )


def join_phones(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Join each detail page to its phone lookup result, keeping pages whose lookup failed."""
    responses_df = read_table(spark, data_dir, "phone_captures")
    pages_df = phones.join_phones(
        _details(spark, data_dir, profile, "ajax_data"), responses_df
    )
    lookup_attempted = phones.needs_phone_lookup()
    return pages_df.select(
        "url",
        when(lookup_attempted, col("phone")).alias("phone"),
        phones.phone_status(lookup_attempted).alias("phone_status"),
    )


def join_details(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Join linked cards to their detail page fields, before label overrides. Unmatched cards are dropped."""
    crawl = read_crawl(spark, data_dir)
    previews_df = cards.get_latest_previews(
        crawl.index_captures, profile, cards.CARD_TEXT_FIELDS
    )
    joined_df = listings.join_details(
        previews_df,
        listings.extract_listing_pages(crawl.detail_captures, profile, PAGE_FIELDS),
    )
    return joined_df.select(*CARD_KEY, *CARD_FIELDS, *PAGE_FIELDS)


def merge_records(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Merge card, page, label, phone and image fields into one record, with no page limit or stop condition."""
    merged_df = _build_merged_records(
        spark,
        data_dir,
        profile,
        cards.PREVIEW_FIELDS,
        (*listings.DETAIL_FIELDS, "images"),
    )
    images_as_text_df = merged_df.withColumn("images", concat_ws("\n", "images"))
    return listings.flatten_records(
        images_as_text_df, *CARD_KEY, *listings.IMAGE_FIELDS
    )


def drop_images(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the merged records without image fields, matching the export schema."""
    return listings.flatten_records(
        _build_merged_records(
            spark, data_dir, profile, cards.CARD_TEXT_FIELDS, listings.DETAIL_FIELDS
        ),
        *CARD_KEY,
    )


def stop_at_empty_page(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the cards that pass filtering, truncating each run at the first page with no such cards."""
    trace_df = materialize(
        listings.trace_survival(read_crawl(spark, data_dir), profile)
    )
    return listings.stop_at_empty_page(trace_df).select(*CARD_KEY, "url")


def crawl_order(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Assign each final record a zero-based index across all runs, matching its position in an export."""
    return with_exclusive_prefix_sum(
        stop_at_empty_page(spark, data_dir, profile), CARD_KEY, "record_no", lit(1)
    )


def _build_merged_records(
    spark: SparkSession,
    data_dir: str,
    profile: SiteProfile,
    card_fields: Sequence[str],
    page_fields: Sequence[str],
) -> DataFrame:
    crawl = read_crawl(spark, data_dir)
    pages_df = listings.extract_listing_pages(
        crawl.detail_captures, profile, page_fields
    )
    previews_df = cards.get_latest_previews(crawl.index_captures, profile, card_fields)
    return listings.merge_records(
        listings.join_details(
            previews_df, phones.join_phones(pages_df, crawl.phone_captures)
        )
    )


def _read_latest_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_captures(read_table(spark, data_dir, "index_captures"), PAGE_KEY)


def _details(
    spark: SparkSession, data_dir: str, profile: SiteProfile, *fields: str
) -> DataFrame:
    return latest_details(
        read_table(spark, data_dir, "detail_captures"), profile, fields
    )
