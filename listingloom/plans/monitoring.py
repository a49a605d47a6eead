"""Jobs that monitor the crawl and the site: fetch failures, coverage gaps, page changes and layout drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingloom.analytics import coverage, fetch_health, layout_drift, page_history
from listingloom.analytics.selector_repair import repair_fields
from listingloom.operators.cards import get_latest_previews
from listingloom.sinks.tables import replace_table
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.tables import read_captures, read_table
from listingloom.storage import output_folder


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily requests and failures by type for index pages, detail pages and phone lookups."""
    return fetch_health.compute_daily_health(read_captures(spark, data_dir))


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time windows in which most requests to the site failed or were refused."""
    return fetch_health.find_outage_windows(read_captures(spark, data_dir))


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for at least 0.2% of detail requests, and so are worth fetching only once per run."""
    return fetch_health.find_hot_urls(read_table(spark, data_dir, "detail_captures"))


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
) -> DataFrame:
    """Write the ``refetch_queue`` table of detail pages whose capture is missing, failed, empty or stale."""
    previews = get_latest_previews(
        read_table(spark, data_dir, "index_captures"), profile, []
    )
    queue = coverage.refetch_queue(
        previews, read_table(spark, data_dir, "detail_captures"), profile
    )
    return replace_table(queue, output_folder(spark, out_dir) / "refetch_queue")


def page_overlap(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Measure each index page's overlap with earlier pages in the same run to validate the pagination stride."""
    return coverage.page_overlap(
        get_latest_previews(read_table(spark, data_dir, "index_captures"), profile, []),
        profile,
    )


def cards_with_detail_as_of(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Match each card to its detail page with an as-of join, and check that their prices agree."""
    return page_history.join_cards_as_of(*_read_html_captures(spark, data_dir), profile)


def detail_change_log(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return every field and label that changed between consecutive captures of a detail page."""
    return page_history.build_change_log(
        read_table(spark, data_dir, "detail_captures"), profile
    )


def field_fill_drift(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Compute the daily fill rate of each extracted field, and flag drops that indicate a layout change."""
    return layout_drift.compute_fill_rates(
        layout_drift.extract_field_values(
            *_read_html_captures(spark, data_dir), profile
        )
    )


def selector_repair(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Use earlier captures to infer new selectors after a layout change, and re-extract the missing fields."""
    return repair_fields(*_read_html_captures(spark, data_dir), profile)


def _read_html_captures(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("index_captures", "detail_captures")
    ]
