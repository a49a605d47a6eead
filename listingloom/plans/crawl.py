"""Jobs that join index pages, detail pages and phone lookup responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from listingloom.functions.labels import format_label_lines
from listingloom.operators import listings
from listingloom.operators.backfill import RunRecords
from listingloom.operators.frontier import select_runs, restrict_to_runs
from listingloom.sinks.tables import replace_table, replace_tables
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.tables import CARD_KEY, read_crawl, read_table
from listingloom.storage import materialize, output_folder


def build_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    keep_images: bool = False,
    keep_after_stop: bool = False,
    runs: Sequence[int] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Build the final listing records from each run's captures.

    Writes the ``listings`` and ``rejected_rows`` tables; neither is replaced until both are complete.
    Runs can be filtered by id and start time.
    """
    crawl = select_runs(read_crawl(spark, data_dir), runs, since, until)
    result = listings.build_records(crawl, profile, keep_images, keep_after_stop)
    rejections = listings.get_rejections(result.trace, profile)
    records, _ = replace_tables(
        output_folder(spark, out_dir), listings=result.records, rejected_rows=rejections
    )
    return listings.flatten_records(records, *CARD_KEY)


def backfill_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    runs: Sequence[int] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Build or rebuild the selected runs from point-in-time captures, and return the full ``run_records`` table.

    The latest run is built first and separately, so that older runs do not delay it.
    """
    crawl = select_runs(read_crawl(spark, data_dir), runs, since, until)
    table = RunRecords(output_folder(spark, out_dir) / "run_records")
    latest_crawl_id = crawl.runs.agg(
        max_by("crawl_id", struct("started_at", "crawl_id"))
    ).head()[0]
    for run_filter in (
        col("crawl_id") == latest_crawl_id,
        col("crawl_id") != latest_crawl_id,
    ):
        table.build(restrict_to_runs(crawl, crawl.runs.filter(run_filter)), profile)
    return listings.flatten_records(
        table.read(), *CARD_KEY, "detail_capture_id", "phone_capture_id"
    )


def rejected_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
) -> DataFrame:
    """Write every failed page, card, detail and phone lookup to the ``rejected_rows`` table."""
    trace = listings.trace_outcomes(read_crawl(spark, data_dir), profile)
    return replace_table(
        listings.get_rejections(trace, profile),
        output_folder(spark, out_dir) / "rejected_rows",
    )


def previews_per_page(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Count the cards, linked cards and retained listings on every planned page, including empty pages."""
    return listings.compute_page_counts(
        listings.trace_survival(read_crawl(spark, data_dir), profile)
    ).drop("state")


def run_totals(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return each run's listing count, where and why it stopped, and how many listings were dropped as a result."""
    crawl = read_crawl(spark, data_dir)
    counts = materialize(
        listings.compute_page_counts(listings.trace_survival(crawl, profile))
    )
    return listings.compute_run_totals(crawl.runs, counts)


def total_listings(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Count the runs and their final records, without building the records."""
    total = coalesce(F.sum("listings"), lit(0))
    return run_totals(spark, data_dir, profile).agg(
        count("*").alias("runs"), total.alias("listings")
    )


def lookup_listings(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Return the details, gallery and phone number for each user-requested URL, bypassing index pages."""
    results = listings.resolve_requests(
        read_table(spark, data_dir, "lookup_requests"),
        read_table(spark, data_dir, "detail_captures"),
        read_table(spark, data_dir, "phone_captures"),
        profile,
    )
    return results.withColumns(
        {
            "attrs": when(col("found"), format_label_lines("attrs")),
            "images": array_join("images", "\n"),
        }
    )
