"""Build listing records from cards, details and phone replies, and report what each stage rejected.

The stages are joined into a *trace*: one row for every card on a planned page, and one for every planned
page without cards, holding each stage's result. Records, rejections, page counts and run totals
are all derived from that table, so pages are parsed once and the reports stay consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_element_at,
    when,
)

from listingloom.functions.labels import (
    format_label_lines,
    exclude_labels,
    select_labels,
)
from listingloom.operators.captures import (
    get_latest_captures,
    get_latest_captures_for_urls,
)
from listingloom.operators.cards import (
    CARD_TEXT_FIELDS,
    PAGE_LEVEL_POS,
    extract_raw_cards,
    normalize_cards,
)
from listingloom.operators.details import extract_details, extract_usable_details
from listingloom.operators.frontier import build_frontier, page_url
from listingloom.operators.keys import first_per_key, join_lookup
from listingloom.operators.phones import needs_phone_lookup, join_phones, phone_status
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import (
    ARTICLE_FIELDS,
    CARD_KEY,
    LABELS_TYPE,
    PAGE_FIELDS,
    PAGE_KEY,
    RECORD_FIELDS,
    TOKEN_TYPE,
    Crawl,
)
from listingloom.storage import materialize

IMAGE_FIELDS = ("image_url", "images")
DETAIL_FIELDS = (*PAGE_FIELDS, "attrs", "ajax_data")
LISTING_COLUMNS = (*RECORD_FIELDS, "phone_status", "attrs", "ajax_data")
LISTING_SCHEMA = (
    "".join(f"{name} string, " for name in RECORD_FIELDS)
    + f"phone_status string, attrs {LABELS_TYPE}, ajax_data {TOKEN_TYPE}"
)


class BuiltCrawl(NamedTuple):
    """The final records and the materialized trace used to report on them."""

    records: DataFrame
    trace: DataFrame


def extract_planned_cards(
    crawl: Crawl, profile: SiteProfile, fields: Sequence[str]
) -> DataFrame:
    """Extract the cards and their ``fields`` from all planned pages, keeping one row for each page without cards."""
    frontier = build_frontier(crawl.runs, crawl.index_captures, profile).drop(
        "capture_id"
    )
    return normalize_cards(
        extract_raw_cards(frontier, profile, fields, keep_empty=True), profile
    ).drop("href", "status", "answered")


def extract_listing_pages(
    detail_captures: DataFrame,
    profile: SiteProfile,
    fields: Sequence[str],
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per captured URL with ``answered``, ``usable`` and the ``fields`` of its latest capture.

    If ``only`` is given, pages whose ``url`` is not in it are neither sorted nor parsed.
    """
    latest = (
        get_latest_captures(detail_captures, ["url"])
        if only is None
        else get_latest_captures_for_urls(detail_captures, only)
    )
    return extract_details(latest, profile, fields).select(
        "url", "answered", "usable", *fields
    )


def join_details(previews: DataFrame, pages: DataFrame) -> DataFrame:
    """Join previews to their detail pages, dropping those without a usable page and keeping duplicates."""
    return join_lookup(
        previews, pages.filter("usable").drop("answered", "usable"), ["url"], "inner"
    )


def build_records(
    crawl: Crawl,
    profile: SiteProfile,
    keep_images: bool = False,
    keep_after_stop: bool = False,
) -> BuiltCrawl:
    """Build each run's final records and their trace. ``seen_at`` is the fetch time of the record's index page.

    Only detail pages linked from these runs' cards are parsed. Their large text fields are joined last, and
    only to the retained cards; images are extracted only with ``keep_images``. With
    ``keep_after_stop``, a failed page does not cause the pages after it to be dropped.
    """
    thumbnail_fields, gallery_fields = (
        (["image_url"], ["images"]) if keep_images else ([], [])
    )
    cards = materialize(
        extract_planned_cards(crawl, profile, [*CARD_TEXT_FIELDS, *thumbnail_fields])
    )
    pages = materialize(
        extract_listing_pages(
            crawl.detail_captures,
            profile,
            [*DETAIL_FIELDS, *gallery_fields],
            only=cards,
        )
    )
    outcomes = join_phones(
        pages.select("url", "answered", "usable", "ajax_data"), crawl.phone_captures
    )
    trace = materialize(join_lookup(cards, outcomes, ["url"]))
    valid_cards = (
        trace.filter("usable") if keep_after_stop else stop_at_empty_page(trace)
    )
    merged = merge_records(join_details(valid_cards.drop("ajax_data"), pages))
    records = merged.select(
        *CARD_KEY,
        col("fetched_at").alias("seen_at"),
        *LISTING_COLUMNS,
        *thumbnail_fields,
        *gallery_fields,
    )
    return BuiltCrawl(records, trace)


def trace_outcomes(crawl: Crawl, profile: SiteProfile) -> DataFrame:
    """Build a minimal trace for reporting rejections."""
    pages = join_phones(
        extract_listing_pages(crawl.detail_captures, profile, ["ajax_data"]),
        crawl.phone_captures,
    )
    return join_lookup(extract_planned_cards(crawl, profile, []), pages, ["url"])


def trace_survival(crawl: Crawl, profile: SiteProfile) -> DataFrame:
    """Build a minimal trace for computing page counts and each run's stop page."""
    return join_lookup(
        extract_planned_cards(crawl, profile, []),
        extract_listing_pages(crawl.detail_captures, profile, []),
        ["url"],
    )


def apply_label_overrides(
    df: DataFrame, fields: Sequence[str], ignored_labels: Sequence[str]
) -> DataFrame:
    """Override ``fields`` with labels of the same name, and remove those and ``ignored_labels`` from ``attrs``.

    The article's own description, contact name and date take precedence over a label, as does an
    attempted phone lookup, even one that failed.
    """

    def resolve_field(name: str) -> Column:
        label = try_element_at("_labels", lit(name))
        if name == "phone":
            return when(needs_phone_lookup(), col(name)).otherwise(label)
        return (
            coalesce(name, label) if name in ARTICLE_FIELDS else coalesce(label, name)
        )

    remaining_labels = exclude_labels(col("attrs"), [*fields, *ignored_labels])
    with_labels = df.withColumn("_labels", select_labels(col("attrs"), fields))
    return with_labels.withColumns(
        {**{name: resolve_field(name) for name in fields}, "attrs": remaining_labels}
    ).drop("_labels")


def merge_records(joined: DataFrame) -> DataFrame:
    """Build records from joined cards, details and phones. ``phone_status`` separates failed from skipped lookups."""
    with_status = joined.withColumn("phone_status", phone_status(needs_phone_lookup()))
    return apply_label_overrides(
        with_status, RECORD_FIELDS, [*IMAGE_FIELDS, "ajax_data"]
    )


def compute_page_counts(trace: DataFrame) -> DataFrame:
    """Count the cards, linked cards and usable listings on each planned page, keeping the page's state."""
    return trace.groupBy(*PAGE_KEY, "state").agg(
        count("card_pos").alias("cards"),
        count("url").alias("previews"),
        count_if("usable").alias("survivors"),
    )


def find_run_stops(page_counts: DataFrame) -> DataFrame:
    """Return each run's stop page (its first page without usable listings), if it has one, and the stop reason."""
    reason = (
        when(col("state") != "answered", col("state"))
        .when(col("previews") == 0, "no_previews")
        .otherwise("no_details")
    )
    empty_pages = page_counts.filter(col("survivors") == 0)
    stops = empty_pages.select(
        "crawl_id", col("page_start").alias("stop_start"), reason.alias("stop_reason")
    )
    return first_per_key(stops, ["crawl_id"], ["stop_start"])


def stop_at_empty_page(trace: DataFrame) -> DataFrame:
    """Return the usable cards before each run's stop page. Reads the trace twice, so materialize it first."""
    stops = find_run_stops(compute_page_counts(trace)).select("crawl_id", "stop_start")
    return (
        join_lookup(trace.filter("usable"), stops, ["crawl_id"])
        .filter(_is_before_stop())
        .drop("stop_start")
    )


def compute_run_totals(runs: DataFrame, page_counts: DataFrame) -> DataFrame:
    """Return each run's stop page and reason, pages kept, and listings kept and lost. Reads ``page_counts`` twice."""
    stops = find_run_stops(page_counts)
    totals = (
        join_lookup(page_counts, stops.drop("stop_reason"), ["crawl_id"])
        .groupBy("crawl_id")
        .agg(
            count_if(_is_before_stop()).alias("pages_kept"),
            F.sum(when(_is_before_stop(), col("survivors"))).alias("listings"),
            F.sum(when(~_is_before_stop(), col("survivors"))).alias("lost_listings"),
        )
    )
    all_runs = (
        runs.select("crawl_id")
        .join(stops, "crawl_id", "left")
        .join(totals, "crawl_id", "left")
    )
    return all_runs.fillna(
        {
            "stop_reason": "page_limit",
            "pages_kept": 0,
            "listings": 0,
            "lost_listings": 0,
        }
    )


def get_rejections(trace: DataFrame, profile: SiteProfile) -> DataFrame:
    """Return every planned page and card that failed, with the first failing stage and the reason."""

    def build_failure(stage: str, reason: Column, url: Column) -> Column:
        return struct(
            lit(stage).alias("stage"), reason.alias("reason"), url.alias("url")
        )

    url = col("url")
    page_reason = when(col("state") == "answered", "no_cards").otherwise(col("state"))
    detail_reason = (
        when(col("answered").isNull(), "missing")
        .when(col("answered"), "empty")
        .otherwise("failed")
    )
    phone_reason = coalesce("phone_outcome", lit("missing"))
    first_failure = (
        when(
            col("card_pos").isNull(),
            build_failure("page", page_reason, page_url(profile)),
        )
        .when(url.isNull(), build_failure("card", lit("no_link"), url))
        .when(
            ~col("usable").eqNullSafe(True), build_failure("detail", detail_reason, url)
        )
        .when(
            needs_phone_lookup() & col("phone").isNull(),
            build_failure("phone", phone_reason, url),
        )
    )
    failures = trace.withColumn("failure", first_failure).dropna(subset="failure")
    return failures.select(*CARD_KEY, "failure.*").fillna({"card_pos": PAGE_LEVEL_POS})


def resolve_requests(
    requests: DataFrame,
    detail_captures: DataFrame,
    phone_captures: DataFrame,
    profile: SiteProfile,
) -> DataFrame:
    """Enrich each request with ``found`` and its URL's details, gallery and phone. Only requested pages are parsed.

    Unlike a crawl, a request looks up the phone for any token, even one without an id.
    """
    requested_captures = get_latest_captures_for_urls(detail_captures, requests)
    details = join_phones(
        extract_usable_details(requested_captures, profile, (*DETAIL_FIELDS, "images")),
        phone_captures,
    )
    results = apply_label_overrides(
        details, PAGE_FIELDS, ["images", "ajax_data"]
    ).select(
        "url",
        lit(True).alias("found"),
        *PAGE_FIELDS,
        "attrs",
        coalesce("images", array()).alias("images"),
        "phone",
        phone_status(col("ajax_data").isNotNull()).alias("phone_status"),
    )
    return join_lookup(requests.select("request_id", "url"), results, ["url"]).fillna(
        {"found": False}
    )


def flatten_records(records: DataFrame, *key: str) -> DataFrame:
    """Flatten records to plain text columns, formatting their labels as ``label=value`` lines."""
    return records.select(
        *key, *RECORD_FIELDS, "phone_status", format_label_lines("attrs").alias("attrs")
    )


def _is_before_stop() -> Column:
    return col("stop_start").isNull() | (col("page_start") < col("stop_start"))
