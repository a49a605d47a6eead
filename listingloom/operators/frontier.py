"""The crawl frontier: the runs to build and the index pages each run is expected to fetch."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, least, lit, sequence, when

from listingloom.operators.captures import is_answered, get_latest_captures
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import PAGE_KEY, Crawl

_PAGES_PER_BLOCK = 4096


def select_runs(
    crawl: Crawl,
    ids: Sequence[int] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Crawl:
    """Filter the crawl to runs with the given ``ids`` that started in ``[since, until)``. Each filter is optional."""
    if ids is not None:
        id_filter = col("crawl_id").isin(list(ids))
        crawl = crawl._replace(
            runs=crawl.runs.filter(id_filter),
            index_captures=crawl.index_captures.filter(id_filter),
        )
    runs = crawl.runs.filter(col("started_at") >= since) if since else crawl.runs
    runs = runs.filter(col("started_at") < until) if until else runs
    return restrict_to_runs(crawl, runs) if since or until else crawl


def restrict_to_runs(crawl: Crawl, runs: DataFrame) -> Crawl:
    """Restrict the crawl to ``runs``, pushing their ``crawl_id`` range down to the index captures scan."""
    min_id, max_id = runs.agg(F.min("crawl_id"), F.max("crawl_id")).head()
    captures_in_range = crawl.index_captures.filter(
        col("crawl_id").between(min_id, max_id)
    )
    return crawl._replace(runs=runs, index_captures=captures_in_range)


def page_url(profile: SiteProfile) -> Column:
    return concat(
        lit(profile.root + profile.index_path), col("page_start").cast("string")
    )


def generate_planned_pages(runs: DataFrame, profile: SiteProfile) -> DataFrame:
    """Generate one row per run and page, up to ``max_pages``. Works in blocks to spread large runs across tasks."""
    last_page = col("max_pages").cast("bigint") - 1
    blocks = runs.filter(col("max_pages") > 0).select(
        "crawl_id",
        "max_pages",
        explode(sequence(lit(0), last_page, lit(_PAGES_PER_BLOCK))).alias("block"),
    )
    block_end = least(col("block") + (_PAGES_PER_BLOCK - 1), last_page)
    offsets = sequence(
        col("block") * profile.stride, block_end * profile.stride, lit(profile.stride)
    )
    return blocks.repartition("crawl_id", "block").select(
        "crawl_id", explode(offsets).alias("page_start")
    )


def build_frontier(
    runs: DataFrame, index_captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Left join each planned page to its latest capture and add a ``state`` of missing, failed or answered."""
    state = (
        when(col("capture_id").isNull(), "missing")
        .when(is_answered(), "answered")
        .otherwise("failed")
    )
    latest = get_latest_captures(index_captures, PAGE_KEY)
    return (
        generate_planned_pages(runs, profile)
        .join(latest, list(PAGE_KEY), "left")
        .withColumn("state", state)
    )


def get_frontier_states(
    runs: DataFrame, index_captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Return the URL and state of each frontier page without shuffling any HTML."""
    stripped_captures = index_captures.withColumn(
        "body", when(col("body").isNotNull(), "")
    )
    return build_frontier(runs, stripped_captures, profile).select(
        *PAGE_KEY, page_url(profile).alias("page_url"), "capture_id", "state"
    )
