"""Streaming tables built from detail captures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window

from listingloom.analytics.fetch_health import (
    build_failure_aggregates,
    get_fetch_outcomes,
    is_majority_failed,
)
from listingloom.operators.captures import is_answered, is_withdrawn
from listingloom.operators.details import extract_details
from listingloom.sinks.batch_tables import KeyedTable
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import CAPTURE_ORDER, PAGE_FIELDS
from listingloom.storage import Folder
from listingloom.streaming.arrivals import deduplicate_stream
from listingloom.streaming.live_table import LiveTable


class LatestDetails(LiveTable):
    """The latest usable details for each URL, excluding URLs that the site has since withdrawn.

    Transient failures leave existing rows unchanged. A removal is stored as a tombstone, so that an
    older, late-arriving update cannot restore the URL.
    """

    _SCHEMA = (
        "url string, capture_id bigint, fetched_at timestamp, listing_code string, full_title string, "
        "description string, contact_name string, date string, price string, removed boolean"
    )

    def __init__(self, folder: Folder, profile: SiteProfile) -> None:
        super().__init__(folder)
        self._profile = profile
        self._table = KeyedTable(folder / "rows", self._SCHEMA, ["url"], CAPTURE_ORDER)

    def changes(self, detail_captures: DataFrame) -> DataFrame:
        relevant = detail_captures.filter(is_answered() | is_withdrawn())
        details = extract_details(
            relevant, self._profile, [*PAGE_FIELDS, "price"]
        ).filter(col("usable") | is_withdrawn())
        return details.withColumn("removed", is_withdrawn()).select(self._table.columns)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._table.write(self._table.winners(changes), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().filter(~col("removed")).drop("removed")


class FetchHealth(LiveTable):
    """Request and failure counts per sliding window, with an alert when most requests failed."""

    output_mode = "update"

    _SCHEMA = "window_start timestamp, window_end timestamp, fetches bigint, failures bigint, throttled bigint, alert boolean"

    def __init__(
        self, folder: Folder, length: str = "10 minutes", slide: str = "5 minutes"
    ) -> None:
        super().__init__(folder)
        self._window = window("fetched_at", length, slide)
        self._table = KeyedTable(folder / "rows", self._SCHEMA, ["window_start"])

    def changes(self, captures: DataFrame) -> DataFrame:
        counts = (
            deduplicate_stream(get_fetch_outcomes(captures), "capture_id")
            .groupBy(self._window)
            .agg(*build_failure_aggregates())
        )
        return counts.withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "alert": is_majority_failed(),
            }
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._table.write(changes, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
