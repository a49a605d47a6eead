"""Streaming tables built from index captures."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from listingloom.operators.cards import CARD_TEXT_FIELDS, previews
from listingloom.operators.keys import first_per_key
from listingloom.operators.listings import (
    DETAIL_FIELDS,
    LISTING_SCHEMA,
    join_details,
    extract_listing_pages,
    merge_records,
)
from listingloom.operators.phones import join_phones
from listingloom.sinks.batch_tables import BatchTable, KeyedTable
from listingloom.sinks.buckets import BucketSpec, find_bucket_folders
from listingloom.site_profile import SiteProfile
from listingloom.storage import Folder, estimate_input_bytes, temporary_folder
from listingloom.streaming.arrivals import deduplicate_stream
from listingloom.streaming.live_table import LiveTable

CAPTURE_BYTES_PER_BUCKET = 256 * 2**20
_MAX_BUCKETS = 2**16


class EnrichedListings(LiveTable):
    """Enriched listings from every successful index capture, appended as the captures arrive.

    Detail and phone captures must already have landed. They are parsed once and bucketed by URL, and each batch
    reads only the buckets for its cards. The page limit and the stop at an empty page are not applied, because
    neither can be evaluated while pages are still arriving.
    """

    _SCHEMA = f"capture_id bigint, crawl_id bigint, page_start bigint, card_pos int, {LISTING_SCHEMA}"

    def __init__(
        self,
        folder: Folder,
        detail_captures: DataFrame,
        phone_captures: DataFrame,
        profile: SiteProfile,
    ) -> None:
        super().__init__(folder)
        self._profile = profile
        self._details = join_phones(
            extract_listing_pages(detail_captures, profile, DETAIL_FIELDS),
            phone_captures,
        )
        num_buckets = (
            estimate_input_bytes(detail_captures) // CAPTURE_BYTES_PER_BUCKET + 1
        )
        self._buckets = BucketSpec(["url"], min(num_buckets, _MAX_BUCKETS))
        self._table = BatchTable(folder / "rows", self._SCHEMA)

    def changes(self, index_captures: DataFrame) -> DataFrame:
        return deduplicate_stream(
            previews(index_captures, self._profile, CARD_TEXT_FIELDS),
            "capture_id",
            "card_pos",
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        with self._held(changes) as cards:
            paths = [
                bucket.path
                for bucket in find_bucket_folders(
                    self._pages, self._buckets.touched_by(cards)
                ).values()
            ]
            pages = self.folder.spark.read.schema(self._details.schema).parquet(*paths)
            self._table.write(merge_records(join_details(cards, pages)), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _pages(self) -> Folder:
        folder = temporary_folder(self.folder.spark) / "pages"
        self._buckets.write(self._details, folder)
        return folder


class NewListings(LiveTable):
    """The first occurrence of each listing on a card. An earlier capture that arrives late updates the row."""

    _ORDER = ("first_seen", "capture_id", "card_pos")
    _SCHEMA = (
        "listing_id string, first_seen timestamp, crawl_id bigint, page_start bigint, url string, title string, "
        "price string, capture_id bigint, card_pos int"
    )

    def __init__(self, folder: Folder, profile: SiteProfile) -> None:
        super().__init__(folder)
        self._profile = profile
        self._table = KeyedTable(
            folder / "rows", self._SCHEMA, ["listing_id"], self._ORDER, first_per_key
        )

    def changes(self, index_captures: DataFrame) -> DataFrame:
        return previews(
            index_captures, self._profile, ["title", "price"]
        ).withColumnRenamed("fetched_at", "first_seen")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._table.write(self._table.winners(changes), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop("capture_id", "card_pos")
