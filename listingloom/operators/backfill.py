"""Backfill point-in-time records for crawl runs into a table where each run can be replaced independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from listingloom.operators.as_of import join_as_of
from listingloom.operators.captures import get_captures_by_id, is_answered
from listingloom.operators.cards import CARD_TEXT_FIELDS
from listingloom.operators.details import extract_usable_details
from listingloom.operators.keys import join_lookup
from listingloom.operators.listings import (
    DETAIL_FIELDS,
    LISTING_SCHEMA,
    merge_records,
    extract_planned_cards,
    stop_at_empty_page,
)
from listingloom.operators.phones import needs_phone_lookup, decode_replies
from listingloom.sinks.batch_tables import BatchTable, KeyedTable
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import CAPTURE_ORDER, TOKEN_PARTS, Crawl
from listingloom.storage import Folder, materialize


class RunRecords:
    """A table of the records from each run's latest build.

    Records are written first and become visible only once the ledger commits that build for their run. An
    interrupted build therefore has no effect, and a run rebuilt with no records loses its previous ones.
    """

    _SCHEMA = (
        "build bigint, crawl_id bigint, page_start bigint, card_pos int, detail_capture_id bigint, "
        f"phone_capture_id bigint, {LISTING_SCHEMA}"
    )

    def __init__(self, folder: Folder) -> None:
        self._records = BatchTable(folder / "records", self._SCHEMA)
        self._ledger = KeyedTable(
            folder / "builds", "crawl_id bigint, build bigint", ["crawl_id"]
        )

    def build(self, crawl: Crawl, profile: SiteProfile) -> None:
        """Replace the records for the runs in ``crawl``, leaving all other runs unchanged."""
        if crawl.runs.isEmpty():
            return
        batch_id = self._ledger.next_batch()
        build_id = lit(batch_id).cast("bigint")
        self._records.write(
            build_point_in_time_records(crawl, profile).withColumn("build", build_id),
            batch_id,
        )
        self._ledger.write(crawl.runs.withColumn("build", build_id), batch_id)

    def read(self) -> DataFrame:
        return join_lookup(
            self._records.read(), self._ledger.read(), ["crawl_id", "build"], "inner"
        ).drop("build")


def build_point_in_time_records(crawl: Crawl, profile: SiteProfile) -> DataFrame:
    """Build each run's records from each card's next answered detail page and that page's next answered phone reply.

    Captures are matched by key and timestamp only, and only matched captures are parsed.
    """
    cards = materialize(extract_planned_cards(crawl, profile, CARD_TEXT_FIELDS))
    is_candidate = is_answered() & (
        col("fetched_at") >= cards.agg(F.min("fetched_at")).head()[0]
    )
    details = crawl.detail_captures.filter(is_candidate)
    replies = crawl.phone_captures.filter(is_candidate)

    detail_matches = materialize(
        join_as_of(cards, "fetched_at", details, ["url"], CAPTURE_ORDER, forwards=True)
    )
    pages = materialize(
        extract_usable_details(
            get_captures_by_id(details, detail_matches), profile, DETAIL_FIELDS
        )
    )
    lookups = pages.filter(needs_phone_lookup()).select(
        col("capture_id").alias("page"), "fetched_at", "ajax_data.*"
    )
    phone_matches = materialize(
        join_as_of(
            lookups, "fetched_at", replies, TOKEN_PARTS, CAPTURE_ORDER, forwards=True
        )
    )
    decoded = decode_replies(get_captures_by_id(replies, phone_matches)).select(
        "capture_id", "phone"
    )
    phones = join_lookup(
        phone_matches.select("page", "capture_id"), decoded, ["capture_id"]
    )

    filtered_cards = stop_at_empty_page(
        join_lookup(
            detail_matches,
            pages.select("capture_id", lit(True).alias("usable")),
            ["capture_id"],
        )
    )
    details_with_phones = pages.select("capture_id", *DETAIL_FIELDS).join(
        phones.toDF("capture_id", "phone_capture_id", "phone"), "capture_id", "left"
    )
    records = merge_records(
        join_lookup(filtered_cards, details_with_phones, ["capture_id"], "inner")
    )
    return records.withColumnRenamed("capture_id", "detail_capture_id")
