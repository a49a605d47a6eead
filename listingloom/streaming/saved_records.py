"""Live tables maintained from the stream of saved listing records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    unix_micros,
)

from listingloom.analytics.typed import PRICE_COLUMNS, sightings
from listingloom.functions.times import to_micros, time_bucket
from listingloom.sinks.batch_tables import KeyedTable
from listingloom.sources.tables import SIGHTING_ORDER
from listingloom.storage import Folder
from listingloom.streaming.arrivals import deduplicate_stream
from listingloom.streaming.live_table import LiveTable


class PriceDrops(LiveTable):
    """Listings whose latest price is below their peak price for the same currency and deal type.

    The streaming state holds the latest price and the peak price per listing, currency and deal type.
    The latest sighting's sort key and the peak never decrease, so the table only needs to keep each
    listing's highest-ranked row.
    """

    output_mode = "update"

    _ORDER = (*SIGHTING_ORDER, "peak_amount")
    _SCHEMA = (
        "listing_id string, amount bigint, currency string, deal string, seen_at timestamp, peak_amount bigint, "
        "record_id bigint"
    )

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._table = KeyedTable(
            folder / "rows", self._SCHEMA, ["listing_id"], self._ORDER
        )

    def changes(self, records: DataFrame) -> DataFrame:
        return (
            sightings(records, *PRICE_COLUMNS)
            .filter(col("amount") > 0)
            .groupBy("listing_id", "currency", "deal")
            .agg(
                F.max(struct(*SIGHTING_ORDER, "amount")).alias("newest"),
                F.max("amount").alias("peak_amount"),
            )
            .select("listing_id", "currency", "deal", "newest.*", "peak_amount")
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self._table.write(self._table.winners(changes), batch_id)

    def read(self) -> DataFrame:
        drop_amount = col("peak_amount") - col("amount")
        price_drops_df = self._table.read().filter(drop_amount > 0).drop("record_id")
        return price_drops_df.withColumn("drop_share", drop_amount / col("peak_amount"))


class ListingSpells(LiveTable):
    """Each listing's sessions on the market (spells); a new one starts after ``gap`` or more without a sighting.

    Each micro-batch is merged with the stored sessions of the affected listings, so a late-arriving
    record may merge two sessions. A listing has at most one session per ``gap``, which bounds its row size.
    """

    _SIGHTING = "struct<seen_at:timestamp,record_id:bigint,price:string>"
    _SCHEMA = f"listing_id string, spells array<struct<first:{_SIGHTING},last:{_SIGHTING},sightings:bigint>>"

    def __init__(self, folder: Folder, gap: timedelta = timedelta(days=14)) -> None:
        super().__init__(folder)
        self._gap = gap
        self._table = KeyedTable(folder / "rows", self._SCHEMA, ["listing_id"])

    def changes(self, records: DataFrame) -> DataFrame:
        return deduplicate_stream(sightings(records, "price"), "record_id")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        # Sightings in the same gap-wide time bucket belong to the same session, so pre-aggregate them.
        sighting = struct(*SIGHTING_ORDER, "price")
        partials_df = changes.groupBy(
            "listing_id", time_bucket("seen_at", self._gap).alias("slot")
        ).agg(
            F.min(sighting).alias("first"),
            F.max(sighting).alias("last"),
            count("*").alias("sightings"),
        )
        with self._held(partials_df.drop("slot")) as incoming_df:
            existing_df = self._table.read(before=batch_id, only=incoming_df).select(
                "listing_id", inline("spells")
            )
            self._table.write(
                self._unite(incoming_df.unionByName(existing_df)), batch_id
            )

    def read(self) -> DataFrame:
        sessions_df = self._table.read().select("listing_id", inline("spells"))
        return sessions_df.select(
            "listing_id",
            col("first.seen_at").alias("spell_start"),
            col("last.seen_at").alias("spell_end"),
            "sightings",
            col("first.price").alias("first_price"),
            col("last.price").alias("last_price"),
        )

    def _unite(self, partials_df: DataFrame) -> DataFrame:
        """Merge each listing's partial sessions that overlap or are less than the gap apart."""
        listing_window = Window.partitionBy("listing_id").orderBy("first")
        max_prior_end = F.max("last.seen_at").over(
            listing_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = unix_micros("first.seen_at") - unix_micros(
            max_prior_end
        ) >= to_micros(self._gap)
        return (
            partials_df.withColumn("opens", is_new_session)
            .withColumn("spell", count_if("opens").over(listing_window))
            .groupBy("listing_id", "spell")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("sightings").alias("sightings"),
            )
            .groupBy("listing_id")
            .agg(collect_list(struct("first", "last", "sightings")).alias("spells"))
        )
