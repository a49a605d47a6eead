"""A persisted current-state table with one row per listing, updated by merging in crawl runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from listingloom.operators.keys import join_lookup
from listingloom.sinks.batch_tables import KeyedTable
from listingloom.sources.tables import CARD_KEY
from listingloom.storage import Folder

LATEST_FIELDS = ("url", "title", "category", "price", "description")

_RANK_TYPE = "struct<seen_at:timestamp,crawl_id:bigint,page_start:bigint,card_pos:int,built:boolean,record_id:bigint>"
_SCHEMA = (
    "listing_id string, first_seen timestamp, sightings bigint, url string, title string, category string, "
    f"price string, description string, rank {_RANK_TYPE}, phone string, phone_rank {_RANK_TYPE}"
)


class CurrentListings:
    """The latest observed state of each listing, with its latest non-null phone.

    Rows store the rank of their source records, so runs can be merged in any order and grouping.
    A ledger of merged runs makes merges idempotent. Ledger entries are written just before their
    batch and are ignored until that batch exists, so an interrupted merge loses no data.
    """

    def __init__(self, folder: Folder) -> None:
        self._listings = KeyedTable(folder / "listings", _SCHEMA, ["listing_id"])
        self._ledger = KeyedTable(
            folder / "merged_runs", "crawl_id bigint, sightings bigint", ["crawl_id"]
        )

    def create(self, saved_records: DataFrame) -> None:
        """Initialize the table from saved records, deduplicated by ``record_id``. Does nothing if it exists."""
        if self._listings.next_batch() == 0:
            deduplicated = saved_records.dropDuplicates(["record_id"]).withColumn(
                "built", lit(False)
            )
            self._listings.write(_merge_by_listing(_to_table_rows(deduplicated)), 0)

    def unmerged(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``crawl_id`` has not been merged yet."""
        merged_runs = self._ledger.read(before=self._listings.next_batch())
        return (
            join_lookup(df, merged_runs, ["crawl_id"])
            .filter(col("sightings").isNull())
            .drop("sightings")
        )

    def merge_runs(self, records: DataFrame) -> None:
        """Upsert the records of complete runs as one batch, skipping runs that were already merged."""
        batch_id = self._listings.next_batch()
        if batch_id == 0:
            raise RuntimeError(
                "Create the table of current listings before merging runs into it."
            )
        new_records = self.unmerged(records)
        if new_records.isEmpty():
            return
        updates = _to_table_rows(
            new_records.withColumns(
                {"built": lit(True), "record_id": lit(0).cast("bigint")}
            )
        )
        self._ledger.write(
            new_records.groupBy("crawl_id").agg(count("*").alias("sightings")), batch_id
        )
        self._listings.write(
            _merge_by_listing(
                updates.unionByName(self._listings.read(before=batch_id, only=updates))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        last_seen = col("rank.seen_at").alias("last_seen")
        return self._listings.read().select(
            "listing_id", "first_seen", last_seen, "sightings", *LATEST_FIELDS, "phone"
        )


def _to_table_rows(records: DataFrame) -> DataFrame:
    """Convert each record to a table row that counts as a single sighting."""
    rank = struct("seen_at", *CARD_KEY, "built", "record_id")
    return records.select(
        "listing_id",
        col("seen_at").alias("first_seen"),
        lit(1).cast("bigint").alias("sightings"),
        *LATEST_FIELDS,
        rank.alias("rank"),
        "phone",
        when(col("phone").isNotNull(), rank).alias("phone_rank"),
    )


def _merge_by_listing(df: DataFrame) -> DataFrame:
    """Aggregate table rows into one per listing. The aggregation is commutative and associative."""
    aggregates = {
        "first_seen": F.min("first_seen"),
        "sightings": F.sum("sightings"),
        "phone": max_by("phone", "phone_rank"),
        "phone_rank": F.max("phone_rank"),
    }
    latest = max_by(struct(*LATEST_FIELDS, "rank"), "rank").alias("newest")
    aggregated = df.groupBy("listing_id").agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return aggregated.select("listing_id", "newest.*", *aggregates)
