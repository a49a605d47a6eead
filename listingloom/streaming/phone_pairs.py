"""Match a stream of detail pages to the stream of phone replies fetched for them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, unix_micros, when

from listingloom.functions.times import (
    to_micros,
    time_bucket_start,
    time_bucket,
    utc_day,
)
from listingloom.operators.details import extract_usable_details
from listingloom.operators.keys import join_null_safe
from listingloom.operators.phones import needs_phone_lookup, decode_replies
from listingloom.operators.sliced_window import SlicedWindow, range_slices
from listingloom.sinks.batch_tables import KeyedTable
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import CAPTURE_ORDER, TOKEN_PARTS
from listingloom.storage import Folder
from listingloom.streaming.live_table import LiveTable

_JOIN_KEY = (*TOKEN_PARTS, "slot")


class PhonePairs(LiveTable):
    """Pages that need a phone lookup, each matched to the earliest reply for its token within ``wait`` after the fetch.

    A stream-stream outer join would require a watermark, and would pair every page of a hot token
    with every reply. Instead, both sides are stored by token and time bucket, partitioned by day, and
    each batch recomputes only the affected buckets, reading just their day partitions.
    A replayed batch appends its events again, which is safe because they are deduplicated on read.
    """

    _EVENTS = (
        "id string, t string, h string, rf string, slot bigint, is_page boolean, "
        "fetched_at timestamp, capture_id bigint, url string, phone string"
    )
    _PAIRS = (
        "detail_capture_id bigint, url string, fetched_at timestamp, phone_capture_id bigint, phone string, "
        "phone_status string"
    )

    def __init__(
        self,
        folder: Folder,
        profile: SiteProfile,
        wait: timedelta = timedelta(seconds=30),
    ) -> None:
        super().__init__(folder)
        self._profile = profile
        self._wait = wait
        self._events = folder / "events"
        self._pairs = KeyedTable(folder / "rows", self._PAIRS, ["detail_capture_id"])

    def changes(
        self, detail_captures: DataFrame, phone_captures: DataFrame
    ) -> DataFrame:
        bucket = time_bucket("fetched_at", self._wait)
        details = extract_usable_details(
            detail_captures, self._profile, ["ajax_data"]
        ).filter(needs_phone_lookup())
        pages = details.select(
            "ajax_data.*",
            *CAPTURE_ORDER,
            "url",
            bucket.alias("slot"),
            lit(True).alias("is_page"),
        )
        # A reply can match pages in its own time bucket or the previous one.
        reply_buckets = explode(array(bucket, bucket - 1)).alias("slot")
        replies = decode_replies(phone_captures).select(
            *TOKEN_PARTS, *CAPTURE_ORDER, "phone", reply_buckets
        )
        events = pages.unionByName(
            replies.withColumn("is_page", lit(False)), allowMissingColumns=True
        )
        return events.withColumn(
            "day", utc_day(time_bucket_start(col("slot"), self._wait))
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        with self._held(changes) as batch_df:
            batch_df.hint("rebalance", "day").write.mode("append").partitionBy(
                "day"
            ).parquet(self._events.path)
            day_paths = [
                f"{self._events.path}/day={row.day}"
                for row in batch_df.select("day").distinct().collect()
            ]
            stored_events = self.folder.spark.read.schema(self._EVENTS).parquet(
                *day_paths
            )
            affected = join_null_safe(
                stored_events,
                batch_df.select(*_JOIN_KEY).distinct(),
                _JOIN_KEY,
                "left_semi",
            )
            with self._held(affected.distinct()) as events:
                self._pairs.write(self._pair(events), batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _pair(self, events: DataFrame) -> DataFrame:
        """Match each page to its earliest following reply by scanning each time bucket in reverse time order."""
        order = [
            -unix_micros("fetched_at"),
            col("is_page").cast("bigint"),
            col("capture_id"),
        ]
        reverse_window = SlicedWindow(_JOIN_KEY, order, range_slices(events, *order))
        filled = reverse_window.last_known(
            events, "reply", when(~col("is_page"), struct(*CAPTURE_ORDER, "phone"))
        )
        within_timeout = unix_micros("reply.fetched_at") - unix_micros(
            "fetched_at"
        ) <= to_micros(self._wait)
        pages = filled.filter("is_page").withColumn(
            "reply", when(within_timeout, col("reply"))
        )
        reply_status = when(col("reply.phone").isNull(), "failed").otherwise("ok")
        status = when(col("reply").isNull(), "no_reply").otherwise(reply_status)
        return pages.select(
            col("capture_id").alias("detail_capture_id"),
            "url",
            "fetched_at",
            col("reply.capture_id").alias("phone_capture_id"),
            "reply.phone",
            status.alias("phone_status"),
        )
