"""Detail page history: an as-of join from cards to captures, and a change log between captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    desc,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from listingloom.functions.text import null_if_empty, without_whitespace
from listingloom.operators.captures import is_answered
from listingloom.operators.cards import get_latest_previews
from listingloom.operators.details import extract_details, extract_usable_details
from listingloom.operators.keys import first_per_key, join_lookup
from listingloom.operators.sliced_window import SlicedWindow, balanced_time_slices
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import CAPTURE_ORDER, CARD_KEY, PAGE_FIELDS
from listingloom.storage import materialize


def join_cards_as_of(
    index_captures: DataFrame, detail_captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Join each card to its page's first successful capture at or after the card's fetch time, and compare prices.

    Cards and captures are unioned and scanned per URL in descending time order, which avoids a range join.
    """
    # On timestamp ties a capture ranks after a card, so it comes first in the descending scan.
    ranked_index = index_captures.withColumn("rank", lit(0))
    ranked_details = detail_captures.withColumn("rank", lit(1))
    order_cols = ["fetched_at", "rank", "capture_id"]
    slices = balanced_time_slices(
        ranked_index.select(order_cols).union(ranked_details.select(order_cols)),
        *order_cols,
    )
    desc_window = SlicedWindow(["url"], [desc(name) for name in order_cols], slices)

    details = extract_details(ranked_details.filter(is_answered()), profile, ["price"])
    prices = details.select(
        "url", *order_cols, struct(*CAPTURE_ORDER, "price").alias("capture")
    )
    captures = first_per_key(prices, ["url", "fetched_at"], ["capture_id"])
    cards = get_latest_previews(ranked_index, profile, ["price"]).select(
        *CARD_KEY, "url", *order_cols, "price"
    )
    events = cards.withColumnRenamed("price", "card_price").unionByName(
        captures, allowMissingColumns=True
    )
    matched = desc_window.last_known(events, "match", col("capture"))

    lag_micros = unix_micros("match.fetched_at") - unix_micros("fetched_at")
    card_price, detail_price = (
        without_whitespace(null_if_empty(name))
        for name in ("card_price", "match.price")
    )
    return matched.filter(col("capture").isNull()).select(
        *CARD_KEY,
        "url",
        "card_price",
        col("match.capture_id").alias("detail_capture_id"),
        call_function("div", lag_micros, lit(1000)).alias("lag_ms"),
        col("match.price").alias("detail_price"),
        (card_price == detail_price).alias("same_price"),
    )


def build_change_log(detail_captures: DataFrame, profile: SiteProfile) -> DataFrame:
    """Return one row per field or label that changed between consecutive usable captures of a page.

    The window runs over content digests only; the full content is joined back where the digest changes.
    """
    details = extract_usable_details(detail_captures, profile, [*PAGE_FIELDS, "attrs"])
    content = struct(*PAGE_FIELDS, "attrs")
    digest = unhex(sha2(to_json(content), 256))
    versions = materialize(
        details.select(
            "url", *CAPTURE_ORDER, digest.alias("new_digest"), content.alias("content")
        )
    )

    window = SlicedWindow(
        ["url"], CAPTURE_ORDER, balanced_time_slices(versions, *CAPTURE_ORDER)
    )
    lagged = window.lag(
        versions.drop("content").distinct(),
        "previous",
        struct("capture_id", "new_digest"),
    )
    transitions = lagged.withColumn("old_digest", col("previous.new_digest")).filter(
        "old_digest != new_digest"
    )
    content_lookup = materialize(
        versions.select("new_digest", "content").dropDuplicates(["new_digest"])
    )
    for side in ("old", "new"):
        transitions = join_lookup(
            transitions,
            content_lookup.toDF(f"{side}_digest", side),
            [f"{side}_digest"],
            "inner",
        )

    old, new = col("old"), col("new")
    fields = array(
        *[
            _build_comparison_struct("field", lit(name), old[name], new[name])
            for name in PAGE_FIELDS
        ]
    )
    labels = map_zip_with(
        map_from_entries(old["attrs"]),
        map_from_entries(new["attrs"]),
        lambda label, before, after: _build_comparison_struct(
            "label", label, before, after
        ),
    )
    changes = F.filter(
        concat(fields, map_values(labels)),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    return (
        transitions.withColumn("previous_capture_id", col("previous.capture_id"))
        .select("url", *CAPTURE_ORDER, "previous_capture_id", inline(changes))
        .select(
            "capture_id",
            "source",
            "name",
            "url",
            "fetched_at",
            "previous_capture_id",
            "old_value",
            "new_value",
        )
    )


def _build_comparison_struct(
    source: str, name: Column, old: Column, new: Column
) -> Column:
    return struct(
        lit(source).alias("source"),
        name.alias("name"),
        old.alias("old_value"),
        new.alias("new_value"),
    )
