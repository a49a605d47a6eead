"""Listing history: weekly changes, price periods, inventory and time on market.

Sightings are aggregated to one row per listing and week, or per group and day, before any unsliced window
is applied. Window partition size is therefore bounded by the date range, however often a listing is seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    product,
    sequence,
    struct,
    try_divide,
    when,
)

from listingloom.analytics.typed import PRICE_COLUMNS, current_listings, sightings
from listingloom.functions.times import utc_day, utc_week
from listingloom.operators.keys import last_per_key
from listingloom.operators.sliced_window import SlicedWindow, balanced_time_slices
from listingloom.sources.tables import SIGHTING_ORDER

_CHANGE_SCHEMA = (
    "struct<week_start:date,change:string,old_price:string,new_price:string>"
)


def compute_weekly_changes(records: DataFrame) -> DataFrame:
    """Return the new, relisted, removed and changed listings per week, based on their latest record of the week."""
    observations = records.select(
        "listing_id",
        utc_week("seen_at").alias("week"),
        *SIGHTING_ORDER,
        struct("title", "category", "price").alias("card"),
    )
    window = Window.partitionBy("listing_id").orderBy("week")
    snapshots = last_per_key(
        observations, ["listing_id", "week"], SIGHTING_ORDER
    ).withColumns(
        {
            "days_since": datediff("week", lag("week").over(window)),
            "days_until": datediff(lead("week").over(window), "week"),
            "before": lag("card").over(window),
        }
    )

    def build_change(
        week: Column, change_type: str, old_price: Column, new_price: Column
    ) -> Column:
        return struct(week, lit(change_type), old_price, new_price).cast(_CHANGE_SCHEMA)

    week = col("week")
    price = col("card.price")
    null_price = lit(None).cast("string")
    upsert_event = (
        when(col("days_since").isNull(), build_change(week, "new", null_price, price))
        .when(col("days_since") > 7, build_change(week, "back", null_price, price))
        .when(
            col("card") != col("before"),
            build_change(week, "changed", col("before.price"), price),
        )
    )
    removal_event = when(
        ~col("days_until").eqNullSafe(7),
        build_change(date_add(week, 7), "gone", price, null_price),
    )
    return (
        snapshots.select("listing_id", inline(array(upsert_event, removal_event)))
        .filter(col("week_start") <= records.agg(utc_week(F.max("seen_at"))).scalar())
        .select("week_start", "listing_id", "change", "old_price", "new_price")
    )


def compute_price_periods(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per run of consecutive sightings of a listing at one price."""
    priced = sightings(records, *PRICE_COLUMNS).distinct().filter(col("amount") > 0)
    price = struct(*PRICE_COLUMNS)
    window = SlicedWindow(
        ["listing_id"], SIGHTING_ORDER, balanced_time_slices(records, *SIGHTING_ORDER)
    )
    versioned = window.number_runs(priced, "version", price, "before")

    # The sighting that starts a period also ends the previous one, so emit it for both versions.
    is_start = ~col("before").eqNullSafe(price)
    offsets = when(is_start & (col("version") > 1), array(lit(0), lit(1))).otherwise(
        array(lit(0))
    )
    in_period = col("back") == 0
    is_comparable = (col("currency") == col("before.currency")) & (
        col("deal") == col("before.deal")
    )
    return (
        versioned.withColumn("back", explode(offsets))
        .groupBy(
            "listing_id",
            (col("version") - col("back")).cast("int").alias("version"),
            *[
                when(in_period, col(name)).otherwise(col("before")[name]).alias(name)
                for name in PRICE_COLUMNS
            ],
        )
        .agg(
            F.min("seen_at").alias("valid_from"),
            F.min(when(~in_period, col("seen_at"))).alias("valid_to"),
            count_if(in_period).alias("sightings"),
            F.min(
                when(
                    in_period & is_start & is_comparable,
                    try_divide("amount", "before.amount"),
                )
            ).alias("change_ratio"),
        )
    )


def compute_listing_lifespans(records: DataFrame, *columns: str) -> DataFrame:
    """Return each listing's ``first_day`` and ``last_day``, with the given columns from its current record."""
    current = current_listings(records, *columns, first_day=utc_day(F.min("seen_at")))
    return current.select(
        "listing_id", *columns, "first_day", utc_day("seen_at").alias("last_day")
    )


def compute_daily_inventory(records: DataFrame) -> DataFrame:
    """Count active, added and removed listings per city, deal and day, using a running sum of the net change."""
    daily_changes = (
        compute_listing_lifespans(records, "city", "deal")
        .select(
            "city",
            "deal",
            posexplode(array("first_day", "last_day")).alias("end", "day"),
        )
        .groupBy("city", "deal", "day")
        .agg(
            count_if(col("end") == 0).alias("arrived"),
            count_if(col("end") == 1).alias("departed"),
        )
    )
    window = Window.partitionBy("city", "deal").orderBy("day")
    inventory = daily_changes.withColumns(
        {
            "staying": F.sum(col("arrived") - col("departed")).over(window),
            "days_to_next": datediff(lead("day").over(window), "day"),
        }
    )
    days_to_fill = when(col("staying") > 0, col("days_to_next") - 1).otherwise(0)
    added, removed = (
        when(col("later") == 0, col(name)).otherwise(0)
        for name in ("arrived", "departed")
    )
    return inventory.withColumn(
        "later", explode(sequence(lit(0), days_to_fill))
    ).select(
        "city",
        "deal",
        date_add("day", "later").alias("day"),
        (col("staying") + removed).alias("live"),
        added.alias("arrived"),
        removed.alias("departed"),
    )


def time_on_market(records: DataFrame, max_inactive_days: int = 30) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days on market per deal type.

    A listing is treated as ended once it has not been seen for more than ``max_inactive_days``.
    """
    as_of_date = records.agg(utc_day(F.max("seen_at"))).scalar()
    durations = compute_listing_lifespans(records, "deal").select(
        "deal",
        datediff("last_day", "first_day").alias("days"),
        (datediff(as_of_date, "last_day") > max_inactive_days).alias("has_ended"),
    )
    counts = durations.groupBy("deal", "days").agg(
        count_if("has_ended").alias("ended"),
        count_if(~col("has_ended")).alias("censored"),
    )
    window = Window.partitionBy("deal")
    at_risk = F.sum(col("ended") + col("censored")).over(window.orderBy(desc("days")))
    risk_table = counts.select(
        "deal", "days", at_risk.alias("at_risk"), "ended", "censored"
    )
    return risk_table.withColumn(
        "survival",
        product(1 - col("ended") / col("at_risk")).over(window.orderBy("days")),
    )
