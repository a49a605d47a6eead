"""Find similar listings without an all-pairs comparison within each group."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    ln,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from listingloom.analytics.typed import PRICE_COLUMNS, current_listings, priced_listings
from listingloom.operators.keys import join_lookup
from listingloom.operators.sliced_window import SlicedWindow
from listingloom.session import get_shuffle_partitions
from listingloom.storage import materialize

_SEGMENT_KEY = ("city", "district", "deal", "property_type", "rooms")
_PROPERTY_KEY = ("city", "address", "deal", "property_type", "rooms", "floor")
# These key columns use null-safe equality; all other key columns must be non-null.
_NULLABLE_KEY_COLUMNS = ("rooms", "floor")

# Bucket width in square metres. Each bucket holds at most 100,000 distinct areas.
_AREA_BUCKET_SIZE = 1000
_LISTINGS_PER_TILE = 1000


def find_comparables(records: DataFrame, count: int = 5) -> DataFrame:
    """Find each listing's ``count`` nearest neighbours by area within its market segment, breaking ties by ID.

    Listings with the same area share candidates, and only the lowest ``count + 1`` IDs per area can ever be
    selected. The candidate list is therefore built once per distinct area, from the neighbouring area values.
    """
    valid = _drop_null_keys(
        priced_listings(records, "city", "district", "property_type", "rooms"),
        _SEGMENT_KEY,
    )
    listings = materialize(
        valid.select(*_SEGMENT_KEY, "area_m2", "listing_id", "amount")
    )
    area_key = [*_SEGMENT_KEY, "area_m2"]

    window = SlicedWindow(
        _SEGMENT_KEY, ["area_m2"], floor(col("area_m2") / _AREA_BUCKET_SIZE)
    )
    neighbours = window.around(
        _limit_listings_per_key(listings, area_key, count + 1),
        "nearby",
        col("firsts"),
        count,
    )
    scored = transform(
        flatten("nearby"),
        lambda candidate: struct(
            _area_difference(candidate["area_m2"], col("area_m2")).alias("area_gap"),
            candidate["listing_id"].alias("comparable_id"),
            candidate["amount"].alias("comparable_amount"),
        ),
    )
    candidates = neighbours.select(
        *area_key, F.slice(sort_array(scored), 1, count + 1).alias("shortlist")
    )

    comparables = F.slice(
        F.filter("shortlist", lambda x: x["comparable_id"] != col("listing_id")),
        1,
        count,
    )
    return (
        join_lookup(listings, candidates, area_key)
        .select("listing_id", "amount", posexplode(comparables))
        .withColumn("place", col("pos") + 1)
        .select(
            "listing_id",
            "place",
            "amount",
            "col.comparable_id",
            "col.comparable_amount",
            "col.area_gap",
        )
    )


def _limit_listings_per_key(
    listings: DataFrame, key: list[str], count: int
) -> DataFrame:
    """Collect the ``count`` listings with the lowest IDs per key. Spark also applies this limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*key).orderBy("listing_id"))
    top_listings = listings.withColumn("rank", rank).filter(col("rank") <= count)
    sorted_listings = sort_array(
        collect_list(struct("listing_id", "amount", "area_m2"))
    )
    return top_listings.groupBy(*key).agg(sorted_listings.alias("firsts"))


def repost_pairs(records: DataFrame, area_tolerance_pct: int = 5) -> DataFrame:
    """Find listing pairs with the same property key whose areas differ by at most ``area_tolerance_pct`` percent.

    Areas are bucketed into logarithmic bands as wide as the tolerance. Each listing is compared only with its own
    band and the one below, so the cost is proportional to the number of matches. Skewed bands are salted into
    tiles that are joined independently.
    """
    current = current_listings(
        records,
        *PRICE_COLUMNS,
        "area_m2",
        "city",
        "address",
        "property_type",
        "rooms",
        "floor",
    )
    band_width = -log(1 - area_tolerance_pct / 100) + 1e-9
    listings = materialize(
        _drop_null_keys(current, _PROPERTY_KEY)
        .filter(col("area_m2") > 0)
        .select(
            *_PROPERTY_KEY,
            floor(ln("area_m2") / band_width).alias("band"),
            struct("listing_id", "area_m2", "amount", "currency").alias("listing"),
        )
    )
    left, right = col("listing"), col("visitor")
    area_diff = _area_difference(left["area_m2"], right["area_m2"])
    pairs = (
        _pair_adjacent_bands(listings)
        .filter(
            100 * area_diff
            <= area_tolerance_pct * greatest(left["area_m2"], right["area_m2"])
        )
        .select(
            least(left, right).alias("a"),
            greatest(left, right).alias("b"),
            area_diff.alias("area_gap"),
        )
    )
    has_comparable_price = (col("a.currency") == col("b.currency")) & (
        col("b.amount") > 0
    )
    return pairs.select(
        col("a.listing_id").alias("listing_a"),
        col("b.listing_id").alias("listing_b"),
        "area_gap",
        when(has_comparable_price, try_divide("b.amount", "a.amount")).alias(
            "price_ratio"
        ),
    )


def _pair_adjacent_bands(listings: DataFrame) -> DataFrame:
    """Return each pair of listings in the same or adjacent bands exactly once, as ``listing`` and ``visitor``."""
    band_key = [*_PROPERTY_KEY, "band"]
    tile_counts = listings.groupBy(*band_key).agg(
        ceil(F.count("*") / _LISTINGS_PER_TILE).alias("tiles")
    )
    salted = join_lookup(listings, tile_counts, band_key).select(
        *band_key, "listing", pmod(xxhash64("listing"), "tiles").alias("tile")
    )
    bands = posexplode(array("band", col("band") - 1)).alias("away", "band")
    probes = join_lookup(
        listings.select(*_PROPERTY_KEY, col("listing").alias("visitor"), bands),
        tile_counts,
        band_key,
        "inner",
    )
    replicated = probes.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    join_key = struct(*band_key, "tile").cast(
        salted.select(*band_key, "tile").schema.simpleString()
    )

    def repartition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        """Use a fixed partition count, since AQE would coalesce partitions by input size rather than pair count."""
        return df.select(join_key.alias("key"), *columns).repartition(
            get_shuffle_partitions(df.sparkSession), "key"
        )

    pairs = repartition_by_tile(replicated, "visitor", "away").join(
        repartition_by_tile(salted, "listing"), "key"
    )
    return pairs.filter(
        (col("away") == 1) | (col("visitor.listing_id") < col("listing.listing_id"))
    )


def _drop_null_keys(listings: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return listings.dropna(
        subset=[name for name in key if name not in _NULLABLE_KEY_COLUMNS]
    )


def _area_difference(left: Column, right: Column) -> Column:
    return F.abs(left - right).cast("decimal(9,2)")
