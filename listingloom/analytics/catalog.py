"""Entity resolution: merge all listings of the same property into a single record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, when

from listingloom.analytics.matching import repost_pairs
from listingloom.analytics.typed import sightings
from listingloom.operators.components import label_components
from listingloom.operators.keys import last_per_key, join_lookup
from listingloom.sources.tables import SIGHTING_ORDER
from listingloom.storage import materialize

_PAIR_KEY = ["listing_a", "listing_b"]
_PROPERTY_ATTRIBUTES = ("property_type", "city", "rooms", "area_m2")


def build_property_catalog(
    records: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the catalog and a mapping from each listing to its ``property_id`` (the property's lowest listing ID).

    A property is a connected component of listings. Two listings share an edge if their latest verdict is a match,
    or if they have no verdict and are detected as reposts. A non-match verdict within a component marks the property
    as ``disputed`` without splitting it. The offer and price come from the latest record, and each attribute takes
    its latest non-null value.
    """

    def latest_non_null(*columns: str) -> Column:
        return F.max(
            when(col(columns[0]).isNotNull(), struct(*SIGHTING_ORDER, *columns))
        )

    listings = materialize(
        sightings(records, "url", "price", *_PROPERTY_ATTRIBUTES)
        .groupBy("listing_id")
        .agg(
            F.min("seen_at").alias("first_seen"),
            latest_non_null("listing_id", "url", "price").alias("offer"),
            *[latest_non_null(name).alias(name) for name in _PROPERTY_ATTRIBUTES],
        )
    )
    listing_ids = listings.select("listing_id")
    latest_verdicts = materialize(_get_latest_verdicts(verdicts, listing_ids))
    unreviewed_pairs = (
        repost_pairs(records)
        .select(_PAIR_KEY)
        .join(latest_verdicts, _PAIR_KEY, "left_anti")
    )
    edges = (
        latest_verdicts.filter(col("same_property") == 1)
        .select(_PAIR_KEY)
        .union(unreviewed_pairs)
    )
    components = materialize(label_components(listing_ids, "listing_id", edges))
    property_ids = components.groupBy("component").agg(
        F.min("listing_id").alias("property_id")
    )
    membership = materialize(
        join_lookup(components, property_ids, ["component"]).drop("component")
    )

    by_property = listings.join(membership, "listing_id").groupBy("property_id")
    properties = by_property.agg(
        count("*").alias("listings"),
        F.min("first_seen").alias("first_seen"),
        F.max("offer").alias("offer"),
        *[F.max(name)[name].alias(name) for name in _PROPERTY_ATTRIBUTES],
    )
    catalog = properties.join(
        _find_disputed_properties(latest_verdicts, membership), "property_id", "left"
    ).select(
        "property_id",
        "listings",
        col("disputed").isNotNull().alias("disputed"),
        "first_seen",
        col("offer.seen_at").alias("last_seen"),
        "offer.listing_id",
        "offer.url",
        "offer.price",
        *_PROPERTY_ATTRIBUTES,
    )
    return catalog, membership


def _get_latest_verdicts(verdicts: DataFrame, listing_ids: DataFrame) -> DataFrame:
    """Return the latest match or non-match verdict for each pair of distinct known listings, lower ID first."""
    valid = verdicts.filter(
        col("same_property").isin(0, 1) & (col("listing_a") != col("listing_b"))
    )
    normalized = valid.withColumns(
        {"listing_a": least(*_PAIR_KEY), "listing_b": greatest(*_PAIR_KEY)}
    )
    latest = last_per_key(normalized, _PAIR_KEY, ["reviewed_at", "pair_id"]).select(
        *_PAIR_KEY, "same_property"
    )
    for key_col in _PAIR_KEY:
        latest = join_lookup(latest, listing_ids.toDF(key_col), [key_col], "inner")
    return latest


def _find_disputed_properties(verdicts: DataFrame, membership: DataFrame) -> DataFrame:
    non_matches = verdicts.filter(col("same_property") == 0)
    for key_col, property_col in zip(_PAIR_KEY, ("property_id", "other")):
        non_matches = join_lookup(
            non_matches, membership.toDF(key_col, property_col), [key_col], "inner"
        )
    conflicts = non_matches.filter(col("property_id") == col("other"))
    return conflicts.select("property_id", lit(True).alias("disputed")).distinct()
