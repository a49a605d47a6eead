"""Asking prices by location and property type. Data may be skewed to one city, so no group is collected in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    create_map,
    explode,
    lag,
    lit,
    percentile_approx,
    sequence,
    when,
)

from listingloom.analytics.typed import (
    PRICE_COLUMNS,
    filter_comparable_prices,
    priced_listings,
    sightings,
)
from listingloom.functions.times import utc_month
from listingloom.operators.keys import last_per_key, join_lookup
from listingloom.operators.medians import compute_exact_medians
from listingloom.sources.tables import SIGHTING_ORDER
from listingloom.storage import materialize

_ROLLUP_LEVELS = ("city", "district", "property_type")
_PEER_GROUP_KEY = ("city", "deal", "property_type")


def compute_price_rollup(records: DataFrame) -> DataFrame:
    """Roll up current prices by deal at depth 0, adding city, district and property type at depths 1 to 3."""
    depths = sequence(lit(0), lit(len(_ROLLUP_LEVELS)))
    measures = create_map(
        lit("amount"), col("amount").cast("double"), lit("per_m2"), "per_m2"
    )
    dimensions = [
        when(col("depth") > i, col(name)).alias(name)
        for i, name in enumerate(_ROLLUP_LEVELS)
    ]
    values = (
        priced_listings(records, *_ROLLUP_LEVELS)
        .withColumn("depth", explode(depths))
        .select(
            "depth", "deal", *dimensions, explode(measures).alias("measure", "value")
        )
    )
    group_cols = ["depth", "deal", *_ROLLUP_LEVELS]
    is_amount = col("measure") == "amount"
    return (
        compute_exact_medians(values, [*group_cols, "measure"], col("value"))
        .groupBy(*group_cols)
        .agg(
            F.max("size").alias("listings"),
            F.max(when(is_amount, col("least"))).cast("bigint").alias("min_amount"),
            F.max(when(is_amount, col("greatest"))).cast("bigint").alias("max_amount"),
            F.max(when(is_amount, col("median"))).alias("median_amount"),
            F.max(when(~is_amount, col("median"))).alias("median_per_m2"),
        )
    )


def compute_monthly_trend(records: DataFrame) -> DataFrame:
    """Compute the median price per square metre and its month-over-month ratio, counting each listing once a month."""
    priced = filter_comparable_prices(
        sightings(records, *PRICE_COLUMNS, "area_m2", "city", "property_type")
    )
    projected = priced.select(
        "listing_id",
        utc_month("seen_at").alias("month"),
        *SIGHTING_ORDER,
        *_PEER_GROUP_KEY,
        "per_m2",
    )
    monthly = last_per_key(projected, ["listing_id", "month"], SIGHTING_ORDER)
    window = Window.partitionBy(*_PEER_GROUP_KEY).orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    return compute_exact_medians(
        monthly, [*_PEER_GROUP_KEY, "month"], col("per_m2")
    ).select(
        *_PEER_GROUP_KEY,
        "month",
        col("size").alias("listings"),
        col("median").alias("median_per_m2"),
        when(is_consecutive, col("median") / lag("median").over(window)).alias(
            "ratio_to_previous"
        ),
    )


def find_price_outliers(
    records: DataFrame, factor: float = 3, min_peers: int = 10
) -> DataFrame:
    """Find listings whose price per square metre is more than ``factor`` times above or below the peer group median."""
    listings = materialize(
        priced_listings(records, "city", "property_type").select(
            "listing_id", *_PEER_GROUP_KEY, "per_m2"
        )
    )
    medians = compute_exact_medians(listings, _PEER_GROUP_KEY, col("per_m2")).filter(
        col("size") >= min_peers
    )
    peer_stats = medians.select(
        *_PEER_GROUP_KEY, col("size").alias("peers"), col("median").alias("peer_median")
    )
    per_m2 = col("per_m2")
    median = col("peer_median")
    direction = when(per_m2 > median * factor, "high").when(
        per_m2 * factor < median, "low"
    )
    return (
        join_lookup(listings, peer_stats, _PEER_GROUP_KEY, "inner")
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def compute_rental_yields(records: DataFrame) -> DataFrame:
    """Compute gross yield (annual median rent / median sale price, per square metre) by district and property type."""
    group_cols = ["city", "district", "property_type"]
    listings = (
        priced_listings(records, *group_cols)
        .dropna(subset=group_cols)
        .filter(col("deal").isin("sale", "month"))
    )
    is_sale = col("deal") == "sale"
    pivoted = (
        compute_exact_medians(listings, [*group_cols, "deal"], col("per_m2"))
        .groupBy(*group_cols)
        .agg(
            F.max(when(is_sale, col("size"))).alias("sale_listings"),
            F.max(when(~is_sale, col("size"))).alias("rent_listings"),
            F.max(when(is_sale, col("median"))).alias("sale_per_m2"),
            F.max(when(~is_sale, col("median"))).alias("rent_per_m2"),
        )
    )
    return pivoted.dropna().withColumn(
        "gross_yield", 12 * col("rent_per_m2") / col("sale_per_m2")
    )


def estimate_price_quantiles(
    records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p10, p50 and p90 price per square metre, using a bounded-size sketch per city and deal."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = percentile_approx(
        "per_m2", list(probabilities.values()), round(1 / rank_error)
    )
    groups = priced_listings(records, "city").groupBy("city", "deal")
    estimates = [quantiles[i].alias(name) for i, name in enumerate(probabilities)]
    return groups.agg(count("*").alias("listings"), *estimates)
