"""Market analytics jobs: prices, comparable listings, reposts and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingloom.analytics import catalog, market, matching, networks, price_index
from listingloom.operators.details import latest_details
from listingloom.sinks.tables import replace_tables
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.tables import read_saved_listings, read_table
from listingloom.storage import output_folder


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current asking prices by deal type, city, district and property type, with subtotals."""
    return market.compute_price_rollup(read_saved_listings(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in median price per square metre by city, deal type and property type."""
    return market.compute_monthly_trend(read_saved_listings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers within each peer group; most are typos or bait listings."""
    return market.find_price_outliers(read_saved_listings(spark, data_dir))


def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gross rental yield by district and property type from monthly rents and sale prices."""
    return market.compute_rental_yields(read_saved_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the price per square metre by city and deal type."""
    return market.estimate_price_quantiles(read_saved_listings(spark, data_dir))


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly asking price index that controls for changes in the listing mix."""
    return price_index.compute_repeat_price_index(read_saved_listings(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five closest comparables in the same district, for use in pricing."""
    return matching.find_comparables(read_saved_listings(spark, data_dir))


def repost_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings that likely advertise the same property under different ids."""
    return matching.repost_pairs(read_saved_listings(spark, data_dir))


def property_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge reposted listings into one record per property, with manual labels overriding the matching rule.

    Writes the ``properties`` table and the ``property_listings`` table, which maps each listing to its property.
    """
    repost_labels = read_table(spark, data_dir, "repost_labels")
    properties, property_listings = catalog.build_property_catalog(
        read_saved_listings(spark, data_dir), repost_labels
    )
    return replace_tables(
        output_folder(spark, out_dir),
        properties=properties,
        property_listings=property_listings,
    )[0]


def contact_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per advertised phone number to distinguish agencies from private sellers."""
    return networks.contact_portfolios(read_saved_listings(spark, data_dir))


def seller_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phone numbers into sellers and agencies by linking numbers that appear on the same listing."""
    return networks.find_seller_groups(read_saved_listings(spark, data_dir))


def photo_clusters(
    spark: SparkSession, data_dir: str, profile: SiteProfile = PROPERTY_SITE
) -> DataFrame:
    """Group detail pages into properties by linking reposts that share gallery photos."""
    return networks.find_photo_clusters(
        latest_details(
            read_table(spark, data_dir, "detail_captures"), profile, ["images"]
        )
    )
