"""Jobs that fit a model to the saved records and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listingloom.models import prices, property_types, reposts, segments
from listingloom.sources.tables import read_saved_listings, read_table
from listingloom.storage import output_folder


def price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an asking price model on listing features, save it as ``price_model``, and score every listing."""
    return prices.estimate_prices(
        read_saved_listings(spark, data_dir),
        output_folder(spark, out_dir) / "price_model",
    )


def property_type_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a property type classifier on descriptions, and predict the type for listings that lack one."""
    return property_types.predict_types(read_saved_listings(spark, data_dir))


def repost_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labeled pairs to detect listings of the same property, and score the undecided pairs."""
    return reposts.score_pairs(
        read_table(spark, data_dir, "repost_labels"),
        read_saved_listings(spark, data_dir),
    )


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings for sale into at most eight market segments by size and price level."""
    return segments.assign_market_segments(read_saved_listings(spark, data_dir))
