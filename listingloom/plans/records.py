"""Jobs that parse and validate saved listing records and track their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from listingloom.analytics import history, quality, reach, typed
from listingloom.sinks.tables import replace_table, replace_tables
from listingloom.sources.tables import read_saved_listings
from listingloom.storage import checkpoint_rows, output_folder


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's text into price, deal, type, city, rooms, floor and area, and flag the current records."""
    return typed.build_typed_records(read_saved_listings(spark, data_dir))


def listing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's city, district, metro station and normalized street address."""
    location_cols = ("city", "district", "metro", "address")
    return typed.current_listings(
        read_saved_listings(spark, data_dir), *location_cols
    ).select("listing_id", *location_cols)


def validate_saved_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the records into ``clean_listings`` and ``quarantined_listings``, and return one row per rule violation."""
    valid_df, invalid_df = quality.split_by_validity(
        checkpoint_rows(quality.check_records(read_saved_listings(spark, data_dir)))
    )
    _, quarantine_df = replace_tables(
        output_folder(spark, out_dir),
        clean_listings=valid_df,
        quarantined_listings=invalid_df,
    )
    return quarantine_df.select(
        "record_id", explode("rules").alias("rule"), "listing_id"
    )


def listing_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing ids that are unreliable as unique keys."""
    return quality.audit_listing_ids(read_saved_listings(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map page label variants to a canonical spelling, so that exports do not split an attribute across columns."""
    return quality.find_label_variants(read_saved_listings(spark, data_dir))


def weekly_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive weekly snapshots to find new, relisted, removed and changed listings."""
    return history.compute_weekly_changes(read_saved_listings(spark, data_dir))


def price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each listing's prices and their validity periods to the ``price_history`` table."""
    periods_df = history.compute_price_periods(read_saved_listings(spark, data_dir))
    return replace_table(periods_df, output_folder(spark, out_dir) / "price_history")


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, added and removed listings by day, city and deal type."""
    return history.compute_daily_inventory(read_saved_listings(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time on market by deal type, accounting for listings that are still active (right-censored)."""
    return history.time_on_market(read_saved_listings(spark, data_dir))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one sketch per month to ``monthly_sketches``, and estimate distinct listings from the sketches alone."""
    sketches_df = reach.build_monthly_sketches(read_saved_listings(spark, data_dir))
    return reach.estimate_distinct_listings(
        replace_table(sketches_df, output_folder(spark, out_dir) / "monthly_sketches")
    )
