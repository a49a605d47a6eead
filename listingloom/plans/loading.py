"""Jobs for data ingestion and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from listingloom.analytics.reconciliation import reconcile
from listingloom.functions.labels import format_label_lines
from listingloom.operators.captures import compact_captures
from listingloom.operators.current import CurrentListings
from listingloom.operators.frontier import restrict_to_runs
from listingloom.operators.listings import build_records
from listingloom.operators.records import deduplicate_records, stack_batches
from listingloom.sinks.tables import replace_table
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.capture_lines import load_lines
from listingloom.sources.export_files import (
    RECORD_KEY,
    filter_accepted,
    import_rows,
    read_csv_files,
    read_json_files,
)
from listingloom.sources.tables import (
    RECORD_FIELDS,
    read_crawl,
    read_saved_listings,
    read_table,
)
from listingloom.storage import materialize, output_folder


def ingest_capture_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load raw JSON Lines into the three capture tables, quarantine invalid lines, and return each line's outcome."""
    return load_lines(
        read_table(spark, data_dir, "capture_lines"), output_folder(spark, out_dir)
    )


def import_json_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exported JSON files into the ``json_imports/records`` table, quarantining malformed files and elements."""
    rows = read_json_files(read_table(spark, data_dir, "export_files"))
    return _select_text_columns(
        import_rows(rows, output_folder(spark, out_dir) / "json_imports"), *RECORD_KEY
    )


def import_csv_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load exported CSV files into the ``csv_imports/records`` table, quarantining malformed files."""
    rows = read_csv_files(read_table(spark, data_dir, "export_files"))
    stored = import_rows(rows, output_folder(spark, out_dir) / "csv_imports")
    return stored.select(
        *RECORD_KEY, *RECORD_FIELDS, format_label_lines("attrs").alias("attrs")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the saved records with those from exported JSON and CSV files, allowing for schema differences."""
    saved = deduplicate_records(read_saved_listings(spark, data_dir)).withColumn(
        "record_pos", lit(0)
    )
    files = read_table(spark, data_dir, "export_files")
    column_renames = {"file_id": "source_id", "written_at": "as_of"}
    combined = stack_batches(
        saved=saved.withColumnsRenamed({"record_id": "source_id", "seen_at": "as_of"}),
        json=filter_accepted(read_json_files(files)).withColumnsRenamed(column_renames),
        csv=filter_accepted(read_csv_files(files)).withColumnsRenamed(column_renames),
    )
    return _select_text_columns(
        combined, "source", "source_id", "record_pos", "crawl_id", "as_of"
    )


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile exported records with saved ones, reporting new listings, conflicting values and filled-in values."""
    files = read_table(spark, data_dir, "export_files")
    imported = stack_batches(
        json=filter_accepted(read_json_files(files)),
        csv=filter_accepted(read_csv_files(files)),
    )
    return reconcile(imported, read_saved_listings(spark, data_dir))


def upsert_current_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    batches: int = 2,
) -> DataFrame:
    """Initialize ``current_listings`` from the saved records and upsert the captured runs, one row per listing.

    Only runs that have not contributed any records yet are built. They are split into ``batches`` merges, each of
    which acts as a checkpoint for restarts.
    """
    current = CurrentListings(output_folder(spark, out_dir) / "current_listings")
    current.create(read_saved_listings(spark, data_dir))
    crawl = read_crawl(spark, data_dir)
    if not (new_runs := current.unmerged(crawl.runs)).isEmpty():
        new_records = materialize(
            build_records(restrict_to_runs(crawl, new_runs), profile).records
        )
        for batch in range(batches):
            current.merge_runs(
                new_records.filter(pmod(xxhash64("crawl_id"), lit(batches)) == batch)
            )
    return current.read()


def compact_detail_captures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each URL's latest capture and latest answered capture to a new ``compact_detail_captures`` table."""
    compacted = compact_captures(
        read_table(spark, data_dir, "detail_captures"), ["url"]
    )
    stored = replace_table(
        compacted, output_folder(spark, out_dir) / "compact_detail_captures"
    )
    return stored.select(
        "capture_id",
        "url",
        "fetched_at",
        "status",
        length("body").alias("body_chars"),
        "is_latest",
        col("key_captures").alias("url_captures"),
    )


def _select_text_columns(records: DataFrame, *leading_cols: str) -> DataFrame:
    token_id = col("ajax_data.id").alias("token_id")
    return records.select(
        *leading_cols,
        *RECORD_FIELDS,
        token_id,
        format_label_lines("attrs").alias("attrs"),
    )
