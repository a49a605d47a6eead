"""Jobs that flatten records and write them as JSON, CSV and Excel."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, size

from listingloom.functions.labels import STANDARD_LABELS
from listingloom.operators import records
from listingloom.operators.frontier import select_runs
from listingloom.operators.listings import IMAGE_FIELDS, build_records
from listingloom.sinks.exports import export_records
from listingloom.sinks.tables import replace_table
from listingloom.site_profile import PROPERTY_SITE, SiteProfile
from listingloom.sources.exports import (
    CELL_SCHEMA,
    count_exported_data,
    read_csv_cells,
    read_json_members,
    read_workbook_cells,
)
from listingloom.sources.tables import (
    CARD_KEY,
    CRAWL_ORDER,
    RECORD_FIELDS,
    read_crawl,
    read_saved_listings,
)
from listingloom.storage import Folder, output_folder


def export_all(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
    json_arrays: bool = False,
    keep_images: bool = False,
    keep_after_stop: bool = False,
    runs: Sequence[int] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Build listings from the captures and export them to the ``json``, ``csv`` and ``xlsx`` directories.

    Logs the listing count and returns the counts read back from each format. Runs can be filtered
    by id and start time. Only JSON supports images.
    """
    crawl = select_runs(read_crawl(spark, data_dir), runs, since, until)
    listings = build_records(crawl, profile, keep_images, keep_after_stop).records
    return count_exported_data(
        export_records(
            listings, CARD_KEY, output_folder(spark, out_dir), json_arrays=json_arrays
        )
    )


def export_listings(
    spark: SparkSession,
    table_dir: str,
    out_dir: str | None = None,
    export_format: str = "json",
    keep_images: bool = False,
    json_arrays: bool = False,
) -> DataFrame:
    """Export a stored ``listings`` table, passed instead of the input directory, in one format without reparsing.

    Overwrites only that format's directory, and returns each record's fields as read back. ``item`` distinguishes
    the token parts and images within a ``field``; only JSON supports these.
    """
    listings = spark.read.parquet(table_dir)
    if keep_images and "images" not in listings.columns:
        raise ValueError(f"{table_dir} has no pictures; build it with keep_images.")
    export_df = listings if keep_images else listings.drop(*IMAGE_FIELDS)
    output_root = output_folder(spark, out_dir)
    folder = export_records(
        export_df, CARD_KEY, output_root, [export_format], json_arrays=json_arrays
    ).get(export_format)
    if export_format == "json":
        values = read_json_members(folder, keep_images)
    else:
        read_cells = read_csv_cells if export_format == "csv" else read_workbook_cells
        cells = read_cells(folder) if folder else spark.createDataFrame([], CELL_SCHEMA)
        values = cells.select("record_no", "column_name", lit(""), "value")
    return values.select(lit(export_format), "*").toDF(
        "format", "record_no", "field", "item", "value"
    )


def export_stored_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    profile: SiteProfile = PROPERTY_SITE,
) -> DataFrame:
    """Build the ``listings`` table once, then export it as JSON with images and as CSV."""
    output_root = output_folder(spark, out_dir)
    table = output_root / "listings"
    replace_table(
        build_records(read_crawl(spark, data_dir), profile, keep_images=True).records,
        table,
    )
    json_df = export_listings(
        spark, table.path, output_root.path, "json", keep_images=True
    )
    return json_df.union(export_listings(spark, table.path, output_root.path, "csv"))


def write_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the saved records in crawl order to the ``json`` directory, and return the JSON members as read back."""
    return read_json_members(_export_saved(spark, data_dir, out_dir, "json"))


def write_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_columns: int = records.MAX_FLAT_COLUMNS,
) -> DataFrame:
    """Export the saved records in crawl order to the ``csv`` directory, and return the cells as read back."""
    folder = _export_saved(spark, data_dir, out_dir, "csv", max_columns)
    return (
        read_csv_cells(folder, max_columns)
        if folder
        else spark.createDataFrame([], CELL_SCHEMA)
    )


def write_xlsx_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the saved records in crawl order to the ``xlsx`` directory, and return the cells as read back."""
    folder = _export_saved(spark, data_dir, out_dir, "xlsx")
    return (
        read_workbook_cells(folder)
        if folder
        else spark.createDataFrame([], CELL_SCHEMA)
    )


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns of the flat export: every field and label of the saved records, in first-seen order."""
    return records.discover_columns(read_saved_listings(spark, data_dir), CRAWL_ORDER)


def widen_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_columns: int = records.MAX_FLAT_COLUMNS,
) -> DataFrame:
    """Write the ``wide_listings`` table with one string column per field or label, and return its standard columns."""
    saved = read_saved_listings(spark, data_dir)
    header = records.get_flat_header(saved, CRAWL_ORDER, max_columns)
    pivoted_df = records.pivot_to_wide(
        records.deduplicate_records(saved), header, "record_id"
    )
    wide_df = replace_table(pivoted_df, output_folder(spark, out_dir) / "wide_listings")

    null_string = lit(None).cast("string")
    cols_by_label = {
        label: col(name)
        for label, name in records.get_wide_column_mapping(wide_df).items()
    }
    labels_by_alias = {**{name: name for name in RECORD_FIELDS}, **STANDARD_LABELS}
    standard_cols = [
        cols_by_label.pop(label, null_string).alias(name)
        for name, label in labels_by_alias.items()
    ]
    other_values = array_compact(array(null_string, *cols_by_label.values()))
    return wide_df.select(
        "record_id", *standard_cols, size(other_values).alias("other_labels")
    )


def _export_saved(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    name: str,
    max_columns: int = records.MAX_FLAT_COLUMNS,
) -> Folder | None:
    saved = read_saved_listings(spark, data_dir)
    output_root = output_folder(spark, out_dir)
    return export_records(
        saved,
        CRAWL_ORDER,
        output_root,
        [name],
        drop_copies=True,
        max_columns=max_columns,
    ).get(name)
