"""Input table schemas and readers, and column names shared across jobs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CARD_FIELDS = ("listing_id", "url", "title", "category", "price")
HEADER_FIELDS = ("listing_code", "full_title")
ARTICLE_FIELDS = ("description", "contact_name", "date")
PAGE_FIELDS = (*HEADER_FIELDS, *ARTICLE_FIELDS)
RECORD_FIELDS = (*CARD_FIELDS, *PAGE_FIELDS, "phone")
TOKEN_PARTS = ("id", "t", "h", "rf")

PAGE_KEY = ("crawl_id", "page_start")
CARD_KEY = (*PAGE_KEY, "card_pos")
CAPTURE_ORDER = ("fetched_at", "capture_id")
SIGHTING_ORDER = ("seen_at", "record_id")
CRAWL_ORDER = (*CARD_KEY, "record_id")

CAPTURE_TABLES = {
    "index": "index_captures",
    "detail": "detail_captures",
    "phone": "phone_captures",
}

LABELS_TYPE = "array<struct<key:string,value:string>>"
TOKEN_TYPE = "struct<id:string,t:string,h:string,rf:string>"
_RESPONSE_SCHEMA = "fetched_at timestamp, status int, body string"
SCHEMAS = {
    "crawl_runs": "crawl_id bigint, started_at timestamp, max_pages int",
    "index_captures": f"capture_id bigint, crawl_id bigint, page_start bigint, {_RESPONSE_SCHEMA}",
    "detail_captures": f"capture_id bigint, url string, {_RESPONSE_SCHEMA}",
    "phone_captures": f"capture_id bigint, id string, t string, h string, rf string, {_RESPONSE_SCHEMA}",
    "capture_lines": "line_id bigint, file_name string, line_text string",
    "lookup_requests": "request_id bigint, url string, requested_at timestamp",
    "saved_listings": (
        "record_id bigint, crawl_id bigint, page_start bigint, card_pos int, seen_at timestamp, "
        "listing_id string, url string, title string, category string, price string, "
        f"listing_code string, full_title string, attrs {LABELS_TYPE}, "
        f"description string, contact_name string, date string, ajax_data {TOKEN_TYPE}, phone string"
    ),
    "export_files": "file_id bigint, file_name string, written_at timestamp, file_text string",
    "repost_labels": "pair_id bigint, listing_a string, listing_b string, same_property int, reviewed_at timestamp",
    "pages": "page_id bigint, url string, html string",
}


class Crawl(NamedTuple):
    """Crawler runs and their captured responses."""

    runs: DataFrame
    index_captures: DataFrame
    detail_captures: DataFrame
    phone_captures: DataFrame


def table_columns(name: str) -> list[str]:
    return StructType.fromDDL(SCHEMAS[name]).names


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder), selecting only its declared columns."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .select(table_columns(name))
    )


def read_saved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_listings")


def read_captures(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three capture tables, keyed by capture kind."""
    return {
        kind: read_table(spark, data_dir, name) for kind, name in CAPTURE_TABLES.items()
    }


def read_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    return Crawl(
        read_table(spark, data_dir, "crawl_runs"),
        *read_captures(spark, data_dir).values(),
    )
