"""Ingest raw JSON Lines captures into the three typed capture tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, regexp_substr, when

from listingloom.functions.json_text import (
    non_string_value,
    integer_value,
    member,
    object_members,
    string_value,
)
from listingloom.functions.text import is_filled, trimmed
from listingloom.operators.keys import first_per_key
from listingloom.sinks.tables import append_new
from listingloom.sources.tables import CAPTURE_TABLES, table_columns
from listingloom.storage import Folder, materialize, repartition_if_small

_INTEGER_MEMBERS = {
    "capture_id": "bigint",
    "crawl_id": "bigint",
    "page_start": "bigint",
    "status": "int",
}
_OPTIONAL_STRINGS = ("body", "t", "h", "rf")
_STRING_MEMBERS = ("kind", "fetched_at", "url", "id", *_OPTIONAL_STRINGS)
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns and record its first validation error in ``fault``."""
    field_names = [*_INTEGER_MEMBERS, *_STRING_MEMBERS]
    parsed_df = repartition_if_small(lines_df).withColumn(
        "_members", object_members(col("line_text"))
    )
    raw_fields_df = parsed_df.withColumns(
        {f"_{name}": member(col("_members"), name) for name in field_names}
    )
    typed_df = raw_fields_df.withColumns(
        {
            **{
                name: integer_value(col(f"_{name}"), sql_type)
                for name, sql_type in _INTEGER_MEMBERS.items()
            },
            **{name: string_value(col(f"_{name}")) for name in _STRING_MEMBERS},
        }
    ).withColumn(
        "fetched_at",
        regexp_substr("fetched_at", lit(_UTC_TIMESTAMP_PATTERN)).try_cast("timestamp"),
    )
    return typed_df.select(
        "line_id", "file_name", _first_validation_error().alias("fault"), *field_names
    )


def load_lines(lines_df: DataFrame, out: Folder) -> DataFrame:
    """Load valid lines into the capture tables in ``out`` and the rest into ``quarantine``; return each line's outcome.

    Valid lines are deduplicated by kind and capture id: the first is loaded and the rest are marked ``repeat``.
    Captures and lines already in the tables are skipped. A line is identified by its file name and
    ``line_no``, falling back to ``line_id`` if the input has no ``line_no`` column.
    """
    checked_df = materialize(validate_lines(lines_df))
    valid_df = checked_df.filter(col("fault").isNull())
    for kind, table in CAPTURE_TABLES.items():
        captures_df = valid_df.filter(col("kind") == kind).select(
            "line_id", *table_columns(table)
        )
        deduplicated_df = first_per_key(captures_df, ["capture_id"], ["line_id"]).drop(
            "line_id"
        )
        append_new(deduplicated_df, out / f"{table}.parquet", ["capture_id"])

    first_lines_df = valid_df.groupBy("kind", "capture_id").agg(
        F.min("line_id").alias("line_id")
    )
    flagged_df = checked_df.join(
        first_lines_df.select("line_id", lit("loaded").alias("outcome")),
        "line_id",
        "left",
    )
    outcomes_df = flagged_df.withColumn(
        "outcome", coalesce("fault", "outcome", lit("repeat"))
    )

    is_loaded = col("outcome") == "loaded"
    rejected_df = outcomes_df.filter(~is_loaded).select(
        "line_id", col("outcome").alias("reason")
    )
    line_key_col = "line_no" if "line_no" in lines_df.columns else "line_id"
    append_new(
        lines_df.join(rejected_df, "line_id"),
        out / "quarantine",
        ["file_name", line_key_col],
    )

    summary_cols = {
        name: col(name) for name in ("kind", "capture_id", "fetched_at", "status")
    }
    summary_cols["body_chars"] = length("body")
    loaded_only_cols = [
        when(is_loaded, value).alias(name) for name, value in summary_cols.items()
    ]
    return outcomes_df.select("line_id", "outcome", *loaded_only_cols)


def _first_validation_error() -> Column:
    """Return the first error code, or null if valid. Mistyped fields are null; ``_<field>`` holds the raw value."""
    kind = col("kind")
    has_key = (
        when(
            kind == "index", col("crawl_id").isNotNull() & col("page_start").isNotNull()
        )
        .when(kind == "detail", col("url").isNotNull())
        .otherwise(col("id").isNotNull())
    )
    has_invalid_status = col("_status.value").isNotNull() & col("status").isNull()
    has_invalid_string = coalesce(
        *[non_string_value(col(f"_{name}")) for name in _OPTIONAL_STRINGS]
    ).isNotNull()
    return (
        when(~is_filled(trimmed("line_text")), "blank")
        .when(col("_members").isNull(), "bad_json")
        .when(kind.isNull() | ~kind.isin(*CAPTURE_TABLES), "bad_kind")
        .when(col("capture_id").isNull(), "bad_id")
        .when(col("fetched_at").isNull(), "bad_time")
        .when(~has_key, "bad_key")
        .when(has_invalid_status | has_invalid_string, "bad_field")
    )
