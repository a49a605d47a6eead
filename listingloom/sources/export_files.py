"""Import JSON and CSV files exported by earlier runs, provided as a table of file names and contents.

Both readers return one row per record and one per rejected file or element. Rejected rows have a non-null ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    exists,
    get,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from listingloom.functions.binding import bind, add_pushdown_barrier
from listingloom.functions.csv_text import csv_cells, split_csv_records
from listingloom.functions.json_text import (
    array_elements,
    non_string_value,
    member,
    object_members,
    string_value,
)
from listingloom.functions.labels import (
    entry,
    label_value,
    exclude_labels,
    last_value_wins,
)
from listingloom.functions.text import is_filled, strip_byte_order_mark
from listingloom.sinks.tables import append_new
from listingloom.sources.tables import RECORD_FIELDS, TOKEN_PARTS
from listingloom.storage import Folder, checkpoint_rows, repartition_if_small

RECORD_KEY = ("file_id", "record_pos")
# Sentinel ``record_pos`` for a file-level rejection.
FILE_LEVEL_POS = -1

_FILE_COLUMNS = ("file_id", "file_name", "written_at")
_REQUIRED_FIELDS = ("listing_id", "url")


def read_json_files(files: DataFrame) -> DataFrame:
    """Parse the ``.json`` files into one row per element. Each file must contain a single complete array.

    A valid record is an object with a listing id and a URL. All members except the token must be strings or null.
    """
    file_error = when(~is_filled("text"), "empty_file").when(
        col("elements").isNull(), "not_an_array"
    )
    arrays = _texts(files, ".json").withColumn("elements", array_elements(col("text")))
    validated = arrays.select(*_FILE_COLUMNS, file_error.alias("reason"), "elements")
    elements = _explode_items(validated, "elements", "element")
    elements = elements.withColumn(
        "members", last_value_wins(object_members(non_string_value(col("element"))))
    )
    fields = F.filter(
        "members",
        lambda field: (field["key"] != "ajax_data") & field["value"].isNotNull(),
    )
    token = bind(
        non_string_value(member(col("members"), "ajax_data")),
        lambda text: bind(object_members(text), _token_struct),
    )
    records = _split_fields(elements.withColumns({"given": fields, "ajax_data": token}))
    element_error = (
        when(col("members").isNull(), "not_an_object")
        .when(array_contains("given.is_string", False), "value_not_text")
        .when(col("listing_id").isNull() | col("url").isNull(), "no_id_or_url")
    )
    return _finalize_rows(
        records.withColumn("reason", coalesce("reason", element_error)), "ajax_data"
    )


def read_csv_files(files: DataFrame) -> DataFrame:
    """Parse each ``.csv`` file into records using its own header. Any validation error rejects the entire file."""
    header = get("rows", 0)
    file_error = (
        when(~is_filled("text"), "empty_file")
        .when(
            octet_length(array_join("records", "")) < octet_length("text"),
            "malformed_or_cut_off",
        )
        .when(exists("rows", lambda row: size(row) != size(header)), "unequal_records")
        .when(size(array_distinct(header)) < size(header), "repeated_name")
        .when(
            size(array_except(lit(list(_REQUIRED_FIELDS)), header)) > 0, "no_id_or_url"
        )
    )
    data_rows = when(col("reason").isNull(), F.slice("rows", 2, size("rows")))
    tables = (
        _texts(files, ".csv")
        .withColumn("records", split_csv_records(col("text")))
        .withColumn("rows", transform("records", csv_cells))
        .withColumn("reason", file_error)
        .select(
            *_FILE_COLUMNS, "reason", header.alias("header"), data_rows.alias("rows")
        )
    )
    rows = _explode_items(tables, "rows", "cells")
    fields = F.filter(
        zip_with("header", "cells", entry), lambda cell: cell["value"] != ""
    )
    return _finalize_rows(_split_fields(rows.withColumn("given", fields)))


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNull()).drop("reason")


def import_rows(df: DataFrame, out: Folder) -> DataFrame:
    """Idempotently append parsed rows to ``records`` and ``quarantine`` under ``out``, and return the records."""
    parsed = checkpoint_rows(df)
    rejected = parsed.filter(col("reason").isNotNull()).select(
        *RECORD_KEY, "file_name", "reason"
    )
    append_new(rejected, out / "quarantine", RECORD_KEY)
    return append_new(filter_accepted(parsed), out / "records", RECORD_KEY)


def _texts(files: DataFrame, extension: str) -> DataFrame:
    matching_files = repartition_if_small(
        files.filter(col("file_name").endswith(extension))
    )
    return matching_files.select(
        *_FILE_COLUMNS, strip_byte_order_mark("file_text").alias("text")
    )


def _explode_items(files: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per item, keeping a single row for each rejected file."""
    other_cols = files.drop(array_col).columns
    rows = add_pushdown_barrier(files).select(
        *other_cols, posexplode_outer(array_col).alias("record_pos", item_col)
    )
    return rows.filter(col("record_pos").isNotNull() | col("reason").isNotNull())


def _token_struct(members: Column) -> Column:
    parts = [string_value(member(members, part)).alias(part) for part in TOKEN_PARTS]
    return when(members.isNotNull(), struct(*parts))


def _split_fields(df: DataFrame) -> DataFrame:
    """Split each row's ``given`` entries into the fixed record fields and the ``attrs`` labels."""
    fields = col("given")
    labels = transform(
        exclude_labels(fields, RECORD_FIELDS),
        lambda label: entry(label["key"], label["value"]),
    )
    return df.withColumns(
        {**{name: label_value(fields, name) for name in RECORD_FIELDS}, "attrs": labels}
    )


def _finalize_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    position = coalesce("record_pos", lit(FILE_LEVEL_POS)).alias("record_pos")
    return add_pushdown_barrier(
        df.select(
            *_FILE_COLUMNS, position, "reason", *RECORD_FIELDS, "attrs", *extra_cols
        )
    )
