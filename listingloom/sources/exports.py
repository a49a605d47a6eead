"""Read export folders in parallel to verify their contents. Consume each result before its folder is replaced."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import chain, pairwise
from string import digits
from xml.etree.ElementTree import iterparse
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    from_json,
    inline_outer,
    left,
    lit,
    ltrim,
    map_from_arrays,
    map_from_entries,
    posexplode,
    raise_error,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from listingloom.functions.json_text import parse_oversized_members
from listingloom.operators.records import MAX_FLAT_COLUMNS, stack_batches
from listingloom.pieces import VALUE_OVERHEAD_BYTES, chunk_rows
from listingloom.sinks.workbooks import SHEET_NAMESPACE, SHEET_PART, column_position
from listingloom.sources.positions import number_rows, with_file_position
from listingloom.storage import Folder, resolve_task_filesystem

CELL_SCHEMA = "record_no bigint, column_no int, column_name string, value string"

# Quotes are escaped by doubling, and line breaks inside cells are preserved.
_CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "lineSep": "\n",
}
_ESCAPED_CHARACTER = re.compile("_x([0-9A-Fa-f]{4})_")
_CELL = pa.struct(
    [("column_no", pa.int32()), ("column_name", pa.string()), ("value", pa.string())]
)
_SHEET_ROW = pa.struct(
    [
        ("file", pa.string()),
        ("line", pa.int64()),
        ("width", pa.int64()),
        ("cells", pa.list_(_CELL)),
    ]
)


def read_json_members(folder: Folder, with_images: bool = False) -> DataFrame:
    """Return one row per record member, exploding the token's parts and, if ``with_images`` is set, the images."""
    records = number_rows(_read_json_rows(folder), "record_no", store=False)
    members = records.select(
        "record_no", explode(_json_members()).alias("field", "text")
    )
    nested = when(col("field") == "ajax_data", from_json("text", "map<string,string>"))
    if with_images:
        urls = from_json("text", "array<string>")
        images = map_from_arrays(
            transform(urls, lambda url, index: index.cast("string")), urls
        )
        no_images = create_map(lit(""), lit(None).cast("string"))
        nested = nested.when(
            col("field") == "images",
            when(col("text") == "[]", no_images).otherwise(images),
        )
    parts = coalesce(nested, create_map(lit(""), "text"))
    return members.select(
        "record_no", "field", explode(parts).alias("token_member", "value")
    )


def read_csv_cells(folder: Folder, max_columns: int = MAX_FLAT_COLUMNS) -> DataFrame:
    """Return one row per non-empty data cell of a CSV export."""
    return _explode_non_empty_cells(_read_csv_rows(folder, max_columns, numbered=True))


def read_workbook_cells(folder: Folder) -> DataFrame:
    """Return one row per non-empty data cell of an XLSX export."""
    return _explode_non_empty_cells(
        number_rows(_read_workbook_rows(folder), "record_no")
    )


def count_exported_data(folders: Mapping[str, Folder]) -> DataFrame:
    """Count each format's records, field names and non-empty values; all are 0 for a format that was not written."""
    spark = folders["json"].spark
    empty_df = spark.createDataFrame([], from_arrow_type(_SHEET_ROW))
    counts = stack_batches(
        json=_count_objects(_read_json_rows(folders["json"])),
        csv=_count_flat_rows(
            _read_csv_rows(folders["csv"]) if "csv" in folders else empty_df
        ),
        xlsx=_count_flat_rows(
            _read_workbook_rows(folders["xlsx"]) if "xlsx" in folders else empty_df
        ),
    )
    return counts.toDF("format", "records", "field_names", "filled_values").fillna(0)


def _count_objects(df: DataFrame) -> DataFrame:
    members = df.select(posexplode(_json_members()).alias("pos", "name", "value"))
    return members.agg(
        count_if(col("pos") == 0).alias("records"),
        count_distinct("name").alias("names"),
        count_if((col("name") != "ajax_data") & (col("value") != "")).alias("values"),
    )


def _count_flat_rows(df: DataFrame) -> DataFrame:
    value_count = size(F.filter("cells.value", lambda value: value != ""))
    return df.agg(
        count("*").alias("records"),
        F.max("width").alias("names"),
        F.sum(value_count).alias("values"),
    )


def _read_json_rows(folder: Folder) -> DataFrame:
    """Read JSON objects as text. Exports have one object per line, whether or not the file is an array."""
    lines = folder.spark.read.text(folder.path).where(col("value").endswith("}"))
    return with_file_position(lines, col("value"))


def _json_members() -> Column:
    """Parse the exported JSON line in ``value`` into a map of member names to values."""
    text = ltrim("value", lit(","))
    oversized = transform(
        parse_oversized_members(text), lambda member: member.dropFields("is_string")
    )
    parse_error = raise_error(
        concat(lit("An exported line is no JSON object: "), left(text, lit(200)))
    )
    return coalesce(
        from_json(text, "map<string,string>"), map_from_entries(oversized), parse_error
    )


def _read_csv_rows(
    folder: Folder, max_columns: int = MAX_FLAT_COLUMNS, numbered: bool = False
) -> DataFrame:
    """Read the data rows with the header's ``width``, their named ``cells`` and, if ``numbered``, a ``record_no``."""
    reader = folder.spark.read.options(**_CSV_DIALECT, maxColumns=max_columns)
    lines = reader.csv(folder.path)
    header = [name or "" for name in lines.head()]
    cells = arrays_zip(
        sequence(lit(0), lit(len(header) - 1)).alias("column_no"),
        lit(header).alias("column_name"),
        col("values").alias("value"),
    )
    records = reader.schema(lines.schema).csv(folder.path, header=True)
    positioned_df = with_file_position(records, array(*lines.columns).alias("values"))
    rows = (
        number_rows(positioned_df, "record_no", store=False)
        if numbered
        else positioned_df
    )
    return rows.withColumns({"width": lit(len(header)), "cells": cells})


def _read_workbook_rows(folder: Folder) -> DataFrame:
    """Read workbook rows. Tasks receive only paths and stream the files, so no workbook is fully loaded into memory."""
    files = (
        folder.spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .load(folder.path)
    )
    rows = files.select("path").mapInArrow(_read_workbooks, from_arrow_type(_SHEET_ROW))
    return rows.withColumn("split", lit(0))


def _read_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each workbook's data rows in batches, taking column names from that workbook's own header."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        sheet = _iter_sheet_rows(path)
        header = {
            letters: (column_position(letters), name) for letters, name in next(sheet)
        }
        rows = (
            (
                path,
                line,
                len(header),
                [(*header[letters], text) for letters, text in cells],
            )
            for line, cells in enumerate(sheet)
        )
        for chunk in chunk_rows(rows, _row_size):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, _SHEET_ROW))


def _row_size(row: tuple[str, int, int, list[tuple[int, str, str]]]) -> int:
    path, _, _, cells = row
    return (
        len(path)
        + VALUE_OVERHEAD_BYTES * len(cells)
        + sum([len(name) + len(text) for _, name, text in cells])
    )


def _iter_sheet_rows(uri: str) -> Iterator[list[tuple[str, str]]]:
    """Yield each row as (column letters, text) pairs. The workbook must use inline strings."""
    table_tag = f"{{{SHEET_NAMESPACE}}}sheetData"
    row_tag = f"{{{SHEET_NAMESPACE}}}row"
    fs, path = resolve_task_filesystem(uri)
    with fs.open_input_file(path) as workbook, ZipFile(
        workbook
    ) as package, package.open(SHEET_PART) as sheet:
        start_events = iterparse(sheet, ["start"])
        table = next(element for _, element in start_events if element.tag == table_tag)
        rows = (element for _, element in start_events if element.tag == row_tag)
        # A row is fully parsed once the next one starts or the sheet ends.
        for row, _ in pairwise(chain(rows, [None])):
            yield [
                (cell.get("r").rstrip(digits), _unescape(cell[0][0].text or ""))
                for cell in row
            ]
            table.remove(row)


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _explode_non_empty_cells(df: DataFrame) -> DataFrame:
    return df.select("record_no", inline_outer("cells")).where(col("value") != "")
