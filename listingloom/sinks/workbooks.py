"""Write records to Excel workbooks in parallel.

Spark builds the XML for every row. Each task only zips its rows, rolling over to a new workbook
when the current one is full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from listingloom.operators.records import non_empty_cells, header_cells
from listingloom.pieces import chunk_batches
from listingloom.storage import Folder, task_file, work_folder

# Excel worksheet limits.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
MAX_CELL_CHARS = 32_767
# Also roll over at this sheet size, to stay well below the 2 GB limit of a non-ZIP64 entry.
MAX_SHEET_BYTES = 512 * 2**20

SHEET_PART = "xl/worksheets/sheet1.xml"
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"

_FORBIDDEN_IN_XML = r"\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Replaced with the row number at write time. NUL is illegal in XML, so it cannot occur in a cell value.
_ROW_NUMBER_PLACEHOLDER = "\x00"

# Office Open XML (ECMA-376) package parts that a single-sheet workbook requires besides the sheet itself.
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_MIME_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_FIXED_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_SPREADSHEET_MIME_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/{SHEET_PART}" ContentType="{_SPREADSHEET_MIME_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    ),
}


def write_workbooks(
    records: DataFrame, header: Sequence[str], folder: Folder, max_rows: int = MAX_ROWS
) -> None:
    """Write flattened records to a new folder as workbooks whose file names sort in record order.

    A workbook gets its final name only once fully written, and task retries produce the same names.
    """
    if len(header) > MAX_COLUMNS:
        raise ValueError(
            f"A worksheet holds at most {MAX_COLUMNS:,} columns, but the records need {len(header):,}."
        )
    letters = lit([column_letters(position) for position in range(len(header))])
    single_row_df = folder.spark.range(1, numPartitions=1)
    header_row = bytes(
        single_row_df.select(_row_xml(header_cells(header), letters)).head()[0]
    )
    row_xml_df = records.select(_row_xml(non_empty_cells(header), letters))
    with work_folder(folder) as attempts:
        write_partition = partial(
            _write_partition, folder.path, attempts.name, header_row, max_rows
        )
        row_xml_df.mapInArrow(write_partition, "workbook string").write.format(
            "noop"
        ).mode("append").save()


def column_letters(position: int) -> str:
    """Convert a zero-based column index to Excel column letters (A, B, ..., Z, AA, ...)."""
    quotient, remainder = divmod(position, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def column_position(letters: str) -> int:
    """Convert Excel column letters to a zero-based index; the inverse of :func:`column_letters`."""
    prefix_value = column_position(letters[:-1]) + 1 if len(letters) > 1 else 0
    return 26 * prefix_value + ord(letters[-1]) - ord("A")


def _row_xml(cells: Column, letters: Column) -> Column:
    """Build a row's XML using inline strings, which preserve leading zeros and are never evaluated as formulas."""

    def build_cell_xml(cell: Column) -> Column:
        return concat(
            lit('<c r="'),
            letters[cell["position"]],
            lit(
                f'{_ROW_NUMBER_PLACEHOLDER}" t="inlineStr"><is><t xml:space="preserve">'
            ),
            _sanitize_cell_text(cell["value"]),
            lit("</t></is></c>"),
        )

    row = concat_ws(
        "",
        lit(f'<row r="{_ROW_NUMBER_PLACEHOLDER}">'),
        transform(cells, build_cell_xml),
        lit("</row>"),
    )
    return row.cast("binary").alias("row")


def _sanitize_cell_text(value: Column) -> Column:
    """Strip illegal XML characters, truncate to the cell length limit and escape the result."""
    text = substring(
        regexp_replace(value, f"[{_FORBIDDEN_IN_XML}]", ""), 1, MAX_CELL_CHARS
    )
    for character, entity in _XML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    # Excel decodes _x0041_ as the letter A unless the leading underscore is itself escaped as _x005F_.
    escaped = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")
    needs_sanitizing = value.rlike(
        f"[{_FORBIDDEN_IN_XML}{''.join(_XML_ENTITIES)}_]"
    ) | (octet_length(value) > MAX_CELL_CHARS)
    return when(needs_sanitizing, escaped).otherwise(value)


def _write_partition(
    uri: str,
    attempts: str,
    header_row: bytes,
    max_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition's rows to one or more workbooks and yield their file names."""
    rows = (
        row
        for chunk in chunk_batches(batches, "row")
        for row in chunk["row"].to_pylist()
    )
    for file_index, first_row in enumerate(rows):
        file_name = f"part-{TaskContext.get().partitionId():08d}-{file_index:05d}.xlsx"
        with task_file(uri, attempts, file_name) as stream:
            _write_workbook(stream, chain([header_row, first_row], rows), max_rows)
        yield pa.RecordBatch.from_pydict({"workbook": [file_name]})


def _write_workbook(stream: BinaryIO, rows: Iterable[bytes], max_rows: int) -> None:
    """Write one workbook, consuming ``rows`` until they run out or the row or size limit is reached."""
    placeholder = _ROW_NUMBER_PLACEHOLDER.encode()
    bytes_written = 0
    with ZipFile(stream, "w", ZIP_DEFLATED, compresslevel=1) as package:
        for name, content in _FIXED_PARTS.items():
            package.writestr(name, _XML_DECLARATION + content)
        with package.open(SHEET_PART, "w") as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>'.encode()
            )
            for row_number, row in enumerate(rows, start=1):
                bytes_written += sheet.write(
                    row.replace(placeholder, b"%d" % row_number)
                )
                if row_number > 1 and (
                    row_number >= max_rows or bytes_written >= MAX_SHEET_BYTES
                ):
                    break
            sheet.write(b"</sheetData></worksheet>")
