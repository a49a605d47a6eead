"""Write records as UTF-8 JSON and flat CSV files.

Spark serializes the lines, and each task writes its partition to one explicitly named file, because Spark's
writers do not support custom file names. Names include the format and sort in partition order at any file count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    map_from_entries,
    regexp_extract,
    struct,
    to_json,
    when,
)

from listingloom.functions.csv_text import format_csv_line
from listingloom.operators.records import (
    non_empty_cells,
    has_phone_member,
    header_cells,
    text_members,
)
from listingloom.pieces import chunk_batches
from listingloom.storage import Folder, task_file, work_folder


class _FileLayout(NamedTuple):
    """A file's extension and the bytes written before, between and after its lines."""

    extension: str
    opening: bytes = b""
    separator: bytes = b"\n"
    closing: bytes = b"\n"


def write_json_files(
    records: DataFrame, folder: Folder, as_arrays: bool = False
) -> None:
    """Write one JSON object per line to a new folder, with labels as top-level fields and the lookup token included.

    Missing fields are omitted, but a failed lookup is written as ``"phone": null``. If present, ``images``
    is written as an array. Output is JSON Lines by default; ``as_arrays`` writes one JSON array per file,
    for consumers that parse a whole file at once.
    """
    nested_cols = [name for name in ("images", "ajax_data") if name in records.columns]
    members = concat_ws(
        ",",
        _to_json_members(map_from_entries(text_members())),
        *[
            when(col(name).isNotNull(), _to_json_members(struct(name)))
            for name in nested_cols
        ],
        when(has_phone_member(), _to_json_members(struct("phone"))),
    )
    layout = (
        _FileLayout("json", b"[\n ", b"\n,", b"\n]\n")
        if as_arrays
        else _FileLayout("json")
    )
    if not _write_lines(records, concat(lit("{"), members, lit("}")), folder, layout):
        (folder / _file_name(0, layout)).write_bytes(b"[]\n" if as_arrays else b"")


def write_csv_files(records: DataFrame, header: Sequence[str], folder: Folder) -> None:
    """Write flattened records to a new folder as CSV files, each with a header row.

    Lines are built from an array of cells, because Spark's CSV writer needs a column per header name
    and rewrites blank names.
    """
    header_line = (
        folder.spark.range(1, numPartitions=1)
        .select(format_csv_line(header_cells(header), len(header)))
        .head()[0]
    )
    layout = _FileLayout("csv", f"{header_line}\n".encode())
    _write_lines(
        records, format_csv_line(non_empty_cells(header), len(header)), folder, layout
    )


def _to_json_members(value: Column) -> Column:
    """Serialize a map or struct to JSON without the outer braces."""
    return regexp_extract(
        to_json(value, {"ignoreNullFields": "false"}), r"(?s)\A\{(.*)\}\z", 1
    )


def _write_lines(
    records: DataFrame, line: Column, folder: Folder, layout: _FileLayout
) -> int:
    """Write one file per non-empty partition and return the file count."""
    with work_folder(folder) as attempts:
        write_partition = partial(_write_partition, folder.path, attempts.name, layout)
        return (
            records.select(line.cast("binary").alias("line"))
            .mapInArrow(write_partition, "file string")
            .count()
        )


def _write_partition(
    uri: str, attempts: str, layout: _FileLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (
        layout.separator.join(chunk["line"].to_pylist())
        for chunk in chunk_batches(batches, "line")
    )
    if (first_block := next(blocks, None)) is None:
        return
    file_name = _file_name(TaskContext.get().partitionId(), layout)
    with task_file(uri, attempts, file_name) as stream:
        stream.writelines([layout.opening, first_block])
        for block in blocks:
            stream.writelines([layout.separator, block])
        stream.write(layout.closing)
    yield pa.record_batch({"file": [file_name]})


def _file_name(partition_id: int, layout: _FileLayout) -> str:
    return f"part-{partition_id:08d}.{layout.extension}"
