"""Tests that Python tasks use little memory beyond their input batch. All text data is synthetic."""

import csv
import json
import tracemalloc
from importlib import import_module

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    rpad,
    sequence,
    sha2,
    transform,
    when,
)

from listingloom.operators.extract import TEXT, extract, first
from listingloom.pieces import CHUNK_BYTES, chunk_batches
from listingloom.sinks.text_files import write_csv_files, write_json_files
from listingloom.sinks.workbooks import write_workbooks
from listingloom.site_profile import Selector
from listingloom.sources.exports import read_workbook_cells
from listingloom.sources.tables import LABELS_TYPE, RECORD_FIELDS, TOKEN_TYPE
from listingloom.storage import Folder

HEADER = ["listing_id", "description"]
ROWS, TEXT_BYTES = 1_500, 16_000
SPARE_BYTES = 8 * 2**20


@pytest.fixture
def peaks(spark, monkeypatch):
    """Track peak Python memory in bytes for each ``mapInArrow`` call in the test, summed across its tasks."""
    accumulators = []
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_with_tracing(df, func, schema):
        peak = spark.sparkContext.accumulator(0)
        accumulators.append(peak)

        def trace_memory(batches):
            # PyArrow loads pandas on first use, which would count against whichever step runs first.
            import_module("pandas")
            tracemalloc.start()
            try:
                yield from func(batches)
                peak.add(tracemalloc.get_traced_memory()[1])
            finally:
                tracemalloc.stop()

        return original_map_in_arrow(df, trace_memory, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_tracing)
    return accumulators


def make_long_text(seed_col):
    """Build a column of ``TEXT_BYTES`` hexadecimal digits that differ for each seed and compress poorly."""
    indices = sequence(lit(1), lit(TEXT_BYTES // 128))
    return array_join(
        transform(indices, lambda i: sha2(concat_ws("-", seed_col, i), 512)), ""
    )


def make_single_partition_records(spark, num_rows, description):
    columns = {name: lit(None).cast("string") for name in RECORD_FIELDS}
    columns.update(
        attrs=lit(None).cast(LABELS_TYPE), ajax_data=lit(None).cast(TOKEN_TYPE)
    )
    columns.update(listing_id=col("id").cast("string"), description=description)
    return spark.range(num_rows, numPartitions=1).withColumns(columns)


def test_chunking_preserves_all_rows_in_order():
    values = [b"a", None, b"b" * 2 * CHUNK_BYTES, *[b"c" * (CHUNK_BYTES // 2)] * 3, b""]
    batch = pa.record_batch({"number": range(len(values)), "value": values})
    chunks = list(chunk_batches([batch[:0], batch, batch[:2]], "value"))
    assert [len(chunk) for chunk in chunks] == [3, 2, 2, 2]
    assert pa.Table.from_batches(chunks) == pa.Table.from_batches([batch, batch[:2]])


def test_large_workbook_is_written_and_read_in_chunks(spark, tmp_path, peaks):
    folder = Folder(spark, tmp_path)
    write_workbooks(
        make_single_partition_records(spark, ROWS, make_long_text("id")), HEADER, folder
    )
    (workbook,) = tmp_path.iterdir()
    assert workbook.stat().st_size > SPARE_BYTES
    assert (
        read_workbook_cells(folder)
        .where(col("value") == make_long_text("record_no"))
        .count()
        == ROWS
    )

    write_peak, read_peak = peaks
    assert 0 < read_peak.value < SPARE_BYTES
    assert 0 < write_peak.value < ROWS * TEXT_BYTES + SPARE_BYTES


def test_large_sheet_rows_are_released_after_reading(spark, tmp_path, peaks):
    folder = Folder(spark, tmp_path)
    num_rows = 120_000
    write_workbooks(
        make_single_partition_records(spark, num_rows, lit("")), HEADER, folder
    )
    assert (
        read_workbook_cells(folder)
        .where(col("value") == col("record_no").cast("string"))
        .count()
        == num_rows
    )
    assert 0 < peaks[-1].value < SPARE_BYTES


def test_large_text_files_are_written_in_chunks(spark, tmp_path, peaks):
    records_df = make_single_partition_records(
        spark, ROWS, rpad(col("id").cast("string"), TEXT_BYTES, "x")
    )
    write_json_files(records_df, Folder(spark, tmp_path), as_arrays=True)
    write_csv_files(records_df, HEADER, Folder(spark, tmp_path))

    expected = [
        {"listing_id": listing_id, "description": listing_id.ljust(TEXT_BYTES, "x")}
        for listing_id in map(str, range(ROWS))
    ]
    csv_text, json_text = (file.read_text() for file in sorted(tmp_path.iterdir()))
    assert json.loads(json_text) == expected
    assert list(csv.DictReader(csv_text.splitlines())) == expected
    assert [0 < peak.value < ROWS * TEXT_BYTES + SPARE_BYTES for peak in peaks] == [
        True,
        True,
    ]


def test_batch_of_large_pages_is_parsed_in_chunks(spark, peaks):
    pages_df = spark.range(ROWS, numPartitions=1).withColumn(
        "name", when(col("id") % 70 > 0, F.hex("id"))
    )
    text_col = rpad("name", TEXT_BYTES, "x")
    parsed_df = extract(
        pages_df,
        concat(lit("<p>"), text_col),
        ["id", "name"],
        text=first(Selector("p"), TEXT),
    )
    rows = parsed_df.select("id", col("text").eqNullSafe(text_col)).collect()
    assert rows == [(row_id, True) for row_id in range(ROWS)]
    assert 0 < peaks[0].value < ROWS * TEXT_BYTES + SPARE_BYTES
