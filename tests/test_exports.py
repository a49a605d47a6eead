"""Tests for exported files, using the standard library to verify their contents."""

import csv
import json
from itertools import count
from xml.etree import ElementTree
from zipfile import ZipFile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from listingloom.operators.records import get_wide_column_mapping
from listingloom.plans import loading
from listingloom.plans.exports import export_all, widen_listings, write_csv, write_json
from listingloom.sinks import exports, workbooks
from listingloom.sinks.exports import export_records
from listingloom.sources.export_files import read_json_files
from listingloom.sources.exports import (
    read_csv_cells,
    read_json_members,
    read_workbook_cells,
)
from listingloom.sources.raw_files import read_raw_export_files
from listingloom.sources.tables import CARD_FIELDS, CRAWL_ORDER
from listingloom.storage import Folder
from tests.support.tables import (
    BASE_URL,
    START_TIME,
    assert_same_rows,
    make_dataframe,
    get_physical_plan,
    collect_rows,
    make_saved_record,
    write_tables,
)

SPECIAL_CHARS_VALUE = ' a,"b"\r\n\\ə '
LABELS = {
    "Şəhər": SPECIAL_CHARS_VALUE,
    "Price": "=1+1",
    "": "no name",
    "'a.b'": "",
    "`x`": "007",
}
HEADER = [*CARD_FIELDS, "X", "phone", *LABELS]
RECORDS = [
    make_saved_record(0, "0", {"X": "x"}, ajax_data={"id": "1"}),
    *[make_saved_record(number, str(number), LABELS) for number in range(1, 60)],
]
LISTING_IDS = [record["listing_id"] for record in RECORDS]
# Sorted in crawl order, nulls first. The first record has no exported fields, and two share a listing ID.
EDGE_CASE_RECORDS = [
    {"record_id": 0},
    make_saved_record(1, None, crawl_id=None),
    make_saved_record(2, "7", price=""),
    make_saved_record(3, "7", title=None, price=SPECIAL_CHARS_VALUE),
]
EDGE_CASE_VALUES = [
    (number, name, record[name])
    for number, record in enumerate(EDGE_CASE_RECORDS)
    for name in CARD_FIELDS
    if record.get(name) is not None
]


def read_part_files(folder):
    return {
        file.name: file.read_bytes()
        for file in sorted(folder.glob(f"part-*.{folder.name}"))
    }


def read_sheet_rows(workbook_path):
    with ZipFile(workbook_path) as archive:
        assert archive.testzip() is None
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    assert [
        sheet.get("name") for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    ] == ["Sheet1"]
    rows = parts[workbooks.SHEET_PART].findall(".//{*}row")
    assert all(cell.get("t") == "inlineStr" for row in rows for cell in row)
    return [{cell.get("r"): "".join(cell.itertext()) for cell in row} for row in rows]


@pytest.fixture
def records(spark):
    return make_dataframe(spark, "saved_listings", RECORDS[::-1])


@pytest.fixture
def out(spark, tmp_path, configure):
    """Return an output path with special characters, and disable partition coalescing to write many small files."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return tmp_path / "out put%20ə"


@pytest.fixture
def stored_columns(monkeypatch):
    """Record the column names of every Parquet table written during the test."""
    columns = set()
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        columns.update(writer._df.columns)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return columns


def test_exports_preserve_record_values_and_order(spark, records, out, configure):
    folders = export_records(
        records.union(records), CRAWL_ORDER, Folder(spark, out), drop_copies=True
    )
    assert all(len(read_part_files(out / name)) > 1 for name in folders)

    lines = b"".join(read_part_files(out / "json").values()).decode().splitlines()
    assert [json.loads(line)["listing_id"] for line in lines] == LISTING_IDS
    assert lines[0].endswith(
        '"X":"x","ajax_data":{"id":"1","t":null,"h":null,"rf":null},"phone":null}'
    )
    assert json.loads(lines[1]) == {
        **{name: RECORDS[1][name] for name in CARD_FIELDS},
        **LABELS,
    }
    assert "Şəhər" in lines[1]

    tables = [
        list(csv.reader(text.decode().splitlines(keepends=True)))
        for text in read_part_files(out / "csv").values()
    ]
    rows = [row for table in tables for row in table[1:]]
    assert all(table[0] == HEADER for table in tables)
    assert [row[0] for row in rows] == LISTING_IDS
    assert rows[0][5:] == ["x", "", "", "", "", "", ""]
    assert rows[1][5:] == ["", "", *LABELS.values()]

    sheets = [read_sheet_rows(file) for file in sorted((out / "xlsx").iterdir())]
    assert all(list(sheet[0].values()) == HEADER for sheet in sheets)
    assert [
        next(iter(row.values())) for sheet in sheets for row in sheet[1:]
    ] == LISTING_IDS
    assert list(sheets[0][2].items())[5:] == [
        ("H3", SPECIAL_CHARS_VALUE),
        ("I3", "=1+1"),
        ("J3", "no name"),
        ("L3", "007"),
    ]

    configure({"spark.sql.files.maxPartitionBytes": "700"})
    for cells_df in (
        read_json_members(folders["json"]),
        read_csv_cells(folders["csv"]),
        read_workbook_cells(folders["xlsx"]),
    ):
        urls = {
            row["record_no"]: row["value"]
            for row in collect_rows(cells_df.filter(col("value").startswith(BASE_URL)))
        }
        assert urls == {number: record["url"] for number, record in enumerate(RECORDS)}


def test_json_export_supports_one_array_per_file(spark, records, out):
    def export_and_read_arrays(df):
        export_records(df, CRAWL_ORDER, Folder(spark, out), ["json"], json_arrays=True)
        return [json.loads(text) for text in read_part_files(out / "json").values()]

    assert export_and_read_arrays(records.limit(0)) == [[]]
    assert [
        record["listing_id"]
        for array in export_and_read_arrays(records)
        for record in array
    ] == LISTING_IDS

    listing_ids_df = read_json_members(Folder(spark, out / "json")).filter(
        "field = 'listing_id'"
    )
    assert {row.record_no: row.value for row in listing_ids_df.collect()} == dict(
        enumerate(LISTING_IDS)
    )
    imported_df = read_json_files(read_raw_export_files(spark, str(out / "json")))
    assert sorted(row.listing_id for row in imported_df.collect()) == sorted(
        LISTING_IDS
    )


def test_reruns_overwrite_only_on_success_and_skip_empty_flat_exports(
    spark, records, out, monkeypatch
):
    def snapshot():
        return {name: read_part_files(out / name) for name in exports.FORMATS}

    def failing_writer(*args):
        raise OSError("disk full")

    export_records(records, CRAWL_ORDER, Folder(spark, out))
    export_records(records.filter("record_id = 0"), CRAWL_ORDER, Folder(spark, out))
    before = snapshot()
    assert [
        b"".join(before[name].values()).count(b"\n") for name in ("json", "csv")
    ] == [1, 2]
    assert len(before["xlsx"]) == 1

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(exports._FLAT_WRITERS, "xlsx", failing_writer)
        export_records(records, CRAWL_ORDER, Folder(spark, out))
    assert snapshot() == before
    assert {entry.name for entry in out.iterdir()} == {*exports.FORMATS, "_replaced"}

    assert list(export_records(records.limit(0), CRAWL_ORDER, Folder(spark, out))) == [
        "json"
    ]
    assert b"".join(snapshot()["json"].values()) == b""
    assert (snapshot()["csv"], snapshot()["xlsx"]) == (before["csv"], before["xlsx"])


def test_workbooks_roll_over_at_max_rows_and_retries_are_idempotent(
    spark, records, tmp_path
):
    single_partition_df = records.coalesce(1).sortWithinPartitions(*CRAWL_ORDER)
    for _ in range(2):
        workbooks.write_workbooks(
            single_partition_df, HEADER, Folder(spark, tmp_path), max_rows=21
        )
    sheets = [read_sheet_rows(file) for file in sorted(tmp_path.iterdir())]
    assert [len(sheet) for sheet in sheets] == [21, 21, 21]
    assert [sheet[1]["A2"] for sheet in sheets] == ["0", "20", "40"]


def test_exceeding_sheet_column_limit_raises(spark, tmp_path):
    labels = {
        str(number): "x"
        for number in range(workbooks.MAX_COLUMNS - len(CARD_FIELDS) + 1)
    }
    wide_df = make_dataframe(
        spark, "saved_listings", [make_saved_record(0, "0", labels)]
    )
    with pytest.raises(ValueError, match="16,384 columns"):
        export_records(wide_df, CRAWL_ORDER, Folder(spark, tmp_path))
    assert not list(tmp_path.iterdir())


def test_column_letters():
    letters = [
        workbooks.column_letters(position) for position in range(workbooks.MAX_COLUMNS)
    ]
    assert (letters[0], letters[25], letters[26], letters[-1]) == (
        "A",
        "Z",
        "AA",
        "XFD",
    )
    assert list(map(workbooks.column_position, letters)) == list(
        range(workbooks.MAX_COLUMNS)
    )


def test_wide_table_preserves_label_to_column_mapping(spark, tmp_path):
    widen_listings(
        spark, write_tables(tmp_path / "in", saved_listings=RECORDS), str(tmp_path)
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide_listings"))
    column_mapping = get_wide_column_mapping(wide_df)
    second_row = wide_df.filter("record_id = 1").head()
    assert list(column_mapping) == HEADER
    assert wide_df.columns == ["record_id", *column_mapping.values()]
    assert {label: second_row[column_mapping[label]] for label in ["X", *LABELS]} == {
        "X": None,
        **LABELS,
    }


def test_any_failed_move_leaves_previous_export_intact(
    spark, records, tmp_path, monkeypatch
):
    def snapshot():
        return {name: read_part_files(tmp_path / name) for name in exports.FORMATS}

    export_records(records, CRAWL_ORDER, Folder(spark, tmp_path))
    before, move = snapshot(), Folder.move_to
    for failure_index in range(2 * len(exports.FORMATS)):
        counter = count(-failure_index)
        monkeypatch.setattr(
            Folder,
            "move_to",
            lambda source, target: move(source, target if next(counter) else source),
        )
        with pytest.raises(OSError, match="Cannot move"):
            export_records(
                records.filter("record_id = 0"), CRAWL_ORDER, Folder(spark, tmp_path)
            )
        assert snapshot() == before


@pytest.mark.parametrize("job", [write_json, write_csv])
def test_record_numbers_are_stable_when_parallelism_changes_before_collect(
    spark, out, configure, job
):
    data_dir = write_tables(out.parent / "in", saved_listings=RECORDS)
    configure(
        {
            "spark.sql.leafNodeDefaultParallelism": "4",
            "spark.sql.files.openCostInBytes": "100",
        }
    )
    result_df = job(spark, data_dir, str(out))
    expected = [
        {"record_no": number, "value": record["url"]}
        for number, record in enumerate(RECORDS)
    ]
    for parallelism in ("16", "2"):
        configure({"spark.sql.leafNodeDefaultParallelism": parallelism})
        assert_same_rows(
            collect_rows(
                result_df.filter(col("value").startswith(BASE_URL)).select(
                    "record_no", "value"
                )
            ),
            expected,
        )


def test_csv_is_read_back_without_materializing_records(spark, out, stored_columns):
    cells_df = write_csv(
        spark,
        write_tables(out.parent / "in", saved_listings=EDGE_CASE_RECORDS[::-1] * 2),
        str(out),
    )
    non_empty_values = [
        (number, name, value) for number, name, value in EDGE_CASE_VALUES if value
    ]
    assert sorted(
        cells_df.select("record_no", "column_name", "value").collect()
    ) == sorted(non_empty_values)
    assert stored_columns == {"file", "split", "first", "rows", "earlier"}


def test_json_is_read_back_without_materializing_records_and_parsed_once(
    spark, out, stored_columns
):
    members_df = write_json(
        spark,
        write_tables(out.parent / "in", saved_listings=EDGE_CASE_RECORDS[::-1] * 2),
        str(out),
    )
    assert sorted(members_df.select("record_no", "field", "value").collect()) == sorted(
        EDGE_CASE_VALUES
    )
    assert stored_columns == {"file", "split", "first", "rows", "earlier"}
    assert (
        get_physical_plan(members_df).count("An exported line is no JSON object") == 1
    )


def test_json_record_numbers_are_stable_when_split_size_changes_before_collect(
    spark, tmp_path, configure
):
    for name, ids in [
        ("a.json", LISTING_IDS[:20]),
        ("b.json", []),
        ("c.json", LISTING_IDS[20:]),
    ]:
        (tmp_path / name).write_text(
            "".join(json.dumps({"listing_id": listing_id}) + "\n" for listing_id in ids)
        )
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    members_df = read_json_members(Folder(spark, tmp_path))
    for split_size in ("70", "1m"):
        configure({"spark.sql.files.maxPartitionBytes": split_size})
        assert sorted(members_df.select("record_no", "value").collect()) == list(
            enumerate(LISTING_IDS)
        )


def test_very_long_label_is_exported_and_imported(spark, tmp_path):
    label = "L" * 55_000
    base_capture = {"capture_id": 1, "fetched_at": START_TIME, "status": 200}
    exported_json = json.dumps(
        [{"listing_id": "1", "url": "u", label: "x"}, {"listing_id": "2", "url": "u"}],
        indent=2,
    )
    data_dir = write_tables(
        tmp_path,
        crawl_runs=[{"crawl_id": 1, "max_pages": 1}],
        index_captures=[
            {
                **base_capture,
                "crawl_id": 1,
                "page_start": 0,
                "body": '<div class="nobj prod"><a href="/a">',
            }
        ],
        detail_captures=[
            {**base_capture, "url": f"{BASE_URL}/a", "body": f"<article><p>x<b>{label}"}
        ],
        saved_listings=[make_saved_record(0, "0", {label: "x"})],
        export_files=[
            {
                "file_id": 1,
                "file_name": "a.json",
                "written_at": START_TIME,
                "file_text": exported_json,
            }
        ],
    )
    assert {tuple(row)[1:] for row in export_all(spark, data_dir).collect()} == {
        (1, 6, 3)
    }
    assert {row.field: row.value for row in write_json(spark, data_dir).collect()}[
        label
    ] == "x"
    assert sorted(
        row.attrs for row in loading.import_json_exports(spark, data_dir).collect()
    ) == ["", f"{label}=x"]
    assert sorted(
        row.attrs for row in loading.union_batches(spark, data_dir).collect()
    ) == ["", *[f"{label}=x"] * 2]


def test_column_limit_is_configurable(spark, tmp_path):
    with pytest.raises(ValueError, match="more than 6 columns"):
        write_csv(spark, write_tables(tmp_path, saved_listings=RECORDS), max_columns=6)
