"""Tests for load and merge output, idempotency and recovery after an interruption."""

import re
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from listingloom import PROPERTY_SITE
from listingloom.operators.current import CurrentListings
from listingloom.operators.details import latest_details
from listingloom.plans import loading
from listingloom.plans.exports import write_csv
from listingloom.plans.extraction import decode_phone_replies
from listingloom.plans.records import validate_saved_listings
from listingloom.sinks.batch_tables import KeyedTable
from listingloom.sources.capture_lines import load_lines
from listingloom.sources.export_files import read_csv_files
from listingloom.sources.raw_files import read_raw_capture_lines, read_raw_export_files
from listingloom.sources.tables import (
    CAPTURE_TABLES,
    PAGE_FIELDS,
    RECORD_FIELDS,
    SCHEMAS,
    read_table,
)
from listingloom.storage import Folder
from tests.support.plain_crawl import pick
from tests.support.tables import (
    BASE_URL,
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    make_saved_record,
    read_table_rows,
    write_tables,
)


def read_parquet_rows(spark, folder):
    return collect_rows(spark.read.parquet(str(folder)))


def test_each_line_is_loaded_once_into_typed_table_or_quarantine(
    spark, awkward_dir, tmp_path
):
    load_lines(
        read_table(spark, awkward_dir, "capture_lines").filter("line_id < 6"),
        Folder(spark, tmp_path),
    )
    outcomes = collect_rows(
        loading.ingest_capture_lines(spark, awkward_dir, str(tmp_path))
    )

    for kind, table_name in CAPTURE_TABLES.items():
        table_df = spark.read.parquet(str(tmp_path / f"{table_name}.parquet"))
        assert table_df.schema == StructType.fromDDL(SCHEMAS[table_name])
        loaded_ids = [row["capture_id"] for row in outcomes if row["kind"] == kind]
        assert sorted(row["capture_id"] for row in collect_rows(table_df)) == sorted(
            loaded_ids
        )

    reasons = {row["line_id"]: row["outcome"] for row in outcomes}
    lines = [
        {**line, "reason": reasons[line["line_id"]]}
        for line in read_table_rows(awkward_dir, "capture_lines")
    ]
    assert_same_rows(
        read_parquet_rows(spark, tmp_path / "quarantine"),
        [line for line in lines if line["reason"] != "loaded"],
    )


@pytest.mark.parametrize(
    ("job", "folder", "reasons"),
    [
        (
            loading.import_json_exports,
            "json_imports",
            {
                "empty_file": 2,
                "not_an_array": 4,
                "not_an_object": 5,
                "value_not_text": 2,
                "no_id_or_url": 1,
            },
        ),
        (
            loading.import_csv_exports,
            "csv_imports",
            {
                "empty_file": 2,
                "malformed_or_cut_off": 3,
                "unequal_records": 2,
                "repeated_name": 1,
                "no_id_or_url": 2,
            },
        ),
    ],
)
def test_file_import_is_idempotent(spark, awkward_dir, tmp_path, job, folder, reasons):
    first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, str(tmp_path))), first_run_rows
    )
    assert (
        Counter(
            row["reason"]
            for row in read_parquet_rows(spark, tmp_path / folder / "quarantine")
        )
        == reasons
    )


def test_reads_folder_with_stable_line_numbers(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    lines_by_file = {
        name: [f"{name} {line_no}" if line_no % 7 else "" for line_no in range(40)]
        for name in ("a.jsonl", "b.jsonl")
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines))
    indexed_lines = enumerate(
        (name, line) for name, lines in lines_by_file.items() for line in lines
    )
    expected = [
        {"line_id": n, "file_name": name, "line_text": line, "line_no": n % 40}
        for n, (name, line) in indexed_lines
    ]
    lines_df = read_raw_capture_lines(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "70"})
    assert_same_rows(collect_rows(lines_df), expected)


def test_reload_adds_no_duplicates_when_new_file_sorts_first(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    for name in ("b.jsonl", "a.jsonl"):
        (tmp_path / "raw" / name).write_text("not json\nnot json\n")
        load_lines(
            read_raw_capture_lines(spark, str(tmp_path / "raw")),
            Folder(spark, tmp_path),
        )
    line_keys = sorted(
        (row["file_name"], row["line_no"])
        for row in read_parquet_rows(spark, tmp_path / "quarantine")
    )
    assert line_keys == [("a.jsonl", 0), ("a.jsonl", 1), ("b.jsonl", 0), ("b.jsonl", 1)]


def test_accepts_json_with_long_keys_long_numbers_and_deep_nesting(spark, tmp_path):
    extra_fields = [
        f'"{"n" * 55_000}": 1',
        f'"x": {"9" * 1001}',
        f'"x": {"[" * 1001}{"]" * 1001}',
    ]
    line = '{"kind": "detail", "capture_id": %d, "url": "u", "fetched_at": "2024-11-05T08:30:00Z", %s}'
    # The phone number is synthetic.
    reply = {
        "fetched_at": at(),
        "status": 200,
        "body": '{"ok": 1, "tel": "0000001", %s}',
    }
    cases = list(enumerate(extra_fields))
    data_dir = write_tables(
        tmp_path,
        capture_lines=[
            {"line_id": n, "file_name": "a", "line_text": line % (n, field)}
            for n, field in cases
        ],
        phone_captures=[
            {**reply, "capture_id": n, "id": str(n), "body": reply["body"] % field}
            for n, field in cases
        ],
    )
    assert [
        row.outcome for row in loading.ingest_capture_lines(spark, data_dir).collect()
    ] == ["loaded"] * 3
    assert [row.phone for row in decode_phone_replies(spark, data_dir).collect()] == [
        "0000001"
    ] * 3


def test_csv_round_trip_preserves_values(spark, awkward_dir, tmp_path):
    def get_non_empty_fields(record):
        labels = {label["key"]: label["value"] for label in record["attrs"] or []}
        return sorted(
            pair
            for pair in [*labels.items(), *pick(record, *RECORD_FIELDS).items()]
            if pair[1]
        )

    write_csv(spark, awkward_dir, str(tmp_path))
    imported = collect_rows(read_csv_files(read_raw_export_files(spark, str(tmp_path))))
    saved = {
        row["record_id"]: row for row in read_table_rows(awkward_dir, "saved_listings")
    }.values()
    assert sorted(map(get_non_empty_fields, imported)) == sorted(
        map(get_non_empty_fields, saved)
    )


def test_compaction_preserves_latest_details(spark, awkward_dir, tmp_path):
    loading.compact_detail_captures(spark, awkward_dir, str(tmp_path))
    original_df = read_table(spark, awkward_dir, "detail_captures")
    compacted_df = spark.read.parquet(str(tmp_path / "compact_detail_captures")).select(
        original_df.columns
    )
    assert_same_rows(
        *(
            collect_rows(latest_details(df, PROPERTY_SITE, PAGE_FIELDS))
            for df in (compacted_df, original_df)
        )
    )


def test_every_record_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    validate_saved_listings(spark, awkward_dir, str(tmp_path))
    clean = read_parquet_rows(spark, tmp_path / "clean_listings")
    quarantined = read_parquet_rows(spark, tmp_path / "quarantined_listings")
    assert clean and all([row.pop("rules") for row in quarantined])
    assert_same_rows(
        clean + quarantined,
        {
            row["record_id"]: row
            for row in read_table_rows(awkward_dir, "saved_listings")
        }.values(),
    )


# The phone numbers are synthetic.
EXISTING_RECORDS = [
    make_saved_record(1, "known", phone="0000001", description="old"),
    make_saved_record(2, "untouched"),
]
RECORDS_BY_RUN = {
    2: [
        make_saved_record(0, "known", crawl_id=2, seen_at=at(days=2), phone="0000002"),
        make_saved_record(1, "new", crawl_id=2),
    ],
    3: [make_saved_record(0, "known", crawl_id=3, seen_at=at(days=3), price="90 Azn")],
}
EXPECTED_MERGED = {
    "known": (3, "90 Azn", None, "0000002"),
    "untouched": (1, "100 Azn", None, None),
    "new": (1, "100 Azn", None, None),
}


def runs(spark, *crawl_ids):
    return make_dataframe(
        spark,
        "saved_listings",
        [record for crawl_id in crawl_ids for record in RECORDS_BY_RUN[crawl_id]],
    )


def summarize_listings(table):
    return {
        row.listing_id: (row.sightings, row.price, row.description, row.phone)
        for row in table.read().collect()
    }


@pytest.fixture
def current(spark, tmp_path):
    table = CurrentListings(Folder(spark, tmp_path))
    table.create(make_dataframe(spark, "saved_listings", EXISTING_RECORDS * 2))
    return table


@pytest.mark.parametrize("batches", [[(2, 3), (3,)], [(3,), (2, 3)]])
def test_merge_is_order_independent_and_idempotent(spark, current, batches):
    for crawl_ids in batches:
        current.merge_runs(runs(spark, *crawl_ids))
    current.create(make_dataframe(spark, "saved_listings", EXISTING_RECORDS))
    assert summarize_listings(current) == EXPECTED_MERGED


def test_interrupted_merge_preserves_state_and_completes_on_restart(
    spark, current, tmp_path, monkeypatch
):
    initial_state = summarize_listings(current)
    original_write = KeyedTable.write

    def fail_after_ledger_write(table, df, batch):
        if table.folder.name == "listings":
            raise OSError("stopped")
        return original_write(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "write", fail_after_ledger_write)
        current.merge_runs(runs(spark, 2, 3))
    restarted = CurrentListings(Folder(spark, tmp_path))
    assert summarize_listings(restarted) == initial_state
    for crawl_id in RECORDS_BY_RUN:
        restarted.merge_runs(runs(spark, crawl_id))
    assert summarize_listings(restarted) == EXPECTED_MERGED


def test_keyed_table_snapshots_limit_files_scanned(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, tmp_path), "key int, value int", ["key"], batches_per_snapshot=2
    )
    assert table.read().isEmpty()
    for batch in range(5):
        table.write(
            spark.createDataFrame([(-1, batch), (batch, batch)], table.schema).coalesce(
                1
            ),
            batch,
        )
    assert dict(table.read().collect()) == {-1: 4, 0: 0, 1: 1, 2: 2, 3: 3, 4: 4}
    assert dict(table.read(before=3).collect()) == {-1: 2, 0: 0, 1: 1, 2: 2}

    def summarize_input_files(df):
        return sorted(
            re.search(r"(snapshot|batch)-0*(\d+)", file).expand(r"\1 \2")
            for file in df.inputFiles()
        )

    # Each key has its own bucket, so the second snapshot rewrote only the buckets for keys -1, 2 and 3.
    assert summarize_input_files(table.read()) == [
        "batch 4",
        *["snapshot 1"] * 2,
        *["snapshot 3"] * 3,
    ]
    single_key_df = table.read(only=spark.createDataFrame([(1,)], "key int"))
    assert summarize_input_files(single_key_df) == ["batch 4", "snapshot 1"] and dict(
        single_key_df.collect()
    ) == {1: 1}


def test_upsert_without_new_runs_skips_parsing(spark, tmp_path, written_plans):
    base_capture = {"capture_id": 1, "fetched_at": at(), "status": 200}
    data_dir = write_tables(
        tmp_path / "in",
        crawl_runs=[{"crawl_id": 1, "max_pages": 1}],
        index_captures=[
            {
                **base_capture,
                "crawl_id": 1,
                "page_start": 0,
                "body": '<div class="nobj prod"><a href="/a">',
            }
        ],
        detail_captures=[{**base_capture, "url": f"{BASE_URL}/a", "body": "<article>"}],
    )
    for expected_parses in (2, 0):
        written_plans.clear()
        listings_df = loading.upsert_current_listings(spark, data_dir, str(tmp_path))
        assert [row.sightings for row in listings_df.collect()] == [1]
        assert sum("MapInArrow" in plan for plan in written_plans) == expected_parses
