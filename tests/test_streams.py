"""Tests for streaming tables with out-of-order rows, duplicates across batches and crash recovery."""

import re
from itertools import count
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from listingloom.cli import JOBS
from listingloom.plans.sql import load_duckdb_sql, list_statement_names
from listingloom.sinks.batch_tables import BatchTable
from listingloom.sources.tables import table_path
from listingloom.storage import Folder
from listingloom.streaming import index_pages
from listingloom.streaming.arrivals import read_file_stream
from listingloom.streaming.saved_records import PriceDrops
from tests.support import awkward
from tests.support.plain_crawl import ReferenceCrawlJobs
from tests.support.tables import (
    BASE_URL,
    make_arrow_table,
    assert_same_rows,
    at,
    collect_rows,
    run_sql,
    make_saved_record,
    write_tables,
)

STREAMED_TABLES = {
    "incremental_listings": ["index_captures"],
    "stream_new_listings": ["index_captures"],
    "stream_latest_details": ["detail_captures"],
    "stream_fetch_health": ["detail_captures"],
    "stream_detail_phone_join": ["detail_captures", "phone_captures"],
    "stream_price_drops": ["saved_listings"],
    "stream_listing_spells": ["saved_listings"],
}


def write_stream_file(data_dir, table, file_stem, rows):
    folder = Path(table_path(data_dir, table))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), folder / "_unfinished")
    (folder / "_unfinished").rename(folder / f"{file_stem}.parquet")


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_restart_causes_no_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    late_rows = {}
    for table, rows in awkward.generate_tables().items():
        if table in STREAMED_TABLES[job]:
            newest_first = sorted(
                rows,
                key=itemgetter(
                    "seen_at" if table == "saved_listings" else "fetched_at"
                ),
                reverse=True,
            )
            rows = newest_first[: len(rows) // 3] + newest_first[::4]
            late_rows[table] = newest_first[len(newest_first) // 3 :]
        write_stream_file(data_dir, table, "first", rows)

    original_write = BatchTable.write
    write_counter = count()

    def fail_after_first_write(table, df, batch):
        result = original_write(table, df, batch)
        if next(write_counter) == 0:
            raise OSError("lost before the checkpoint")
        return result

    monkeypatch.setattr(BatchTable, "write", fail_after_first_write)
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        JOBS[job](spark, data_dir, out_dir)

    for table, rows in late_rows.items():
        write_stream_file(data_dir, table, "late", rows)
    if job in list_statement_names():
        expected = run_sql(awkward_dir, load_duckdb_sql(job)).to_pylist()
    else:
        expected = getattr(ReferenceCrawlJobs(awkward_dir), job)()
    assert_same_rows(collect_rows(JOBS[job](spark, data_dir, out_dir)), expected)
    assert len(list(Path(out_dir).glob("*/rows/batch-*"))) == 2


def test_single_file_is_replayed_in_batches_exactly_once(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    first_run_rows = collect_rows(
        JOBS["stream_fetch_health"](spark, awkward_dir, str(tmp_path), batches=4)
    )
    assert_same_rows(
        collect_rows(
            JOBS["stream_fetch_health"](spark, awkward_dir, str(tmp_path), batches=4)
        ),
        first_run_rows,
    )
    assert len(list(tmp_path.glob("*/rows/batch-*"))) == 4
    assert len(list(tmp_path.glob("*/checkpoint/state/0/[0-9]*"))) == 3
    assert list(tmp_path.glob("*/checkpoint/state/0/0/*.changelog"))


def test_overwritten_single_file_is_reprocessed(spark, tmp_path):
    records = [
        make_saved_record(record_id, "1", seen_at=at(days=day))
        for record_id, day in enumerate([0, 20, 10])
    ]

    def compute_sightings_per_spell(rows):
        data_dir = write_tables(tmp_path / "in", saved_listings=rows)
        return [
            row.sightings
            for row in JOBS["stream_listing_spells"](
                spark, data_dir, str(tmp_path), 1
            ).collect()
        ]

    assert compute_sightings_per_spell(records[:2]) == [1, 1]
    assert compute_sightings_per_spell(records) == [3]


def test_running_query_processes_new_files(spark, tmp_path):
    write_stream_file(
        str(tmp_path),
        "saved_listings",
        "first",
        [make_saved_record(1, "1", price="100 Azn")],
    )
    price_drops = PriceDrops(Folder(spark, tmp_path / "drops"))
    stream_df = read_file_stream(
        spark,
        table_path(str(tmp_path), "saved_listings"),
        "saved_listings",
        files_per_batch=1,
    )
    query = price_drops.start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert price_drops.read().isEmpty()
        write_stream_file(
            str(tmp_path),
            "saved_listings",
            "second",
            [make_saved_record(2, "1", price="75 Azn")],
        )
        query.processAllAvailable()
        assert [row.drop_share for row in price_drops.read().collect()] == [0.25]
    finally:
        query.stop()


def answer(capture_id, body, day=0, **key_fields):
    return {
        "capture_id": capture_id,
        "fetched_at": at(days=day),
        "status": 200,
        "body": body,
        **key_fields,
    }


def test_card_batch_scans_only_matching_page_buckets(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(index_pages, "CAPTURE_BYTES_PER_BUCKET", 200)
    data_dir = write_tables(
        tmp_path / "in",
        index_captures=[
            answer(1, '<div class="nobj prod"><a href="/7">', crawl_id=1, page_start=0)
        ],
        detail_captures=[
            answer(n, f"<h1>{n}", url=f"{BASE_URL}/{n}") for n in range(50)
        ],
    )
    assert [
        row.full_title
        for row in JOBS["incremental_listings"](spark, data_dir, batches=1).collect()
    ] == ["7"]
    assert re.search(r"InMemoryFileIndex \[[^,]*/pages/bucket=\d+\]", written_plans[-1])


def test_reply_batch_scans_only_matching_day_partition(spark, tmp_path, written_plans):
    data_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    page = '<article></article><div id="telshow" data-id="1">'
    write_stream_file(
        data_dir,
        "detail_captures",
        "first",
        [answer(day, page, day + 0.5, url=BASE_URL) for day in range(3)],
    )
    write_stream_file(data_dir, "phone_captures", "first", [])
    JOBS["stream_detail_phone_join"](spark, data_dir, out_dir)

    # The phone number is synthetic.
    write_stream_file(
        data_dir,
        "phone_captures",
        "late",
        [answer(9, '{"ok":1,"tel":"0000001"}', 1.5, id="1")],
    )
    joined_df = JOBS["stream_detail_phone_join"](spark, data_dir, out_dir)
    assert {row.detail_capture_id: row.phone for row in joined_df.collect()} == {
        0: None,
        1: "0000001",
        2: None,
    }
    assert re.findall(
        r"InMemoryFileIndex \[[^,]*/events/day=([\d-]+)\]", "".join(written_plans)
    ) == ["2024-01-02"]
