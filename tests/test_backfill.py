"""Tests for backfilling selected crawl runs from point-in-time captures."""

from listingloom.plans.crawl import backfill_runs, build_listings
from listingloom.plans.extraction import detail_fields
from listingloom.plans.steps import detail_contact
from tests.support.tables import BASE_URL, at, write_tables

CARD_HTML = '<div class="nobj prod"><a href="/flat-1.html">'
CONTACT_HTML = '<article><div class="infocontact"><span class="glyphicon-user"></span></i> Ali</div>'


def write_crawl_runs(data_dir, pages_by_day):
    """Write one crawl run per day in ``pages_by_day``, each with a single card followed by that day's detail page."""

    def make_captures(bodies_by_day, hour, **key_fields):
        return [
            {
                "capture_id": day,
                "crawl_id": day,
                "fetched_at": at(days=day, hours=hour),
                "status": 200,
                "body": body,
            }
            | key_fields
            for day, body in bodies_by_day.items()
        ]

    return write_tables(
        data_dir,
        crawl_runs=[
            {"crawl_id": day, "started_at": at(days=day), "max_pages": 1}
            for day in pages_by_day
        ],
        index_captures=make_captures(
            dict.fromkeys(pages_by_day, CARD_HTML), 1, page_start=0
        ),
        detail_captures=make_captures(pages_by_day, 2, url=f"{BASE_URL}/flat-1.html"),
    )


def test_backfill_overwrites_only_selected_runs_even_with_empty_results(
    spark, tmp_path
):
    def backfill_and_get_titles(pages_by_day, **run_filters):
        df = backfill_runs(
            spark,
            write_crawl_runs(tmp_path / "in", pages_by_day),
            str(tmp_path / "out"),
            **run_filters,
        )
        return sorted((row.crawl_id, row.full_title) for row in df.collect())

    assert backfill_and_get_titles({1: "<h1>one", 2: "<h1>two", 3: "<h1>three"}) == [
        (1, "one"),
        (2, "two"),
        (3, "three"),
    ]
    corrected_pages = {1: "", 2: "<h1>TWO", 3: "<h1>THREE"}
    assert backfill_and_get_titles(corrected_pages, runs=[1]) == [
        (2, "two"),
        (3, "three"),
    ]
    assert backfill_and_get_titles(
        corrected_pages, since=at(days=2), until=at(days=3)
    ) == [(2, "TWO"), (3, "three")]


def test_extracts_contact_name_after_unmatched_end_tag(spark, tmp_path):
    data_dir = write_crawl_runs(tmp_path, {1: CONTACT_HTML})
    for job in (detail_contact, detail_fields, build_listings):
        assert [row.contact_name for row in job(spark, data_dir).collect()] == ["Ali"]
