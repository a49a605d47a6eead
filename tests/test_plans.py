"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pytest

from listingloom.cli import JOBS
from listingloom.operators.listings import trace_outcomes
from listingloom.site_profile import PROPERTY_SITE
from listingloom.sources.tables import read_crawl
from tests.support.tables import get_physical_plan


@pytest.fixture
def plan_of(written_plans):
    """Return a function that concatenates the physical plans of all materialized steps and the final DataFrame."""
    return lambda df: "".join([*written_plans, get_physical_plan(df)])


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_crawl_parses_each_page_type_once(spark, sample_dir, plan_of):
    operators = extract_operators(
        plan_of(trace_outcomes(read_crawl(spark, sample_dir), PROPERTY_SITE))
    )
    assert (operators.count("Scan"), operators.count("MapInArrow")) == (4, 2)


@pytest.mark.parametrize(
    ("job", "parses"),
    [
        ("decode_phone_replies", 0),
        ("union_batches", 0),
        ("typed_listings", 0),
        ("market_rollup", 0),
        ("weekly_snapshot_diff", 0),
        ("time_on_market", 0),
        ("lookup_listings", 1),
        ("page_overlap", 1),
        ("detail_change_log", 1),
        ("cards_with_detail_as_of", 2),
        ("field_fill_drift", 2),
    ],
)
def test_python_runs_only_for_html_and_every_join_has_keys(
    spark, sample_dir, plan_of, job, parses
):
    operators = extract_operators(plan_of(JOBS[job](spark, sample_dir)))
    assert [op for op in operators if re.search("Python|Arrow|Pandas", op)] == [
        "MapInArrow"
    ] * parses
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        ("approx_hot_urls", "body"),
        ("market_rollup", "description"),
        ("contact_portfolios", "attrs"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, plan_of, job, unread):
    schemas = re.findall(r"ReadSchema: (.*)", plan_of(JOBS[job](spark, sample_dir)))
    assert schemas and not any(unread in schema for schema in schemas)


def test_failed_capture_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(status,400\)",
        plan_of(JOBS["detail_change_log"](spark, sample_dir)),
    )


def test_equal_area_listings_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 6, Partial",
        plan_of(JOBS["comparable_listings"](spark, sample_dir)),
    )


@pytest.mark.parametrize("job", ["lookup_listings", "build_listings"])
def test_pages_are_filtered_before_bodies_are_sorted_or_shuffled(
    spark, sample_dir, written_plans, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = JOBS[job](spark, sample_dir)
    (plan,) = [
        plan
        for plan in [*written_plans, get_physical_plan(result_df)]
        if "detail_captures" in plan
    ]
    ordered_patterns = [
        r"\) SortMergeJoin\nLeft keys .*url.*\n.*\nJoin type: LeftSemi",
        r"Functions \[1\]: \[partial_max_by(?!.*body)",
        r"\) BroadcastHashJoin\n.*\n.*_page.*\nJoin type: LeftSemi",
        r"\) (Sort|Exchange)\nInput .*body",
    ]
    positions = [re.search(pattern, plan).start() for pattern in ordered_patterns]
    assert positions == sorted(positions)


def test_crawl_id_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["build_listings"](spark, sample_dir, runs=[3, 5]))
    assert re.search(
        r"index_captures.parquet\]\nPushedFilters: .*In\(crawl_id, \[3,5\]\)", plan
    )


def test_dropped_image_columns_are_not_extracted(spark, sample_dir, plan_of):
    assert not re.search(
        r"(images|image_url)#", plan_of(JOBS["drop_images"](spark, sample_dir))
    )


def test_change_log_windows_exclude_text_columns(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["detail_change_log"](spark, sample_dir))
    windows = re.findall(r"^\(\d+\) Window\nInput.*", plan, re.MULTILINE)
    assert windows and not re.search(
        r"\b(content|old|new|description|attrs)#", "".join(windows)
    )


def test_selector_repair_rescans_only_days_with_drift(spark, large_sample_dir, plan_of):
    plan = plan_of(JOBS["selector_repair"](spark, large_sample_dir))
    assert (
        len(
            re.findall(
                r"_captures.parquet\]\nPushedFilters: .*GreaterThanOrEqual\(fetched_at",
                plan,
            )
        )
        == 2
    )
