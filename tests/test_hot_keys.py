"""Test that skew-aware operators match reference results without shuffling a hot key into a single partition."""

import statistics
from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lag,
    last,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from listingloom.operators import captures, sieve
from listingloom.operators.as_of import join_as_of
from listingloom.operators.components import label_components
from listingloom.operators.keys import first_per_key, last_per_key, join_lookup
from listingloom.operators.listings import trace_survival
from listingloom.operators.medians import compute_exact_medians
from listingloom.operators.sliced_window import (
    SlicedWindow,
    balanced_time_slices,
    with_exclusive_prefix_sum,
)
from listingloom.site_profile import PROPERTY_SITE
from listingloom.sources.tables import Crawl
from listingloom.storage import Folder, materialize
from listingloom.streaming.phone_pairs import PhonePairs
from tests.support.plain_crawl import group_by
from tests.support.tables import (
    BASE_URL,
    START_TIME,
    assert_same_rows,
    make_dataframe,
    collect_rows,
)

ROW_COUNT = 6000
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have a null key."""
    key = when(col("id") % 2 == 1, col("id") % 101)
    return spark.range(ROW_COUNT, numPartitions=8).select(
        "id", key.alias("key"), pmod(F.hash("id"), lit(97)).alias("value")
    )


def get_max_partition_rows(df):
    return max(
        Counter(
            row["task"]
            for row in collect_rows(df.withColumn("task", spark_partition_id()))
        ).values()
    )


def test_first_and_last_row_per_key(rows):
    groups = group_by(collect_rows(rows), "key").values()
    sorted_groups = [
        sorted(group, key=lambda row: (row["value"], row["id"])) for group in groups
    ]
    assert_same_rows(
        collect_rows(first_per_key(rows, ["key"], ["value", "id"])),
        [group[0] for group in sorted_groups],
    )
    last_with_count_df = last_per_key(
        rows, ["key"], ["value", "id"], count("*").alias("rows")
    )
    assert_same_rows(
        collect_rows(last_with_count_df),
        [{**group[-1], "rows": len(group)} for group in sorted_groups],
    )


@pytest.mark.parametrize(
    "settings",
    [LOW_SKEW_THRESHOLD_CONF, {"spark.sql.adaptive.enabled": "false"}],
    ids=["adaptive", "salted"],
)
def test_lookup_join_distributes_hot_key_across_partitions(rows, configure, settings):
    configure({**NO_BROADCAST_CONF, **settings})
    joined_df = join_lookup(
        rows, rows.filter(~col("key").eqNullSafe(7)).groupBy("key").count(), ["key"]
    )
    key_counts = Counter(row["key"] for row in collect_rows(rows) if row["key"] != 7)
    assert_same_rows(
        collect_rows(joined_df),
        [{**row, "count": key_counts.get(row["key"])} for row in collect_rows(rows)],
    )
    assert get_max_partition_rows(joined_df) < ROW_COUNT / 4


def test_pinned_listing_cards_are_distributed_across_partitions(spark, configure):
    configure({**NO_BROADCAST_CONF, **LOW_SKEW_THRESHOLD_CONF})
    page_count = ROW_COUNT // 2
    card_html = '<div class="nobj prod"><a href="/{}"></a></div>'
    base_capture = {"capture_id": 0, "fetched_at": START_TIME, "status": 200}
    index_captures = [
        {
            **base_capture,
            "crawl_id": 1,
            "page_start": 4 * page,
            "body": card_html.format("pinned") + card_html.format(page),
        }
        for page in range(page_count)
    ]
    crawl = Crawl(
        make_dataframe(spark, "crawl_runs", [{"crawl_id": 1, "max_pages": page_count}]),
        make_dataframe(spark, "index_captures", index_captures).withColumn(
            "capture_id", col("page_start")
        ),
        make_dataframe(
            spark,
            "detail_captures",
            [{**base_capture, "url": f"{BASE_URL}/pinned", "body": "<article>"}],
        ),
        make_dataframe(spark, "phone_captures", []),
    )
    assert get_max_partition_rows(trace_survival(crawl, PROPERTY_SITE)) < ROW_COUNT / 4


@pytest.mark.parametrize("slice_rows", [1, 50, ROW_COUNT])
def test_sliced_windows_match_native_windows(rows, slice_rows):
    sliced_window = SlicedWindow(["key"], ["id"], floor(col("id") / slice_rows))
    window = Window.partitionBy("key").orderBy("id")
    sparse_id = when(col("value") < 2, col("id"))
    actual_df = sliced_window.lag(rows, "before", sparse_id)
    actual_df = sliced_window.running_sum(actual_df, "sum", col("value"))
    actual_df = sliced_window.last_known(actual_df, "known", sparse_id)
    expected_df = rows.withColumns(
        {
            "before": lag(sparse_id).over(window),
            "sum": F.sum("value").over(window),
            "known": last(sparse_id, True).over(window),
        }
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))

    is_low_value = col("value") < 70
    runs_df = rows.withColumn("before", lag(is_low_value).over(window))
    runs_df = runs_df.withColumn(
        "run", count_if(~is_low_value.eqNullSafe(col("before"))).over(window)
    )
    assert_same_rows(
        collect_rows(sliced_window.number_runs(rows, "run", is_low_value, "before")),
        collect_rows(runs_df),
    )

    neighbours_df = rows.withColumn(
        "near", collect_list("id").over(window.rowsBetween(-3, 3))
    )
    for row in collect_rows(
        sliced_window.around(neighbours_df, "around", col("id"), 3)
    ):
        assert set(row["near"]) <= set(row["around"])
        assert len(row["around"]) <= 13


def test_sliced_window_distributes_hot_key_across_partitions(rows, configure):
    configure(NO_BROADCAST_CONF)
    sliced_window = SlicedWindow(["key"], ["id"], floor(col("id") / 50))
    assert (
        get_max_partition_rows(sliced_window.lag(rows, "before", col("value")))
        < ROW_COUNT / 4
    )
    assert (
        get_max_partition_rows(sliced_window.running_sum(rows, "sum", col("value")))
        < ROW_COUNT / 4
    )


def test_balanced_time_slices_preserve_order_and_split_timestamp_ties(rows):
    timestamped_df = rows.withColumn(
        "moment", timestamp_seconds(coalesce("key", lit(50)))
    )
    sliced_df = timestamped_df.withColumn(
        "slice", balanced_time_slices(timestamped_df, "moment", "id")
    ).orderBy("moment", "id")
    slice_ids = [row["slice"] for row in collect_rows(sliced_df)]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < ROW_COUNT / 8


@pytest.mark.parametrize("forwards", [False, True])
def test_as_of_join_matches_linear_search(rows, forwards):
    timestamped_df = rows.select("id", "key", timestamp_seconds("value").alias("at"))
    events_df = timestamped_df.filter("id % 7 = 0")
    left_df = timestamped_df.filter("id % 11 = 0").withColumnRenamed("id", "row")
    events_by_key = group_by(collect_rows(events_df), "key")

    def find_nearest_event_id(row):
        timeline = sorted(
            ((event["at"], event["id"]) for event in events_by_key[row["key"]]),
            reverse=not forwards,
        )
        return next(
            (
                event_id
                for ts, event_id in timeline
                if (ts >= row["at"] if forwards else ts <= row["at"])
            ),
            None,
        )

    joined_df = join_as_of(
        left_df, "at", events_df.union(events_df), ["key"], ["at", "id"], forwards
    )
    assert_same_rows(
        collect_rows(joined_df),
        [{**row, "id": find_nearest_event_id(row)} for row in collect_rows(left_df)],
    )


def test_phone_pairing_distributes_same_token_and_timestamp_across_partitions(
    spark, tmp_path, configure
):
    configure(NO_BROADCAST_CONF)
    base_capture = {"fetched_at": START_TIME, "status": 200, "url": BASE_URL, "id": "1"}
    pages = [
        {
            **base_capture,
            "capture_id": n,
            "body": '<article><div id="telshow" data-id="1">',
        }
        for n in range(ROW_COUNT)
    ]
    responses = [{**base_capture, "capture_id": 7, "body": "{}"}]
    table = PhonePairs(Folder(spark, tmp_path), PROPERTY_SITE)
    events_df = table.changes(
        make_dataframe(spark, "detail_captures", pages),
        make_dataframe(spark, "phone_captures", responses),
    )
    pairs_df = table._pair(materialize(events_df))
    assert Counter(row["phone_capture_id"] for row in collect_rows(pairs_df)) == {
        7: ROW_COUNT
    }
    assert get_max_partition_rows(pairs_df) < ROW_COUNT / 3


def test_get_captures_by_id_is_exact_despite_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_BITMAPS", 2)
    ids = [-(2**63), 2**63 - 1, *range(-20, 20), *range(2**15, 2**20, 2**15)]
    captures_df = spark.createDataFrame(
        [(capture_id, str(capture_id)) for capture_id in ids * 3],
        "capture_id bigint, body string",
    )
    ids_df = spark.createDataFrame(
        [(capture_id,) for capture_id in [*ids[::3], *ids[::3], None, 77]],
        "capture_id bigint",
    )
    actual = collect_rows(captures.get_captures_by_id(captures_df, ids_df))
    assert_same_rows(
        actual,
        [
            {"capture_id": capture_id, "body": str(capture_id)}
            for capture_id in ids[::3]
        ],
    )


def test_bitmap_filter_matches_only_target_and_colliding_ids(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_BITMAPS", 2)
    target_ids = [-3, 0, 7, 2**15]
    colliding_ids = [7 + 2**16]
    other_ids = [None, -4, 1, 8, 7 + 2**15]
    pages_df = spark.createDataFrame(
        [(page,) for page in [*target_ids, *colliding_ids, *other_ids] * 2],
        "page bigint",
    )
    bitmaps = sieve.build_sieve(
        pages_df.filter(col("page").isin(target_ids)), col("page")
    )
    for keep_matches, expected in [
        (True, target_ids + colliding_ids),
        (False, other_ids),
    ]:
        actual = collect_rows(
            sieve.filter_by_bitmap(pages_df, col("page"), bitmaps, keep_matches)
        )
        assert_same_rows(actual, [{"page": page} for page in expected * 2])


def test_exclusive_prefix_sum_assigns_global_row_numbers(rows, configure):
    configure(NO_BROADCAST_CONF)
    sorted_rows = sorted(collect_rows(rows), key=lambda row: (row["value"], row["id"]))
    numbered_df = with_exclusive_prefix_sum(rows, ["value", "id"], "number", lit(1))
    assert_same_rows(
        collect_rows(numbered_df),
        [{**row, "number": number} for number, row in enumerate(sorted_rows)],
    )


def test_medians_are_exact(spark):
    rng = Random(4)
    groups = {
        size: [rng.lognormvariate(0, 5) for _ in range(size)]
        for size in (1, 2, 3, 4, 101, 1000)
    }
    groups[None] = [1 + rng.random() / 10**6 for _ in range(500)]
    groups[-1] = [2.0] * 50 + [3.0] * 50
    groups[-2] = [2.0] * 50 + [3.0] * 51
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key int, value double",
    )
    expected = [
        {
            "key": key,
            "size": len(group),
            "least": min(group),
            "median": statistics.median(group),
            "greatest": max(group),
        }
        for key, group in groups.items()
    ]
    assert_same_rows(
        collect_rows(compute_exact_medians(df, ["key"], col("value"))), expected
    )


def test_connected_components_of_long_chains_and_large_star(spark, configure):
    configure(NO_BROADCAST_CONF)
    shuffled = Random(5).sample(range(200), 200)
    ascending = list(range(200, 300))
    star = list(range(300, 900))
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(ascending, ascending[1:]),
        *((star[-1], leaf) for leaf in star),
    ]
    nodes_df = spark.range(901).withColumnRenamed("id", "node")
    labelled_df = label_components(
        nodes_df, "node", spark.createDataFrame(edges * 2, "one long, other long")
    )
    components = [
        sorted(row["node"] for row in group)
        for group in group_by(collect_rows(labelled_df), "component").values()
    ]
    assert sorted(components) == [sorted(shuffled), ascending, star, [900]]
