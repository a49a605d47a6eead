"""Test that approximations and model fits match exact results within their stated error bounds."""

import math
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from listingloom.analytics import matching
from listingloom.analytics.fetch_health import find_hot_urls
from listingloom.analytics.price_index import compute_repeat_price_index
from listingloom.plans import market, monitoring, records
from listingloom.plans.sql import load_duckdb_sql
from tests.support.plain_crawl import group_by
from tests.support.tables import (
    assert_same_rows,
    at,
    make_dataframe,
    collect_rows,
    run_sql,
    make_saved_record,
    read_table_rows,
)


def month_of(row):
    return row["seen_at"].date().replace(day=1)


def test_distinct_listings_by_month(spark, data_dir):
    saved = read_table_rows(data_dir, "saved_listings")
    estimates = collect_rows(records.approx_distinct_listings(spark, data_dir))
    assert {row["month"]: row["received"] for row in estimates} == Counter(
        map(month_of, saved)
    )
    for row in estimates:
        monthly_ids = {
            record["listing_id"] for record in saved if month_of(record) == row["month"]
        }
        cumulative_ids = {
            record["listing_id"] for record in saved if month_of(record) <= row["month"]
        }
        assert (row["listings"], row["listings_so_far"]) == pytest.approx(
            (len(monthly_ids), len(cumulative_ids)), rel=0.05
        )


def test_price_quantiles(spark, data_dir):
    groups = group_by(
        run_sql(data_dir, load_duckdb_sql("priced_listings")).to_pylist(),
        "city",
        "deal",
    )
    estimates = {
        (row["city"], row["deal"]): row
        for row in collect_rows(market.approx_price_quantiles(spark, data_dir))
    }
    assert estimates.keys() == groups.keys()
    for key, row in estimates.items():
        values = sorted(listing["per_m2"] for listing in groups[key])
        assert row["listings"] == len(values)
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values) + 1)
            assert (
                values[max(min_rank, 1) - 1]
                <= row[name]
                <= values[min(max_rank, len(values)) - 1]
            )


def assert_hot_urls(estimates, exact_counts):
    total = exact_counts.total()
    assert {url for url, count in exact_counts.items() if count >= 0.002 * total} <= {
        row["url"] for row in estimates
    }
    for row in estimates:
        assert row["total_rows"] == total
        assert exact_counts[row["url"]] >= 0.001 * total
        assert abs(row["fetches"] - exact_counts[row["url"]]) <= 0.001 * total


def test_hot_urls(spark, data_dir):
    exact_counts = Counter(
        row["url"] for row in read_table_rows(data_dir, "detail_captures")
    )
    assert_hot_urls(
        collect_rows(monitoring.approx_hot_urls(spark, data_dir)), exact_counts
    )


def test_hot_urls_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    url = (
        when(row_id % 3 == 0, -1)
        .when(row_id < 1500, -2)
        .when(row_id < 2240, -3)
        .otherwise(row_id)
    )
    captures_df = spark.range(500_000, numPartitions=3).select(
        url.cast("string").alias("url")
    )
    assert_hot_urls(
        collect_rows(find_hot_urls(captures_df)),
        Counter(captures_df.toArrow()["url"].to_pylist()),
    )


def test_price_index_matches_least_squares_over_all_pairs(spark, data_dir):
    typed_rows = run_sql(data_dir, load_duckdb_sql("typed_listings")).to_pylist()
    priced_rows = sorted(
        (row for row in typed_rows if row["currency"] == "AZN" and row["amount"]),
        key=itemgetter("seen_at", "record_id"),
    )
    pairs = []
    for (_, deal), rows in group_by(priced_rows, "listing_id", "deal").items():
        monthly_prices = list({month_of(row): row["amount"] for row in rows}.items())
        for (earlier, old_price), (later, new_price) in zip(
            monthly_prices, monthly_prices[1:]
        ):
            if 0.5 <= new_price / old_price <= 2:
                pairs.append(
                    {
                        "deal": deal,
                        "months": {earlier: -1, later: 1},
                        "change": math.log(new_price / old_price),
                    }
                )

    expected = []
    for deal, deal_pairs in group_by(pairs, "deal").items():
        months = sorted({month for pair in deal_pairs for month in pair["months"]})
        design = np.array(
            [[pair["months"].get(month, 0) for month in months] for pair in deal_pairs]
        )
        effects = [
            0,
            *np.linalg.lstsq(
                design[:, 1:], [pair["change"] for pair in deal_pairs], rcond=None
            )[0],
        ]
        connected_to_base = np.linalg.matrix_power(design.T @ design != 0, len(months))[
            0
        ]
        for month, column, effect, is_connected in zip(
            months, design.T, effects, connected_to_base
        ):
            index = 100 * math.exp(effect) if is_connected else None
            expected.append(
                {
                    "deal": deal,
                    "month": month,
                    "pairs": int(abs(column).sum()),
                    "price_index": index,
                }
            )
    assert_same_rows(collect_rows(market.repeat_price_index(spark, data_dir)), expected)


def test_price_index_is_null_for_months_disconnected_from_base_month(spark):
    prices = [
        ("a", 0, 100),
        ("a", 40, 110),
        ("b", 70, 100),
        ("b", 100, 50),
        ("slip", 40, 100),
        ("slip", 70, 1000),
    ]
    saved = [
        make_saved_record(n, listing_id, seen_at=at(days=day), price=f"{amount} Azn")
        for n, (listing_id, day, amount) in enumerate(prices)
    ]
    index_df = compute_repeat_price_index(
        make_dataframe(spark, "saved_listings", saved)
    ).orderBy("month")
    assert [row.price_index for row in index_df.collect()] == [
        100,
        pytest.approx(110),
        None,
        None,
    ]


def test_tiling_large_bands_preserves_repost_pairs(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(matching, "_LISTINGS_PER_TILE", 2)
    expected = run_sql(awkward_dir, load_duckdb_sql("repost_pairs")).to_pylist()
    assert_same_rows(collect_rows(market.repost_pairs(spark, awkward_dir)), expected)
