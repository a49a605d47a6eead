"""A repeat-price index: month effects fitted to listings seen in several months (Bailey, Muth and Nourse, 1963)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, ln

from listingloom.analytics.typed import HOME_CURRENCY, PRICE_COLUMNS, sightings
from listingloom.functions.times import utc_month
from listingloom.operators.keys import last_per_key
from listingloom.sources.tables import SIGHTING_ORDER


def aggregate_month_pairs(records: DataFrame) -> DataFrame:
    """Count listings and sum their log price changes per deal type and pair of months.

    A listing counts towards a pair if it has a price in both months and none in between. Pairs where the price
    more than doubles or falls below half are excluded as likely data entry errors.
    """
    priced = sightings(records, *PRICE_COLUMNS).where(
        (col("currency") == HOME_CURRENCY) & (col("amount") > 0)
    )
    with_month = priced.drop("currency").withColumn("month", utc_month("seen_at"))
    window = Window.partitionBy("listing_id", "deal").orderBy("month")
    pairs = last_per_key(
        with_month, ["listing_id", "deal", "month"], SIGHTING_ORDER
    ).withColumns(
        {
            "earlier_month": lag("month").over(window),
            "earlier_amount": lag("amount").over(window),
        }
    )
    amount = col("amount")
    prev_amount = col("earlier_amount")
    return (
        pairs.where((2 * amount >= prev_amount) & (amount <= 2 * prev_amount))
        .groupBy("deal", "earlier_month", "month")
        .agg(
            count("*").alias("pairs"),
            F.sum(ln(amount / prev_amount)).alias("log_change"),
        )
    )


def compute_repeat_price_index(records: DataFrame) -> DataFrame:
    """Compute a monthly index per deal type: 100 in the first month, null for months not connected to it by pairs.

    The month-pair aggregates are sufficient statistics for least squares, so each fit needs one row per month pair.
    """
    schema = "deal string, month date, pairs bigint, price_index double"
    return (
        aggregate_month_pairs(records).groupBy("deal").applyInPandas(_fit_index, schema)
    )


def _fit_index(links: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations for one deal type over the months connected to its first month."""
    months, month_indices = np.unique(
        np.concatenate([links["earlier_month"], links["month"]]), return_inverse=True
    )
    earlier_idx, later_idx = month_indices.reshape(2, -1)
    pair_counts, log_changes = np.zeros((2, len(months), len(months)))
    pair_counts[earlier_idx, later_idx] = pair_counts[later_idx, earlier_idx] = links[
        "pairs"
    ]
    log_changes[earlier_idx, later_idx] = links["log_change"]

    is_reachable = np.arange(len(months)) == 0
    for _ in months:
        is_reachable |= pair_counts[is_reachable].any(axis=0)
    free_idx = np.flatnonzero(is_reachable)[1:]

    normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
    net_change = log_changes.sum(axis=0) - log_changes.sum(axis=1)
    effects = np.where(is_reachable, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)], net_change[free_idx]
    )
    return pd.DataFrame(
        {
            "deal": links["deal"].iloc[0],
            "month": months,
            "pairs": pair_counts.sum(axis=0).astype("int64"),
            "price_index": 100 * np.exp(effects),
        }
    )
