"""Detect site layout drift from drops in field fill rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    transform_values,
    unix_date,
)

from listingloom.functions.text import is_filled
from listingloom.functions.times import utc_day
from listingloom.operators.cards import PREVIEW_FIELDS, PAGE_LEVEL_POS, previews
from listingloom.operators.details import extract_usable_details
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import PAGE_FIELDS

BASELINE_DAYS = 28


def extract_field_values(
    index_captures: DataFrame, detail_captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Return one row per linked card or usable detail capture, with its extracted fields in a ``values`` map."""

    def select_values(
        df: DataFrame, kind: str, card_pos: Column, fields: Sequence[str]
    ) -> DataFrame:
        values = create_map(
            *[expr for name in fields for expr in (lit(name), col(name))]
        )
        key_cols = [lit(kind).alias("kind"), "capture_id", card_pos.alias("card_pos")]
        return df.select(*key_cols, "url", "fetched_at", values.alias("values"))

    details = extract_usable_details(
        detail_captures, profile, [*PAGE_FIELDS, "ajax_data"]
    )
    pages = details.withColumn("token_id", col("ajax_data.id"))
    card_values = select_values(
        previews(index_captures, profile), "index", col("card_pos"), PREVIEW_FIELDS
    )
    return card_values.unionByName(
        select_values(pages, "detail", lit(PAGE_LEVEL_POS), [*PAGE_FIELDS, "token_id"])
    )


def compute_fill_rates(field_values: DataFrame) -> DataFrame:
    """Compute each field's fill rate per UTC day, flagging drift below half the rate of the preceding four weeks."""
    flags = transform_values("values", lambda name, value: is_filled(value))
    daily_counts = (
        field_values.select(
            "kind",
            "capture_id",
            "card_pos",
            utc_day("fetched_at").alias("day"),
            flags.alias("flags"),
        )
        .dropDuplicates(["kind", "capture_id", "card_pos"])
        .select("day", explode("flags").alias("field", "is_filled"))
        .groupBy("field", "day")
        .agg(count("*").alias("units"), count_if("is_filled").alias("filled"))
    )
    baseline_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("day"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline_total, baseline_filled = (
        F.sum(name).over(baseline_window) for name in ("units", "filled")
    )
    # Cross-multiply as decimals to avoid rounding errors, so a day at exactly half the baseline is never flagged.
    decimal_type = "decimal(18,0)"
    drifted = (
        2 * col("filled").cast(decimal_type) * baseline_total
        < col("units").cast(decimal_type) * baseline_filled
    )
    return daily_counts.withColumns(
        {
            "fill_rate": col("filled") / col("units"),
            "baseline_rate": baseline_filled / baseline_total,
            "drifted": coalesce(drifted, lit(False)),
        }
    )
