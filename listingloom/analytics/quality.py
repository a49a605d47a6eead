"""Data quality checks for saved records: unparseable values, unreliable ids and inconsistent label spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    ltrim,
    min_by,
    regexp_replace,
    rtrim,
    size,
    struct,
    when,
)

from listingloom.analytics.typed import source_text, typed_column
from listingloom.functions.binding import add_pushdown_barrier
from listingloom.functions.text import (
    WHITESPACE_CLASS,
    null_if_empty,
    plain_text,
    trimmed,
    without_whitespace,
)
from listingloom.functions.values import code_number
from listingloom.operators.keys import join_lookup
from listingloom.operators.records import deduplicate_records
from listingloom.storage import materialize


def check_records(records: DataFrame) -> DataFrame:
    """Deduplicate records and add a ``rules`` column listing the validation rules each one fails."""
    parsed_columns = {
        **{
            name: typed_column(name)
            for name in ("amount", "city", "area_m2", "rooms", "floor", "floors")
        },
        **{
            f"{label}_text": plain_text(source_text(label))
            for label in ("listed_price", "area", "rooms")
        },
    }

    def is_null_or_zero(name: str) -> Column:
        return coalesce(name, lit(0)) == 0

    rules = {
        "no_title": trimmed("title") == "",
        "no_price": is_null_or_zero("amount"),
        "price_conflict": without_whitespace(null_if_empty("price"))
        != without_whitespace("listed_price_text"),
        "no_city": col("city").isNull(),
        "bad_area": col("area_text").isNotNull() & is_null_or_zero("area_m2"),
        "bad_rooms": col("rooms_text").isNotNull() & is_null_or_zero("rooms"),
        "floor_above_top": col("floor") > col("floors"),
    }
    failed_rules = array_compact(
        array(*[when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    return add_pushdown_barrier(
        deduplicate_records(records).withColumns(parsed_columns)
    ).select(*records.columns, failed_rules.alias("rules"))


def split_by_validity(checked_records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split checked records into ``(valid, invalid)``, where valid records fail no rules."""
    is_valid = size("rules") == 0
    return checked_records.filter(is_valid).drop("rules"), checked_records.filter(
        ~is_valid
    )


def audit_listing_ids(records: DataFrame) -> DataFrame:
    """Return ids that are non-numeric, have multiple URLs, conflict with the page's code or repeat within a run."""
    has_code_conflict = code_number(col("listing_code")) != col("listing_id")
    deduplicated = deduplicate_records(
        records.select(
            "record_id",
            "listing_id",
            "url",
            "crawl_id",
            has_code_conflict.alias("conflict"),
        )
    )
    id_stats = deduplicated.groupBy("listing_id").agg(
        count("*").alias("records"),
        count_distinct("url").alias("urls"),
        col("listing_id").rlike(r"\A[0-9]+\z").alias("is_numeric"),
        count_if("conflict").alias("code_conflicts"),
        (count("*") - count_distinct("crawl_id")).alias("repeats_in_run"),
    )
    return id_stats.filter(
        "NOT is_numeric OR urls > 1 OR code_conflicts > 0 OR repeats_in_run > 0"
    )


def find_label_variants(records: DataFrame) -> DataFrame:
    """Map each label to the variant most listings use, ignoring case, whitespace and trailing colons."""
    normalized_label = regexp_replace(lower("label"), f"[{WHITESPACE_CLASS}]+", " ")
    labels = (
        records.select("listing_id", "seen_at", explode("attrs.key").alias("label"))
        .groupBy("label")
        .agg(
            count_distinct("listing_id").alias("listings"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
        .withColumn("folded", rtrim(ltrim(normalized_label), lit(" :")))
    )
    labels = materialize(labels)
    most_common_label = min_by("label", struct(-col("listings"), "label"))
    preferred_labels = labels.groupBy("folded").agg(
        most_common_label.alias("preferred")
    )
    return join_lookup(labels, preferred_labels, ["folded"])
