"""Helpers for label lists: page-defined attributes stored as an ordered ``array<struct<key, value>>``."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    concat,
    element_at,
    lit,
    map_from_entries,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from listingloom.functions.binding import bind
from listingloom.functions.text import empty_if_null

# The site's standard labels, keyed by column name.
STANDARD_LABELS = {
    "property_type": "Kateqoriya",
    "city": "Şəhər",
    "rooms": "Otaq Sayı",
    "floor": "Mərtəbə",
    "floors": "Mərtəbə sayı",
    "area": "Sahə",
    "address": "Ünvan",
    "listed_price": "Qiymət",
}


def entry(key: Column, value: Column) -> Column:
    return struct(key.alias("key"), value.alias("value"))


def last_value_wins(entries: Column) -> Column:
    """Deduplicate entries by key, keeping each key's first position and last value."""

    def deduplicate(bound_entries: Column) -> Column:
        keys = array_distinct(bound_entries["key"])
        last_entries = bind(
            reverse(bound_entries["key"]),
            lambda reversed_keys: transform(
                keys,
                lambda key: element_at(
                    bound_entries, -array_position(reversed_keys, key).cast("int")
                ),
            ),
        )
        return when(size(keys) == size(bound_entries), bound_entries).otherwise(
            last_entries
        )

    return bind(entries, deduplicate)


def label_value(labels: Column, *keys: str) -> Column:
    """Return the value of the last label matching any of ``keys``, or null if there is none."""
    return try_element_at(
        F.filter(labels, lambda label: label["key"].isin(*keys)), lit(-1)
    )["value"]


def select_labels(labels: Column, keys: Collection[str]) -> Column:
    """Return a map of the labels whose key is in ``keys``."""
    return map_from_entries(F.filter(labels, lambda label: label["key"].isin(*keys)))


def exclude_labels(labels: Column, keys: Collection[str]) -> Column:
    return F.filter(labels, lambda label: ~label["key"].isin(*keys))


def format_label_lines(labels: Column | str) -> Column:
    """Format labels as ``key=value`` lines, or an empty string if there are none."""
    lines = transform(
        labels, lambda label: concat(label["key"], lit("="), label["value"])
    )
    return empty_if_null(array_join(lines, "\n"))
