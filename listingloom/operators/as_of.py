"""As-of join: match each row to the nearest event in time with the same key, without a many-to-many join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, unix_micros

from listingloom.operators.keys import join_null_safe, join_lookup
from listingloom.operators.sliced_window import SlicedWindow, range_slices
from listingloom.storage import materialize


def join_as_of(
    df: DataFrame,
    timestamp_col: str,
    events: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[str],
    forwards: bool = False,
) -> DataFrame:
    """Add the id of the key's last event at or before ``timestamp_col``, or its first at or after it if ``forwards``.

    ``order_cols`` names the event timestamp and the integer event id, which breaks ties. Unmatched rows get a null
    id. Key comparison is null-safe. Lookup timestamps and events are unioned into one sliced timeline per key,
    with no other columns. ``df`` is read more than once, so materialize it first.
    """
    event_time_col, event_id_col = order_cols

    def apply_direction(sort_key: Column) -> Column:
        return bitwise_not(sort_key) if forwards else sort_key

    lookups = df.select(*key, col(timestamp_col).alias(event_time_col))
    candidate_events = join_null_safe(
        events.select(*key, *order_cols),
        lookups.select(*key).distinct(),
        key,
        "left_semi",
    )
    timeline = materialize(
        candidate_events.unionByName(lookups, allowMissingColumns=True).distinct()
    )

    # Sort events before lookups with the same timestamp so that the match is inclusive.
    is_lookup = col(event_id_col).isNull()
    sort_keys = [
        apply_direction(unix_micros(event_time_col)),
        is_lookup.cast("bigint"),
        apply_direction(col(event_id_col)),
    ]
    filled = SlicedWindow(
        key, sort_keys, range_slices(timeline, *sort_keys)
    ).last_known(timeline, "_match", col(event_id_col))
    matches = filled.filter(is_lookup).select(
        *key,
        col(event_time_col).alias(timestamp_col),
        col("_match").alias(event_id_col),
    )
    return join_lookup(df, matches, [*key, timestamp_col])
