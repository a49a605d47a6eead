"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    interval_micros = lit(to_micros(interval))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, interval_micros), interval_micros
    )


def time_bucket_start(bucket: Column, interval: timedelta) -> Column:
    return timestamp_micros(bucket * to_micros(interval))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    return trunc(utc_day(timestamp), "month")
