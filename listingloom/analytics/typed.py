"""Parse listing records into typed columns and select each listing's current record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from listingloom.functions import values
from listingloom.functions.binding import add_pushdown_barrier
from listingloom.functions.labels import STANDARD_LABELS, label_value
from listingloom.functions.text import plain_text
from listingloom.operators.keys import last_per_key
from listingloom.operators.records import deduplicate_records
from listingloom.sources.tables import SIGHTING_ORDER

HOME_CURRENCY = "AZN"
PRICE_COLUMNS = ("amount", "currency", "deal")
TYPED_COLUMNS = (
    *PRICE_COLUMNS,
    "property_type",
    "city",
    "rooms",
    "floor",
    "floors",
    "area_m2",
)

# Maps each typed column to its source (a field or standard label) and its parser.
_COLUMN_PARSERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "amount": ("price", values.price_amount),
    "currency": ("price", values.price_currency),
    "deal": ("price", values.price_deal),
    "district": ("title", values.district),
    "metro": ("title", values.metro_station),
    "property_type": ("property_type", plain_text),
    "city": ("city", plain_text),
    "rooms": ("rooms", values.small_number),
    "floor": ("floor", values.small_number),
    "floors": ("floors", values.small_number),
    "area_m2": ("area", values.square_metres),
    "address": ("address", values.comparable_address),
}
_SIGHTING_KEY = ("listing_id", *SIGHTING_ORDER)


def source_text(source: str) -> Column:
    """Return a record field, or the value of a standard label with or without a trailing colon."""
    if label := STANDARD_LABELS.get(source):
        return label_value(col("attrs"), label, f"{label}:")
    return col(source)


def typed_column(name: str) -> Column:
    """Parse the named typed column directly from a record's raw columns."""
    source, parse = _COLUMN_PARSERS[name]
    return parse(source_text(source))


def sightings(records: DataFrame, *columns: str) -> DataFrame:
    """Select each row's listing id, timestamp, record id and the given typed columns or fields. Keeps duplicates."""
    return _read(_select_source_columns(records, columns), columns)


def current_listings(
    records: DataFrame, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return :func:`sightings` for each listing's latest record, with optional ``aggregates`` over all its rows.

    Only the required source columns are shuffled, and only the latest record's values are parsed.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return _read(
        last_per_key(
            _select_source_columns(records, columns),
            ["listing_id"],
            SIGHTING_ORDER,
            *agg_exprs,
        ),
        [*columns, *aggregates],
    )


def build_typed_records(records: DataFrame) -> DataFrame:
    """Return one row per record with its typed columns, flagging each listing's latest as ``is_current``."""
    current_ids = current_listings(records).select(
        "record_id", lit(True).alias("is_current")
    )
    flagged_records = deduplicate_records(
        _select_source_columns(records, TYPED_COLUMNS)
    ).join(current_ids, "record_id", "left")
    typed_records = _read(
        flagged_records.fillna({"is_current": False}), ["is_current", *TYPED_COLUMNS]
    )
    return typed_records.select(
        "record_id", "listing_id", "seen_at", "is_current", *TYPED_COLUMNS
    )


def filter_comparable_prices(typed_records: DataFrame) -> DataFrame:
    """Keep rows with a positive price in the home currency and a positive area, and add the price ``per_m2``."""
    is_comparable = (
        (col("currency") == HOME_CURRENCY) & (col("amount") > 0) & (col("area_m2") > 0)
    )
    per_m2 = try_divide(col("amount").cast("double"), col("area_m2").cast("double"))
    return (
        typed_records.filter(is_comparable)
        .withColumn("per_m2", per_m2)
        .drop("currency")
    )


def priced_listings(records: DataFrame, *columns: str) -> DataFrame:
    """Return listings whose current record has a comparable price, with deal, amount, area and the given columns."""
    return filter_comparable_prices(
        current_listings(records, *PRICE_COLUMNS, "area_m2", *columns)
    )


def _select_source_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    sources = dict.fromkeys(
        _COLUMN_PARSERS[name][0] if name in _COLUMN_PARSERS else name
        for name in columns
    )
    return records.select(
        *_SIGHTING_KEY, *[source_text(source).alias(source) for source in sources]
    )


def _read(source_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    parsed_columns = {
        name: parse(col(source))
        for name, (source, parse) in _COLUMN_PARSERS.items()
        if name in columns
    }
    return add_pushdown_barrier(
        source_df.withColumns(parsed_columns).select(*_SIGHTING_KEY, *columns)
    )
