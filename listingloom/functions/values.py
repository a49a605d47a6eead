"""Parse numbers, locations and phone numbers from text fields. Unparseable values become null."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    try_element_at,
    when,
)

from listingloom.functions.text import (
    WHITESPACE_CLASS,
    null_if_empty,
    plain_text,
    trimmed,
    without_whitespace,
)

# Maps the suffix after a price's currency to the deal type.
DEAL_TYPES_BY_SUFFIX = {"": "sale", "/Ay": "month", "/Gün": "day"}
# Suffixes that identify a district or a metro station in a title.
DISTRICT_SUFFIX = " r."
METRO_SUFFIX = " m."
# Azerbaijani words for "street".
STREET_WORDS = ("küç", "küçəsi")
MIN_PHONE_DIGITS = 7

_PRICE = rf"\A([0-9]{{1,12}})([A-Za-z]+)({'|'.join(DEAL_TYPES_BY_SUFFIX)})\z"


def price_amount(price: Column) -> Column:
    """Extract the amount from a price such as ``1 450 Azn/ Ay``."""
    return null_if_empty(_extract_price_part(price, 1)).cast("bigint")


def price_currency(price: Column) -> Column:
    """Extract the currency from a price and convert it to uppercase."""
    return translate(
        null_if_empty(_extract_price_part(price, 2)), ascii_lowercase, ascii_uppercase
    )


def price_deal(price: Column) -> Column:
    """Extract the deal type from a price: ``sale``, ``month`` or ``day``."""
    deal_types = map_from_arrays(
        lit(list(DEAL_TYPES_BY_SUFFIX)), lit(list(DEAL_TYPES_BY_SUFFIX.values()))
    )
    return when(
        _extract_price_part(price, 1) != "", deal_types[_extract_price_part(price, 3)]
    )


def small_number(value: Column) -> Column:
    """Parse a room or floor count from a label value consisting of one to four digits."""
    return null_if_empty(regexp_extract(plain_text(value), r"\A[0-9]{1,4}\z", 0)).cast(
        "int"
    )


def square_metres(value: Column) -> Column:
    """Parse an area from a label value such as ``48 m²`` or ``48,5 m²``."""
    area_text = regexp_extract(
        plain_text(value), r"\A([0-9]{1,7}(?:[.,][0-9]{1,2})?) m²\z", 1
    )
    return null_if_empty(replace(area_text, lit(","), lit("."))).cast("decimal(9,2)")


def district(title: Column) -> Column:
    return _extract_title_part(title, DISTRICT_SUFFIX)


def metro_station(title: Column) -> Column:
    return _extract_title_part(title, METRO_SUFFIX)


def comparable_address(value: Column) -> Column:
    """Normalize an address for matching: lowercase it, collapse separators and remove words for "street"."""
    words = regexp_extract_all(
        lower(plain_text(value)), lit(f"[^{WHITESPACE_CLASS},.]+"), 0
    )
    for street_word in STREET_WORDS:
        words = array_remove(words, street_word)
    return null_if_empty(array_join(words, " "))


def phone_numbers(phone: Column) -> Column:
    """Extract distinct comma-separated phone numbers as digit strings, preserving leading zeros."""
    digits = regexp_replace(phone, "[^0-9,]+", "")
    return array_distinct(
        regexp_extract_all(digits, lit(f"[0-9]{{{MIN_PHONE_DIGITS},}}"), 0)
    )


def code_number(listing_code: Column) -> Column:
    """Extract the last sequence of digits from a listing code."""
    return try_element_at(regexp_extract_all(listing_code, lit("[0-9]+"), 0), lit(-1))


def _extract_price_part(price: Column, group: int) -> Column:
    return regexp_extract(without_whitespace(price), _PRICE, group)


def _extract_title_part(title: Column, suffix: str) -> Column:
    """Return the first comma-separated title part that ends with ``suffix`` after trimming, minus the suffix."""
    space = f"[{WHITESPACE_CLASS}]*+"
    return trimmed(
        null_if_empty(
            regexp_extract(
                title, rf"(?:\A|,){space}([^,]+?)\Q{suffix}\E{space}(?:,|\z)", 1
            )
        )
    )
