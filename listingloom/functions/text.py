"""Unicode-aware text cleaning functions. Spark's built-in ``trim`` only removes ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
)

# Whitespace control characters, followed by the Unicode separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    " \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# The same characters, for use inside a regex character class.
WHITESPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def to_single_line(text: Column | str) -> Column:
    """Trim the text and replace each remaining newline with a space."""
    return replace(trimmed(text), lit("\n"), lit(" "))


def without_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, f"[{WHITESPACE_CLASS}]+", "")


def plain_text(markup: Column | str) -> Column:
    """Strip HTML tags and trim the text, returning null if the result is empty."""
    # Capture and preserve an unclosed "<" and the text after it in one match to avoid repeated scans.
    return null_if_empty(trimmed(regexp_replace(markup, "<[^>]*+>|(<[^>]*+)", "$1")))


def strip_byte_order_mark(text: Column | str) -> Column:
    return regexp_replace(text, r"\A\ufeff", "")


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_filled(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty. The result is never null."""
    return empty_if_null(text) != ""


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase words (letter sequences), or an empty array for null input."""
    return array_distinct(
        regexp_extract_all(lower(empty_if_null(text)), lit(r"[\p{L}\p{M}]+"), 0)
    )
