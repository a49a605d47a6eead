"""URL resolution and listing ID extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substring,
    substring_index,
    when,
)

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.\-]*+:"
_DOT_SEGMENT = r"\A(?:[^?#]*/)?\.\.?(?:[/?#]|\z)"


def site_root(url: Column | str) -> Column:
    """Extract the URL's scheme and host without normalizing them, or return null if either is missing."""
    return regexp_substr(url, lit(_SCHEME + "//[^/?#]+"))


def resolve_url(href: Column, root: Column) -> Column:
    """Resolve a link against the site root rather than the URL of its source page.

    Absolute URLs are returned unchanged. No percent-encoding or case normalization is applied.
    """
    return (
        when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), concat(substring_index(root, "//", 1), href))
        .when(substring(href, 1, 1).isin("", "?", "#"), concat(root, href))
        .when(href.rlike(_DOT_SEGMENT), concat(root, _remove_dot_segments(href)))
        .when(href.startswith("/"), concat(root, href))
        .otherwise(concat(root, lit("/"), href))
    )


def _remove_dot_segments(href: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments and return the link with a leading slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    path = regexp_extract(href, r"\A/?([^?#]*)", 1)
    normalized_path = regexp_replace(path, r"(?<![^/])(\.\.?)\z", "$1/")
    segments = aggregate(
        split(normalized_path, "/"), array().cast("array<string>"), apply_segment
    )
    return concat(
        lit("/"), array_join(segments, "/"), regexp_extract(href, r"(?s)[?#].*", 0)
    )


def listing_id(url: Column | str) -> Column:
    """Return the text after the last hyphen (or the whole URL) with every ``.html`` removed, without validation."""
    return replace(substring_index(url, "-", -1), lit(".html"))
