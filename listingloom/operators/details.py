"""Extract fields, labels, gallery images and the phone lookup token from listing detail pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    transform,
    try_element_at,
    when,
)

from listingloom.functions.labels import STANDARD_LABELS, entry, last_value_wins
from listingloom.functions.text import trimmed
from listingloom.functions.urls import resolve_url
from listingloom.operators.captures import (
    is_answered,
    get_latest_captures,
    parse_bodies,
)
from listingloom.operators.extract import (
    HAS_TEXT,
    TEXT,
    TEXT_AFTER,
    Extractor,
    attribute,
    every,
    first,
    has_any,
    inner_html_excluding,
    record,
    text_equals,
)
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import TOKEN_PARTS


def build_detail_extractors(profile: SiteProfile) -> dict[str, Extractor]:
    """Return an extractor for each field. A page is ``usable`` if it has an article, a title or a listing code."""
    label_value = inner_html_excluding(profile.label)
    label_line = record(
        has_text=HAS_TEXT, key=first(profile.label, TEXT), value=label_value
    )
    is_price_line = first(profile.label, text_equals(STANDARD_LABELS["listed_price"]))
    token = record(**{part: attribute(f"data-{part}") for part in TOKEN_PARTS})
    return {
        "usable": has_any(profile.article, profile.full_title, profile.listing_code),
        "has_article": has_any(profile.article),
        "listing_code": first(profile.listing_code, TEXT),
        "full_title": first(profile.full_title, TEXT),
        "attrs": first(profile.article, every(profile.label_line, label_line)),
        "price": first(
            profile.article, every(profile.label_line, label_value, only=is_price_line)
        ),
        "description": first(profile.article, first(profile.description, TEXT)),
        "contact_name": first(
            profile.article,
            first(profile.contact, first(profile.contact_icon, TEXT_AFTER)),
        ),
        "date": first(profile.article, first(profile.date, TEXT)),
        "images": first(
            profile.gallery, every(profile.gallery_link, attribute("href"))
        ),
        "ajax_data": first(profile.token, token),
    }


def extract_details(
    captures: DataFrame, profile: SiteProfile, fields: Sequence[str]
) -> DataFrame:
    """Replace each capture's body with ``answered``, ``usable``, ``has_article`` and the requested ``fields``.

    Missing text is null and blank text is an empty string. Without an article there are no labels, and the gallery
    and token are null. ``price`` extracts only the price label, which is much cheaper than extracting all ``attrs``.
    """
    extractors = build_detail_extractors(profile)
    parsed = parse_bodies(
        captures,
        **{name: extractors[name] for name in ("usable", "has_article", *fields)},
    )
    return parsed.withColumns(
        {name: _normalize_field(name, profile) for name in fields}
    )


def extract_usable_details(
    captures: DataFrame, profile: SiteProfile, fields: Sequence[str]
) -> DataFrame:
    """Extract the details of all usable captures."""
    details = extract_details(captures.filter(is_answered()), profile, fields)
    return details.filter("usable").drop("status", "answered", "usable")


def latest_details(
    captures: DataFrame, profile: SiteProfile, fields: Sequence[str]
) -> DataFrame:
    """Return one row of details for each URL whose latest capture is usable."""
    return extract_usable_details(
        get_latest_captures(captures, ["url"]), profile, fields
    )


def _normalize_field(name: str, profile: SiteProfile) -> Column:
    """Normalize a raw detail field to the format used in records."""
    raw = col(name)
    if name == "attrs":
        lines = F.filter(
            coalesce(raw, array()),
            lambda line: line["has_text"] & line["key"].isNotNull(),
        )
        return last_value_wins(
            transform(
                lines, lambda line: entry(trimmed(line["key"]), trimmed(line["value"]))
            )
        )
    if name == "price":
        return trimmed(try_element_at(raw, lit(-1)))
    if name == "images":
        links = F.filter(
            when(col("has_article"), coalesce(raw, array())), lambda href: href != ""
        )
        return transform(links, lambda href: resolve_url(href, lit(profile.root)))
    if name == "ajax_data":
        return when(col("has_article"), raw)
    return trimmed(raw)
