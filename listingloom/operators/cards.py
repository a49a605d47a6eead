"""Extract cards from index pages and build previews from the cards that have a link."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, posexplode, posexplode_outer

from listingloom.functions.text import (
    empty_if_null,
    null_if_empty,
    to_single_line,
    trimmed,
)
from listingloom.functions.urls import resolve_url, listing_id
from listingloom.operators.captures import (
    is_answered,
    get_latest_captures,
    parse_bodies,
)
from listingloom.operators.extract import (
    TEXT,
    Extractor,
    attribute,
    every,
    first,
    record,
)
from listingloom.site_profile import SiteProfile
from listingloom.sources.tables import PAGE_KEY

CARD_TEXT_FIELDS = ("title", "category", "price")
PREVIEW_FIELDS = (*CARD_TEXT_FIELDS, "image_url")
# Sentinel ``card_pos`` for rows that represent a page rather than a card.
PAGE_LEVEL_POS = -1


def build_card_extractors(profile: SiteProfile) -> dict[str, Extractor]:
    """Return an extractor for each card field. Each uses the first matching element, with no fallback to later ones."""
    return {
        "href": first(profile.link, attribute("href")),
        "title": first(profile.title, TEXT),
        "category": first(profile.category, TEXT),
        "price": first(profile.price, TEXT),
        "image_url": first(profile.image, attribute("src")),
    }


def extract_raw_cards(
    captures: DataFrame,
    profile: SiteProfile,
    fields: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per card, linked or not, with its ``card_pos`` and its raw ``href`` and ``fields``.

    With ``keep_empty``, a capture without cards produces one row with a null ``card_pos``.
    """
    extractors = build_card_extractors(profile)
    card_extractor = record(**{name: extractors[name] for name in ("href", *fields)})
    pages = parse_bodies(captures, cards=every(profile.card, card_extractor))
    explode = posexplode_outer if keep_empty else posexplode
    page_columns = pages.drop("cards").columns
    cards = pages.select(*page_columns, explode("cards").alias("card_pos", "card"))
    return cards.select(*page_columns, "card_pos", "card.*")


def linked_cards(cards: DataFrame) -> DataFrame:
    """Filter to cards that have a link. An empty ``href`` counts as a link."""
    return cards.filter(col("href").isNotNull())


def normalize_cards(cards: DataFrame, profile: SiteProfile) -> DataFrame:
    """Normalize raw card fields and add ``url`` and ``listing_id``, both null for cards without a link."""
    root = lit(profile.root)
    fields = {
        name: normalize_card_field(name, col(name), profile)
        for name in PREVIEW_FIELDS
        if name in cards.columns
    }
    normalized = cards.withColumns({"url": resolve_url(col("href"), root), **fields})
    return normalized.withColumn("listing_id", listing_id("url"))


def normalize_card_field(name: str, raw: Column, profile: SiteProfile) -> Column:
    """Normalize a raw card field, replacing a missing value with an empty string."""
    if name == "image_url":
        return empty_if_null(resolve_url(null_if_empty(raw), lit(profile.root)))
    return empty_if_null(to_single_line(raw) if name == "category" else trimmed(raw))


def previews(
    captures: DataFrame, profile: SiteProfile, fields: Sequence[str] = PREVIEW_FIELDS
) -> DataFrame:
    """Extract and normalize the linked cards from all answered captures."""
    cards = extract_raw_cards(captures.filter(is_answered()), profile, fields)
    return normalize_cards(linked_cards(cards), profile).drop(
        "href", "status", "answered"
    )


def get_latest_previews(
    captures: DataFrame, profile: SiteProfile, fields: Sequence[str] = PREVIEW_FIELDS
) -> DataFrame:
    """Return the previews from the latest capture of each index page."""
    return previews(get_latest_captures(captures, PAGE_KEY), profile, fields)
