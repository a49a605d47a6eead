"""Site-agnostic extraction over any table of ``(page_id, url, html)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    transform,
)

from listingloom.functions.text import trimmed
from listingloom.functions.urls import resolve_url, site_root
from listingloom.operators.extract import (
    HAS_TEXT,
    TEXT,
    attribute,
    every,
    extract,
    first,
    has_any,
    record,
    text_digest,
)
from listingloom.site_profile import SiteProfile


def summarize_pages(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """Summarize each page's header, extra text fields, cards and distinct label count using the profile's selectors."""
    text_selectors = {"header": profile.full_title, **profile.text_fields}
    label_line = record(has_text=HAS_TEXT, key=first(profile.label, text_digest()))
    parsed = extract(
        pages,
        col("html"),
        ["page_id"],
        **{name: first(selector, TEXT) for name, selector in text_selectors.items()},
        _cards=every(profile.card, record(linked=has_any(profile.link), text=TEXT)),
        _lines=first(profile.article, every(profile.label_line, label_line)),
    )
    linked_cards = F.filter("_cards", lambda card: card["linked"])
    labels = array_compact(F.filter("_lines", lambda line: line["has_text"])["key"])
    return parsed.select(
        "page_id",
        *[trimmed(name).alias(name) for name in text_selectors],
        size("_cards").alias("cards"),
        size(linked_cards).alias("linked_cards"),
        array_join(
            transform(linked_cards, lambda card: trimmed(card["text"])), "\n"
        ).alias("card_texts"),
        coalesce(array_size(array_distinct(labels)), lit(0)).alias("labels"),
    )


def extract_page_links(pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """Extract each page's links in document order and resolve them against that page's site root."""
    with_site_root = pages.withColumn("site_root", site_root("url"))
    parsed = extract(
        with_site_root,
        col("html"),
        ["page_id", "site_root"],
        hrefs=every(profile.link, attribute("href")),
    )
    links = parsed.select(
        "page_id", posexplode("hrefs").alias("pos", "href"), "site_root"
    )
    return links.withColumn("link", resolve_url(col("href"), col("site_root")))
