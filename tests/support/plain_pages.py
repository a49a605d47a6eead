"""Pure-Python reference parsers for individual pages and phone replies."""

from __future__ import annotations

import json
import re
from urllib.parse import urljoin

from tests.support.tables import BASE_URL
from tests.support.tree import Node, parse

EMPTY_NODE = Node("")
CARD_TEXT_SELECTORS = {
    "title": ["b"],
    "category": ["small", "class", "catshwopen"],
    "price": ["span", "class", "sprice"],
}


def text_of(node: Node | None) -> str | None:
    return node and node.text().strip()


def resolve_url(href: str, base_url: str | None = BASE_URL) -> str | None:
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", href):
        return href
    return base_url and urljoin(base_url, href)


def parse_strict_json(text: str | None) -> object:
    """Parse the text as a single JSON value, returning None if it is missing or invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


def answered(capture: dict) -> bool:
    return (
        capture["status"] is not None
        and capture["status"] < 400
        and capture["body"] is not None
    )


def extract_cards(capture: dict) -> list[dict]:
    """Extract all cards from an index capture. The URL is None for cards without a link."""
    cards = []
    page = parse(capture["body"] if answered(capture) else None)
    for position, card in enumerate(page.all("div", "class", "nobj prod")):
        link = card.one("a", "href")
        image_src = (card.one("img") or EMPTY_NODE).attributes.get("src")
        url = link and resolve_url(link.attributes["href"])
        field_nodes = {
            name: card.one(*selector) for name, selector in CARD_TEXT_SELECTORS.items()
        }
        cards.append(
            {
                **capture,
                "card_pos": position,
                "href": link and link.attributes["href"],
                "url": url,
                "listing_id": url and url.rpartition("-")[2].replace(".html", ""),
                "raw": {
                    name: node and node.text() for name, node in field_nodes.items()
                },
                "title": text_of(field_nodes["title"]) or "",
                "category": (text_of(field_nodes["category"]) or "").replace("\n", " "),
                "price": text_of(field_nodes["price"]) or "",
                "image_url": resolve_url(image_src) if image_src else "",
            }
        )
    return cards


def extract_labels(article: Node) -> dict[str, str]:
    labelled_paragraphs = [
        (p, p.one("b")) for p in article.all("p") if text_of(p) and p.one("b")
    ]
    return {
        text_of(label): "".join(
            child for child in paragraph.written_children() if child != label.markup()
        ).strip()
        for paragraph, label in labelled_paragraphs
    }


def detail_in(capture: dict) -> dict | None:
    """Extract all fields from a detail capture, returning None if the fetch failed or has no listing content."""
    page = parse(capture["body"] if answered(capture) else None)
    code = page.one("span", "class", "open_idshow")
    title = page.one("h1")
    article = page.one("article")
    if not (code or title or article):
        return None
    article_scope, page_scope = (article, page) if article else (EMPTY_NODE, EMPTY_NODE)
    icon = (article_scope.one("div", "class", "infocontact") or EMPTY_NODE).one(
        "span", "class", "glyphicon-user"
    )
    contact_name = icon and icon.text_after()
    token_node = page_scope.one("div", "id", "telshow")
    slides = (page_scope.one("div", "id", "picsopen") or EMPTY_NODE).all(
        "a", "rel", "slider"
    )
    return {
        **capture,
        "listing_code": text_of(code),
        "full_title": text_of(title),
        "has_article": article is not None,
        "labels": extract_labels(article_scope),
        "description": text_of(article_scope.one("p", "class", "infop100 fullteshow")),
        "contact_name": contact_name and contact_name.strip(),
        "date": text_of(article_scope.one("span", "class", "viewsbb")),
        "images": [
            resolve_url(slide.attributes["href"])
            for slide in slides
            if slide.attributes.get("href")
        ],
        "token": token_node
        and tuple(
            token_node.attributes.get(f"data-{part}") for part in ("id", "t", "h", "rf")
        ),
    }


def reply_in(capture: dict) -> dict:
    """Decode a phone capture and return it with its token, outcome and phone number."""
    body = parse_strict_json(capture["body"].strip()) if answered(capture) else None
    phone = None
    if not answered(capture):
        outcome = "unanswered"
    elif not isinstance(body, dict):
        outcome = "bad_json"
    elif body.get("ok") != 1:
        outcome = "not_ok"
    elif (tel := body.get("tel")) is None:
        outcome = "no_tel"
    else:
        outcome = "ok"
        phone = (
            tel
            if isinstance(tel, str)
            else json.dumps(tel, separators=(",", ":"), ensure_ascii=False)
        )
    return {
        **capture,
        "token": tuple(capture[part] for part in ("id", "t", "h", "rf")),
        "outcome": outcome,
        "phone": phone,
    }
