"""Site profiles: declarative configuration of a site's URL, pagination and page layout."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class Selector(NamedTuple):
    """Matches elements by lower-case tag name (``*`` for any tag) and optionally by one attribute.

    Without a value, the attribute only has to be present. For ``class`` and ``rel``, a single-token value
    matches any of the attribute's tokens, while a multi-token value must match the full list in order.
    """

    tag: str
    attribute: str | None = None
    value: str | None = None


@dataclass(frozen=True)
class SiteProfile:
    """URL settings and field selectors for a site. Defaults match the property site the jobs were built for."""

    root: str = "https://listings.example"
    index_path: str = "/homelist/?start="
    stride: int = 4

    # An index page is a list of cards; the other selectors in this group are scoped to a card.
    card: Selector = Selector("div", "class", "nobj prod")
    link: Selector = Selector("a", "href")
    title: Selector = Selector("b")
    category: Selector = Selector("small", "class", "catshwopen")
    price: Selector = Selector("span", "class", "sprice")
    image: Selector = Selector("img")

    # Matched anywhere on a detail page.
    listing_code: Selector = Selector("span", "class", "open_idshow")
    full_title: Selector = Selector("h1")
    article: Selector = Selector("article")
    gallery: Selector = Selector("div", "id", "picsopen")
    gallery_link: Selector = Selector("a", "rel", "slider")
    token: Selector = Selector("div", "id", "telshow")

    # Scoped to the detail page's article element.
    label_line: Selector = Selector("p")
    label: Selector = Selector("b")
    description: Selector = Selector("p", "class", "infop100 fullteshow")
    contact: Selector = Selector("div", "class", "infocontact")
    contact_icon: Selector = Selector("span", "class", "glyphicon-user")
    date: Selector = Selector("span", "class", "viewsbb")

    # Additional page-level text fields for page summaries, keyed by column name.
    text_fields: Mapping[str, Selector] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.stride < 1:
            raise ValueError(f"The page stride must be at least 1, not {self.stride}.")
        if "://" not in self.root or self.root.endswith("/"):
            raise ValueError(
                f"The site root must look like https://host, not {self.root!r}."
            )

    @classmethod
    def from_json(cls, text: str) -> SiteProfile:
        """Build a profile from JSON overrides of the defaults; a selector is a list such as ``["p", "class", "x"]``."""
        settings = json.loads(text)
        text_fields = {
            name: Selector(*parts)
            for name, parts in settings.pop("text_fields", {}).items()
        }
        overrides = {
            name: Selector(*value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        return cls(**overrides, text_fields=text_fields)


PROPERTY_SITE = SiteProfile()
PLAIN_PAGES = SiteProfile(
    card=Selector("li"),
    full_title=Selector("h1"),
    text_fields={"footer": Selector("footer")},
)
