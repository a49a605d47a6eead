"""The one thing that built-in expressions cannot do: follow the nesting of an untidy HTML page.

Tags nest as written. An end tag closes the nearest open element of its name and all inside it, a
stray one is ignored, and void and self-closed tags hold nothing. A page is kept as flat lists over
its tokens and an element is a range of them, so depth costs neither recursion nor repeated walks.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from html import escape, unescape
from itertools import accumulate

from listingloom.site_profile import Selector

PAGE = 0

# The HTML elements that never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MULTI_VALUED_ATTRIBUTES = ("class", "rel")
_ASCII_SPACE = " \t\n\r\f"
# The text of an element with more tokens than this is cut from the page's whole text, which is joined once.
_SMALL_TOKEN_COUNT = 16

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_TOKEN = re.compile(
    rf"""(<(?:
        (?i:script)(?=[\s/>]){_ATTRIBUTES}(?<!/)> .*? (?=</(?i:script)\s*>|\Z)   # a start tag and its code
      | (?i:style)(?=[\s/>]){_ATTRIBUTES}(?<!/)> .*? (?=</(?i:style)\s*>|\Z)
      | /?[A-Za-z]{_ATTRIBUTES}>?                                                # any other tag
      | !--.*?(?:-->|\Z)                                                         # a comment
      | [!?/][^>]*+>?                                                            # a declaration
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(
    rf"<(/?)([A-Za-z][^\s/>]*+)({_ATTRIBUTES})>(.*)", re.ASCII | re.DOTALL
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:  # a numeric entity with thousands of digits
        return text


def _text_node(source: str) -> str:
    text = _decode_entities(source) if "&" in source else source
    if text.strip(_ASCII_SPACE) or not text:
        return text
    return "\n" if "\n" in text else " "


class Token:
    """A tag that ``opens`` or ``closes`` an element. Comments, declarations and cut-off tags do neither."""

    def __init__(self, source: str) -> None:
        parts = _TAG.match(source)
        slash, name, self._rest, self._code = (
            parts.groups() if parts else ("/", "", "", "")
        )
        self.opens, self.closes = ("", name.lower()) if slash else (name.lower(), "")
        # A final slash closes the tag unless it ends an unquoted value.
        closes_itself = self._rest.endswith("/") and _ATTRIBUTE.sub(
            " ", self._rest
        ).endswith("/")
        self.holds_content = (
            bool(self.opens) and self.opens not in _VOID_TAGS and not closes_itself
        )
        self._attributes: dict[str, str] | None = None

    def attributes(self) -> dict[str, str]:
        if self._attributes is None:
            found = _ATTRIBUTE.findall(self._rest)
            self._attributes = {
                name.lower(): _decode_entities(one or two or bare)
                for name, two, one, bare in found
            }
        return self._attributes

    def has(self, attribute: str, wanted: str | None) -> bool:
        value = self.attributes().get(attribute)
        if value is None or wanted is None or value == wanted:
            return value is not None
        return attribute in _MULTI_VALUED_ATTRIBUTES and (
            wanted in value.split() or wanted.split() == value.split()
        )

    def tidy(self) -> str:
        """The start tag in lower case with sorted, quoted attributes, and complete if it holds nothing."""
        tag = self.opens
        for name, value in sorted(self.attributes().items()) if self._rest else ():
            tag += ' {}="{}"'.format(
                name, escape(value, quote=False).replace('"', "&quot;")
            )
        if self.holds_content:
            return f"<{tag}>{self._code}"
        return f"<{tag}/>" if self.opens in _VOID_TAGS else f"<{tag}></{self.opens}>"


class Page:
    """A parsed page. An element is the number of its start tag, and ``PAGE`` stands for the whole.

    Pages of one site share most of their tags, so it pays to pass a ``read_token`` that remembers them.
    """

    def __init__(self, html: str, read_token: Callable[[str], Token] = Token) -> None:
        parts = _TOKEN.split(html)
        self._tokens = tokens = [read_token(""), *map(read_token, parts[1::2])]
        self._texts = parts[0::2]
        self._ends = ends = list(range(len(tokens)))
        self._by_name = by_name = defaultdict(list)
        self._cut_short: set[int] = set()
        self._stray: set[int] = set()
        self._matches: dict[Selector, list[int]] = {}
        self._whole_text: tuple[str, list[int]] | None = None

        stack, open_by_name = [PAGE], defaultdict(list)
        for place, token in enumerate(tokens):
            if token.opens:
                by_name[token.opens].append(place)
                if token.holds_content:
                    stack.append(place)
                    open_by_name[token.opens].append(place)
            elif candidates := open_by_name[token.closes]:
                element = candidates.pop()
                ends[element] = place
                while (inner := stack.pop()) != element:
                    ends[inner] = place
                    open_by_name[tokens[inner].opens].pop()
                    self._cut_short.add(inner)
            elif token.closes:
                self._stray.add(place)
        for element in stack:
            ends[element] = len(tokens)
        self._cut_short.update(stack)

    def first(self, selector: Selector, inside: int) -> int | None:
        """The first matching element at any depth, in document order."""
        matches = self._select(selector)
        place = bisect_right(matches, inside)
        return (
            matches[place]
            if place < len(matches) and matches[place] < self._ends[inside]
            else None
        )

    def every(self, selector: Selector, inside: int) -> list[int]:
        matches = self._select(selector)
        return matches[
            bisect_right(matches, inside) : bisect_left(matches, self._ends[inside])
        ]

    def name(self, element: int) -> str:
        return self._tokens[element].opens

    def attributes(self, element: int) -> dict[str, str]:
        return self._tokens[element].attributes()

    def text(self, element: int) -> str:
        """All text inside the element, without comments, scripts and styles."""
        end = self._ends[element]
        if end - element <= _SMALL_TOKEN_COUNT:
            return "".join([_text_node(source) for source in self._texts[element:end]])
        text, start, stop = self.text_range(element)
        return text[start:stop]

    def text_range(self, element: int) -> tuple[str, int, int]:
        """The page's whole text, and where the element's part of it starts and ends."""
        if self._whole_text is None:
            nodes = [_text_node(source) for source in self._texts]
            self._whole_text = "".join(nodes), [0, *accumulate(map(len, nodes))]
        text, offsets = self._whole_text
        return text, offsets[element], offsets[self._ends[element]]

    def text_after(self, element: int) -> str | None:
        """The sibling text directly after the element, if there is any. Stray end tags do not interrupt it."""
        first = last = self._ends[element]
        while last + 1 in self._stray:
            last += 1
        return (
            None
            if element in self._cut_short
            else "".join(map(_text_node, self._texts[first : last + 1])) or None
        )

    def children(self, element: int) -> Iterator[str]:
        """The direct children written out: text as it reads, elements as markup."""
        place, end = element, self._ends[element]
        while place < end:
            yield _text_node(self._texts[place])
            place += 1
            if place < end and self._tokens[place].opens:
                yield self.markup(place)
                place = self._ends[place]

    def markup(self, element: int) -> str:
        """The element as tidy markup, with its text escaped and all end tags supplied."""
        if not self._tokens[element].holds_content:
            return self._tokens[element].tidy()
        written, stack = [], []
        for place in range(element, self._ends[element]):
            token = self._tokens[place]
            if token.opens:
                written.append(token.tidy())
            if token.holds_content:
                stack.append(place)
            written.append(escape(_text_node(self._texts[place]), quote=False))
            while stack and self._ends[stack[-1]] == place + 1:
                written.append(f"</{self._tokens[stack.pop()].opens}>")
        return "".join(written)

    def _select(self, selector: Selector) -> list[int]:
        matches = self._matches.get(selector)
        if matches is None:
            tag, attribute, value = selector
            tokens = self._tokens
            matches = (
                [place for place, token in enumerate(tokens) if token.opens]
                if tag == "*"
                else self._by_name[tag]
            )
            if attribute:
                matches = [
                    element
                    for element in matches
                    if tokens[element].has(attribute, value)
                ]
            self._matches[selector] = matches
        return matches
