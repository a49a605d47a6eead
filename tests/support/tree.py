"""A minimal element tree built on the standard library's HTML parser. Shares no code with the package under test."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape
from html.parser import HTMLParser
from itertools import takewhile

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
RAW_TEXT_TAGS = {"script", "style"}


@dataclass(eq=False)
class Node:
    """An HTML element. Children are elements, text, ``None`` for comments and empty strings for unmatched end tags."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    parent: Node | None = None
    children: list[Node | str | None] = field(default_factory=list)

    def descendants(self) -> Iterator[Node]:
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def all(
        self, tag: str, attribute: str | None = None, value: str | None = None
    ) -> list[Node]:
        return [
            node
            for node in self.descendants()
            if node.tag == tag and node.has(attribute, value)
        ]

    def one(self, *selector: str) -> Node | None:
        return next(iter(self.all(*selector)), None)

    def has(self, attribute: str | None, value: str | None) -> bool:
        if value is None:
            return attribute is None or attribute in self.attributes
        if attribute == "id":
            return self.attributes.get("id") == value
        tokens = self.attributes.get(attribute, "").split()
        return tokens == value.split() if " " in value else value in tokens

    def text(self) -> str:
        if self.tag in RAW_TEXT_TAGS:
            return ""
        return "".join(
            child.text() if isinstance(child, Node) else _collapse_whitespace(child)
            for child in self.children
        )

    def text_after(self) -> str | None:
        next_siblings = self.parent.children[self.parent.children.index(self) + 1 :]
        return (
            "".join(
                map(
                    _collapse_whitespace,
                    takewhile(lambda sibling: isinstance(sibling, str), next_siblings),
                )
            )
            or None
        )

    def written_children(self) -> list[str]:
        return [
            child.markup() if isinstance(child, Node) else _collapse_whitespace(child)
            for child in self.children
        ]

    def markup(self) -> str:
        escaped_attrs = {
            name: escape(value, quote=False).replace('"', "&quot;")
            for name, value in self.attributes.items()
        }
        start_tag = " ".join(
            [
                self.tag,
                *(f'{name}="{escaped_attrs[name]}"' for name in sorted(escaped_attrs)),
            ]
        )
        if self.tag in VOID_TAGS:
            return f"<{start_tag}/>"
        if self.tag in RAW_TEXT_TAGS:
            return f"<{start_tag}>{''.join(self.children)}</{self.tag}>"
        inner_html = (
            (
                c.markup()
                if isinstance(c, Node)
                else escape(_collapse_whitespace(c), quote=False)
            )
            for c in self.children
        )
        return f"<{start_tag}>{''.join(inner_html)}</{self.tag}>"


def _collapse_whitespace(text: str | None) -> str:
    if text and all(character in " \t\n\r\f" for character in text):
        return "\n" if "\n" in text else " "
    return text or ""


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.root = self.open = Node("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open = self.open.children[-1]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.open.children.append(
            Node(tag, {name: value or "" for name, value in attrs}, self.open)
        )

    def handle_endtag(self, tag: str) -> None:
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        if node:
            self.open = node.parent
        else:
            self.open.children.append("")

    def handle_data(self, data: str) -> None:
        children = self.open.children
        children.append(
            children.pop() + data
            if children and children[-1] and isinstance(children[-1], str)
            else data
        )

    def handle_comment(self, data: str) -> None:
        self.open.children.append(None)

    handle_decl = handle_comment


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
