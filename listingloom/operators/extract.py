"""Declarative extraction from an HTML column. Each page is parsed once, for only the requested values.

Python returns only raw strings. Trimming, link resolution, filters and joins stay in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from listingloom.functions.markup import PAGE, Page, Token
from listingloom.pieces import chunk_batches
from listingloom.site_profile import Selector
from listingloom.storage import repartition_if_small

_TAG_CACHE_SIZE = 1024


class Extractor(NamedTuple):
    """A function that extracts a value from a page element, paired with the value's Arrow type."""

    type: pa.DataType
    run: Callable[[Page, int], Any]


ELEMENT_INDEX = Extractor(pa.int32(), lambda page, element: element)
TAG = Extractor(pa.string(), Page.name)
TEXT = Extractor(pa.string(), Page.text)
TEXT_AFTER = Extractor(pa.string(), Page.text_after)
HAS_TEXT = Extractor(pa.bool_(), lambda page, element: bool(page.text(element).strip()))


def attribute(name: str) -> Extractor:
    return Extractor(
        pa.string(), lambda page, element: page.attributes(element).get(name)
    )


def text_equals(expected: str) -> Extractor:
    return Extractor(
        pa.bool_(), lambda page, element: page.text(element).strip() == expected
    )


def has_any(*selectors: Selector) -> Extractor:
    return Extractor(
        pa.bool_(),
        lambda page, element: any(
            page.first(selector, element) for selector in selectors
        ),
    )


def first(selector: Selector, extractor: Extractor) -> Extractor:
    """Apply ``extractor`` to the first matching descendant. The result is null if nothing matches."""

    def run(page: Page, element: int) -> Any:
        match = page.first(selector, element)
        return None if match is None else extractor.run(page, match)

    return Extractor(extractor.type, run)


def every(
    selector: Selector, extractor: Extractor, only: Extractor | None = None
) -> Extractor:
    """Apply ``extractor`` in document order to all matching descendants that pass ``only``, including nested ones."""

    def run(page: Page, element: int) -> list[Any]:
        return [
            extractor.run(page, match)
            for match in page.every(selector, element)
            if not only or only.run(page, match)
        ]

    return Extractor(pa.list_(extractor.type), run)


def record(**extractors: Extractor) -> Extractor:
    """Apply several extractors to the same element and combine their results into a struct."""
    extract_fns = [extractor.run for extractor in extractors.values()]
    fields = [(name, extractor.type) for name, extractor in extractors.items()]
    return Extractor(
        pa.struct(fields),
        lambda page, element: tuple([fn(page, element) for fn in extract_fns]),
    )


def inner_html_excluding(selector: Selector) -> Extractor:
    """Extract inner HTML, excluding children with the same markup as the first match; null if nothing matches."""

    def run(page: Page, element: int) -> str | None:
        match = page.first(selector, element)
        if match is None:
            return None
        excluded_html = page.markup(match)
        return "".join(
            [child for child in page.children(element) if child != excluded_html]
        )

    return Extractor(pa.string(), run)


def text_digest() -> Extractor:
    """Hash the trimmed text for comparison, since unclosed tags can make the text itself as long as the page."""

    def run(page: Page, element: int) -> str:
        return blake2b(page.text(element).strip().encode(), digest_size=16).hexdigest()

    return Extractor(pa.string(), run)


def text_span() -> Extractor:
    """Extract the trimmed text's offset and length in the page text, to avoid duplicating text for nested elements."""

    def run(page: Page, element: int) -> tuple[int, int]:
        text, start, end = page.text_range(element)
        while start < end and text[start].isspace():
            start += 1
        while start < end and text[end - 1].isspace():
            end -= 1
        return start, end - start

    return Extractor(pa.struct({"start": pa.int32(), "length": pa.int32()}), run)


def extract(
    pages: DataFrame, html: Column, keep: list[str], **extractors: Extractor
) -> DataFrame:
    """Return one row per page with the ``keep`` columns and one column per extractor. Null HTML is treated as empty."""
    source = repartition_if_small(
        pages.select(*keep, html.cast("binary").alias("_html"))
    )
    page_extractor = record(**extractors)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_token = lru_cache(_TAG_CACHE_SIZE)(Token)
        for batch in chunk_batches(batches, "_html"):
            texts = (
                (body or b"").decode(errors="replace")
                for body in batch.column("_html").to_pylist()
            )
            values = pa.array(
                [page_extractor.run(Page(text, parse_token), PAGE) for text in texts],
                page_extractor.type,
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *values.flatten()], [*keep, *extractors]
            )

    extracted_fields = [
        StructField(name, from_arrow_type(extractor.type))
        for name, extractor in extractors.items()
    ]
    return source.mapInArrow(
        parse_batches, StructType([*source.schema.fields[:-1], *extracted_fields])
    )
