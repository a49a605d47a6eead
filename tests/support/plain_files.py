"""Brute-force reference implementations of the jobs that read raw lines, export files and other sites' pages.

Each public method returns the expected rows for the job of the same name.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterable
from datetime import datetime
from operator import itemgetter

from tests.support.plain_crawl import (
    CARD_FIELDS,
    DETAIL_FIELDS,
    group_by,
    format_labels,
    pick,
)
from tests.support.plain_pages import (
    EMPTY_NODE,
    resolve_url,
    extract_labels,
    parse_strict_json,
    text_of,
)
from tests.support.tables import read_table_rows
from tests.support.tree import parse

FIELDS = [*CARD_FIELDS, *DETAIL_FIELDS, "phone"]


def is_integer(value: object, bits: int = 64) -> bool:
    return type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)


def parse_utc_timestamp(value: object) -> datetime | None:
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", value, re.ASCII)[0]
        )
    except (TypeError, ValueError):
        return None


def find_line_error(text: str | None) -> str | None:
    if not (text or "").strip():
        return "blank"
    if not isinstance(record := parse_strict_json(text), dict):
        return "bad_json"
    has_valid_key = {
        "index": is_integer(record.get("crawl_id"))
        and is_integer(record.get("page_start")),
        "detail": isinstance(record.get("url"), str),
        "phone": isinstance(record.get("id"), str),
    }
    checks = {
        "bad_kind": record.get("kind") in list(has_valid_key),
        "bad_id": is_integer(record.get("capture_id")),
        "bad_time": parse_utc_timestamp(record.get("fetched_at")),
        "bad_key": has_valid_key.get(str(record.get("kind"))),
        "bad_field": (record.get("status") is None or is_integer(record["status"], 32))
        and all(
            isinstance(record.get(name), str | None)
            for name in ("body", "t", "h", "rf")
        ),
    }
    return next((error for error, passed in checks.items() if not passed), None)


def parse_csv_records(text: str) -> list[dict[str, str]]:
    """Parse CSV text into records, returning an empty list if any part of the file is invalid."""
    try:
        header, *records = [
            record or [""]
            for record in csv.reader(io.StringIO(text, newline=""), strict=True)
        ]
    except (csv.Error, ValueError):
        return []
    column_counts_match = all(
        len(record) == len(set(header)) for record in [header, *records]
    )
    is_valid = (
        column_counts_match
        and text.endswith("\n")
        and {"listing_id", "url"} <= set(header)
    )
    return [dict(zip(header, record)) for record in records] if is_valid else []


class ReferenceFileJobs:
    def __init__(self, data_dir: str) -> None:
        self._data_dir = data_dir

    def ingest_capture_lines(self) -> Iterable[dict]:
        loaded_keys = set()
        for row in sorted(
            read_table_rows(self._data_dir, "capture_lines"), key=itemgetter("line_id")
        ):
            record = parse_strict_json(row["line_text"])
            outcome = find_line_error(row["line_text"])
            summary = dict.fromkeys(
                ["kind", "capture_id", "fetched_at", "status", "body_chars"]
            )
            if (
                not outcome
                and (record["kind"], record["capture_id"]) not in loaded_keys
            ):
                loaded_keys.add((record["kind"], record["capture_id"]))
                outcome = "loaded"
                summary = {
                    **pick(record, "kind", "capture_id"),
                    "fetched_at": parse_utc_timestamp(record["fetched_at"]),
                    "status": record.get("status"),
                    "body_chars": (
                        None if record.get("body") is None else len(record["body"])
                    ),
                }
            yield {"line_id": row["line_id"], "outcome": outcome or "repeat", **summary}

    def import_json_exports(self) -> Iterable[dict]:
        for file_id, text in self._files(".json"):
            elements = parse_strict_json(text)
            for position, element in enumerate(
                elements if isinstance(elements, list) else []
            ):
                record = element if isinstance(element, dict) else {}
                token = record.pop("ajax_data", None)
                fields = {
                    name: value for name, value in record.items() if value is not None
                }
                if {"listing_id", "url"} <= fields.keys() and all(
                    isinstance(value, str) for value in fields.values()
                ):
                    token_id = token.get("id") if isinstance(token, dict) else None
                    yield {
                        **self._record(file_id, position, fields),
                        "token_id": token_id if isinstance(token_id, str) else None,
                    }

    def import_csv_exports(self) -> Iterable[dict]:
        for file_id, text in self._files(".csv"):
            for position, record in enumerate(parse_csv_records(text)):
                yield self._record(
                    file_id,
                    position,
                    {name: value for name, value in record.items() if value},
                )

    def union_batches(self) -> Iterable[dict]:
        for row in {
            row["record_id"]: row
            for row in read_table_rows(self._data_dir, "saved_listings")
        }.values():
            yield {
                "source": "saved",
                "source_id": row["record_id"],
                "record_pos": 0,
                "as_of": row["seen_at"],
                **pick(row, "crawl_id", *FIELDS),
                "token_id": row["ajax_data"] and row["ajax_data"]["id"],
                "attrs": format_labels(
                    {label["key"]: label["value"] for label in row["attrs"] or []}
                ),
            }
        written_at_by_file = {
            file["file_id"]: file["written_at"]
            for file in read_table_rows(self._data_dir, "export_files")
        }
        for source, rows in (
            ("json", self.import_json_exports()),
            ("csv", self.import_csv_exports()),
        ):
            for row in rows:
                file_id = row.pop("file_id")
                yield {
                    "source": source,
                    "source_id": file_id,
                    "as_of": written_at_by_file[file_id],
                    "crawl_id": None,
                    "token_id": None,
                    **row,
                }

    def reconcile_exports(self) -> Iterable[dict]:
        saved_by_listing = group_by(
            read_table_rows(self._data_dir, "saved_listings"), "listing_id"
        )
        for row in (row for row in self.union_batches() if row["source"] != "saved"):
            candidates = [
                record
                for record in saved_by_listing.get(row["listing_id"], [])
                if record["seen_at"] <= row["as_of"]
            ]
            baseline = max(
                candidates, key=itemgetter("seen_at", "record_id"), default=None
            )
            changed_fields = [
                name
                for name in FIELDS[1:]
                if baseline and row[name] and row[name] != baseline[name]
            ]
            conflicts, additions = (
                [name for name in changed_fields if bool(baseline[name]) == has_value]
                for has_value in (True, False)
            )
            conditions = {
                "unknown": row["listing_id"] not in saved_by_listing,
                "ahead": not baseline,
                "conflict": conflicts,
                "adds": additions,
            }
            yield {
                "file_id": row["source_id"],
                **pick(row, "record_pos", "listing_id"),
                "record_id": baseline and baseline["record_id"],
                "outcome": next(
                    (outcome for outcome, applies in conditions.items() if applies),
                    "agrees",
                ),
                "conflicts": baseline and ",".join(conflicts),
                "gains": baseline and ",".join(additions),
            }

    def profile_extract_pages(self) -> Iterable[dict]:
        for row in read_table_rows(self._data_dir, "pages"):
            page = parse(row["html"])
            linked_cards = [card for card in page.all("li") if card.one("a", "href")]
            yield {
                "page_id": row["page_id"],
                "header": text_of(page.one("h1")),
                "footer": text_of(page.one("footer")),
                "cards": len(page.all("li")),
                "linked_cards": len(linked_cards),
                "card_texts": "\n".join(map(text_of, linked_cards)),
                "labels": len(extract_labels(page.one("article") or EMPTY_NODE)),
            }

    def resolve_page_links(self) -> Iterable[dict]:
        for row in read_table_rows(self._data_dir, "pages"):
            match = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+", row["url"] or "")
            site_root = match and match[0]
            for pos, href in enumerate(
                link.attributes["href"] for link in parse(row["html"]).all("a", "href")
            ):
                yield {
                    "page_id": row["page_id"],
                    "pos": pos,
                    "href": href,
                    "site_root": site_root,
                    "link": resolve_url(href, site_root),
                }

    def _files(self, suffix: str) -> Iterable[tuple[int, str]]:
        for file in read_table_rows(self._data_dir, "export_files"):
            if file["file_name"].endswith(suffix):
                yield file["file_id"], (file["file_text"] or "").removeprefix(
                    "\N{BYTE ORDER MARK}"
                )

    def _record(self, file_id: int, position: int, values: dict[str, str]) -> dict:
        fields = {name: values.get(name) for name in FIELDS}
        return {
            "file_id": file_id,
            "record_pos": position,
            **fields,
            "attrs": format_labels(values, FIELDS),
        }
