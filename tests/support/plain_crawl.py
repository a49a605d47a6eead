"""Brute-force reference implementations of the capture jobs. Each public method returns one job's expected rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import timedelta
from itertools import chain, takewhile
from operator import itemgetter

from tests.support.plain_pages import answered, extract_cards, detail_in, reply_in
from tests.support.tables import BASE_URL, read_table_rows

POSITION_FIELDS = ["crawl_id", "page_start", "card_pos"]
CARD_FIELDS = ["listing_id", "url", "title", "category", "price"]
DETAIL_FIELDS = ["listing_code", "full_title", "description", "contact_name", "date"]
TOKEN_FIELDS = ["id", "t", "h", "rf"]

capture_sort_key = itemgetter("fetched_at", "capture_id")


def pick(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def group_by(rows: Iterable[dict], *key_fields: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_fields)(row)].append(row)
    return groups


def latest(rows: Iterable[dict], *key_fields: str) -> dict[object, dict]:
    return {
        key: max(group, key=capture_sort_key)
        for key, group in group_by(rows, *key_fields).items()
    }


def format_labels(labels: dict[str, str], exclude: Iterable[str] = ()) -> str:
    return "\n".join(
        f"{label}={value}" for label, value in labels.items() if label not in exclude
    )


def has_lookup(detail: dict) -> bool:
    return bool(detail["token"] and detail["token"][0])


class ReferenceCrawlJobs:
    def __init__(self, data_dir: str) -> None:
        def read_captures(name: str) -> list[dict]:
            return sorted(
                {
                    row["capture_id"]: row for row in read_table_rows(data_dir, name)
                }.values(),
                key=capture_sort_key,
            )

        self._runs = read_table_rows(data_dir, "crawl_runs")
        self._requests = read_table_rows(data_dir, "lookup_requests")
        self._saved = {
            row["record_id"]: row for row in read_table_rows(data_dir, "saved_listings")
        }.values()

        self._index = latest(read_captures("index_captures"), "crawl_id", "page_start")
        self._cards = {
            page_key: extract_cards(capture)
            for page_key, capture in self._index.items()
        }
        self._previews = [
            card for cards in self._cards.values() for card in cards if card["url"]
        ]
        self._all_previews = [
            card
            for capture in read_captures("index_captures")
            for card in extract_cards(capture)
            if card["url"]
        ]

        self._fetches = group_by(read_captures("detail_captures"), "url")
        self._all_details = {
            row["capture_id"]: parsed
            for row in read_captures("detail_captures")
            if (parsed := detail_in(row))
        }
        latest_ids = {fetches[-1]["capture_id"] for fetches in self._fetches.values()}
        self._details = {
            detail["url"]: detail
            for capture_id, detail in self._all_details.items()
            if capture_id in latest_ids
        }

        self._replies = group_by(
            map(reply_in, read_captures("phone_captures")), "token"
        )

    def preview_fields(self) -> Iterable[dict]:
        return (
            pick(card, *POSITION_FIELDS, "fetched_at", *CARD_FIELDS, "image_url")
            for card in self._previews
        )

    def explode_cards(self) -> Iterable[dict]:
        return (
            {**pick(card, *POSITION_FIELDS, "href"), **card["raw"]}
            for cards in self._cards.values()
            for card in cards
        )

    def clean_text(self) -> Iterable[dict]:
        for card in (card for cards in self._cards.values() for card in cards):
            for field, raw in card["raw"].items():
                yield {
                    **pick(card, *POSITION_FIELDS),
                    "field": field,
                    "raw": raw,
                    "clean": card[field],
                }

    def linked_cards(self) -> Iterable[dict]:
        return (pick(card, *POSITION_FIELDS, "href") for card in self._previews)

    def resolve_urls(self) -> Iterable[dict]:
        return (pick(card, *POSITION_FIELDS, "href", "url") for card in self._previews)

    def listing_ids(self) -> Iterable[dict]:
        return (
            {**pick(cards[0], "url", "listing_id"), "cards": len(cards)}
            for cards in group_by(self._previews, "url").values()
        )

    def detail_fields(self) -> Iterable[dict]:
        for detail in self._details.values():
            token = {
                f"token_{part}": value
                for part, value in zip(TOKEN_FIELDS, detail["token"] or [None] * 4)
            }
            yield {
                **pick(detail, "url", "capture_id", "has_article", *DETAIL_FIELDS),
                "has_token": bool(detail["token"]),
                **token,
            }

    def detail_attributes(self) -> Iterable[dict]:
        for url, detail in self._details.items():
            for pos, (label, value) in enumerate(detail["labels"].items()):
                yield {"url": url, "pos": pos, "label": label, "value": value}

    def gallery_images(self) -> Iterable[dict]:
        for url, detail in self._details.items():
            yield from (
                {"url": url, "pos": pos, "image_url": image}
                for pos, image in enumerate(detail["images"])
            )

    def lookup_tokens(self) -> Iterable[dict]:
        return (
            {"url": url, **dict(zip(TOKEN_FIELDS, page["token"]))}
            for url, page in self._details.items()
            if page["token"]
        )

    def decode_phone_replies(self) -> Iterable[dict]:
        return (
            pick(replies[-1], *TOKEN_FIELDS, "capture_id", "outcome", "phone")
            for replies in self._replies.values()
        )

    def phone_lookup_keys(self) -> Iterable[dict]:
        for token, pages in group_by(
            filter(has_lookup, self._details.values()), "token"
        ).items():
            yield {
                **dict(zip(TOKEN_FIELDS, token)),
                "pages": len(pages),
                "first_url": min(page["url"] for page in pages),
                "attempts": len(self._replies.get(token, [])),
                "resolved": self._reply(token)["phone"] is not None,
            }

    def join_phones(self) -> Iterable[dict]:
        return (
            {"url": url, **self._phone(detail, has_lookup(detail))}
            for url, detail in self._details.items()
        )

    def join_details(self) -> Iterable[dict]:
        for card in self._survivors(self._previews):
            yield {
                **pick(card, *POSITION_FIELDS, *CARD_FIELDS),
                **pick(self._details[card["url"]], *DETAIL_FIELDS),
            }

    def merge_records(self) -> Iterable[dict]:
        for card in self._survivors(self._previews):
            images = "\n".join(self._details[card["url"]]["images"])
            yield {
                **self._record(card),
                "image_url": card["image_url"],
                "images": images,
            }

    def drop_images(self) -> Iterable[dict]:
        return map(self._record, self._survivors(self._previews))

    def stop_at_empty_page(self) -> Iterable[dict]:
        return (pick(card, *POSITION_FIELDS, "url") for card in self._kept())

    def crawl_order(self) -> Iterable[dict]:
        sorted_cards = sorted(
            self.stop_at_empty_page(), key=itemgetter(*POSITION_FIELDS)
        )
        return (
            {**card, "record_no": record_no}
            for record_no, card in enumerate(sorted_cards)
        )

    def build_listings(self) -> Iterable[dict]:
        return map(self._record, self._kept())

    def backfill_runs(self) -> Iterable[dict]:
        def build_point_in_time_record(card: dict) -> dict | None:
            later_fetches = (
                row
                for row in self._fetches.get(card["url"], [])
                if row["fetched_at"] >= card["fetched_at"]
            )
            match = next(filter(answered, later_fetches), None)
            if not (detail := match and self._all_details.get(match["capture_id"])):
                return None
            replies = (
                self._replies.get(detail["token"], []) if has_lookup(detail) else []
            )
            candidates = (
                r
                for r in replies
                if r["outcome"] != "unanswered"
                and r["fetched_at"] >= detail["fetched_at"]
            )
            reply = next(candidates, {"capture_id": None, "phone": None})
            lineage = {
                "detail_capture_id": detail["capture_id"],
                "phone_capture_id": reply["capture_id"],
            }
            return {**self._record(card, detail, reply), **lineage}

        for run in self._runs:
            pages = (
                list(filter(None, map(build_point_in_time_record, page["previews"])))
                for page in self._pages(run)
            )
            yield from chain.from_iterable(takewhile(bool, pages))

    def total_listings(self) -> Iterable[dict]:
        return [{"runs": len(self._runs), "listings": len(self._kept())}]

    def incremental_listings(self) -> Iterable[dict]:
        return (
            {"capture_id": card["capture_id"], **self._record(card)}
            for card in self._survivors(self._all_previews)
        )

    def export_all(self) -> Iterable[dict]:
        field_names = set()
        filled_count = 0
        has_tokens = False
        for card in self._kept():
            detail = self._details[card["url"]]
            fields = self._members(card)
            field_names |= {*fields, *(["phone"] if has_lookup(detail) else [])}
            filled_count += sum(map(bool, fields.values()))
            has_tokens |= bool(detail["token"])
        for file_format in ("json", "csv", "xlsx"):
            field_count = len(field_names) + (file_format == "json" and has_tokens)
            yield {
                "format": file_format,
                "records": len(self._kept()),
                "field_names": field_count,
                "filled_values": filled_count,
            }

    def export_stored_listings(self) -> Iterable[dict]:
        for record_no, card in enumerate(
            sorted(self._kept(), key=itemgetter(*POSITION_FIELDS))
        ):
            detail, fields = self._details[card["url"]], self._members(card)
            rows = [("csv", name, "", value) for name, value in fields.items() if value]
            if has_lookup(detail):
                fields.setdefault("phone", None)
            rows += [("json", name, "", value) for name, value in fields.items()]
            rows += [
                ("json", "ajax_data", *part)
                for part in zip(TOKEN_FIELDS, detail["token"] or [])
            ]
            if detail["has_article"]:
                images = [
                    (str(pos), image_url)
                    for pos, image_url in enumerate(detail["images"])
                ]
                rows += [("json", "images", *image) for image in images or [("", None)]]
            yield from (
                {
                    "record_no": record_no,
                    **dict(zip(("format", "field", "item", "value"), row)),
                }
                for row in rows
            )

    def lookup_listings(self) -> Iterable[dict]:
        for request in self._requests:
            result = dict.fromkeys(
                [*DETAIL_FIELDS, "attrs", "images", "phone", "phone_status"]
            )
            if detail := self._details.get(request["url"]):
                result = {
                    **self._page_fields(detail),
                    "attrs": format_labels(
                        detail["labels"], [*DETAIL_FIELDS, "images", "ajax_data"]
                    ),
                    "images": "\n".join(detail["images"]),
                    **self._phone(detail, bool(detail["token"])),
                }
            yield {
                **pick(request, "request_id", "url"),
                "found": detail is not None,
                **result,
            }

    def previews_per_page(self) -> Iterable[dict]:
        for page in (page for run in self._runs for page in self._pages(run)):
            counts = {
                name: len(page[name]) for name in ("cards", "previews", "survivors")
            }
            yield {**pick(page, "crawl_id", "page_start"), **counts}

    def run_totals(self) -> Iterable[dict]:
        for run in self._runs:
            retained_pages, dropped_pages = self._split_at_stop(run)
            reason = "page_limit"
            if dropped_pages:
                reason = dropped_pages[0]["failure"] or (
                    "no_details" if dropped_pages[0]["previews"] else "no_previews"
                )
            yield {
                "crawl_id": run["crawl_id"],
                "stop_start": dropped_pages[0]["page_start"] if dropped_pages else None,
                "stop_reason": reason,
                "pages_kept": len(retained_pages),
                "listings": sum(len(page["survivors"]) for page in retained_pages),
                "lost_listings": sum(len(page["survivors"]) for page in dropped_pages),
            }

    def rejected_rows(self) -> Iterable[dict]:
        for page in (page for run in self._runs for page in self._pages(run)):
            if not page["cards"]:
                url = f"{BASE_URL}/homelist/?start={page['page_start']}"
                reason = page["failure"] or "no_cards"
                yield {
                    **pick(page, "crawl_id", "page_start"),
                    "card_pos": -1,
                    "stage": "page",
                    "reason": reason,
                    "url": url,
                }
            for card in page["cards"]:
                if failure := self._failure(card["url"]):
                    yield {
                        **pick(card, *POSITION_FIELDS, "url"),
                        "stage": failure[0],
                        "reason": failure[1],
                    }

    def upsert_current_listings(self) -> Iterable[dict]:
        saved_records = [{**row, "built": False} for row in self._saved]
        built_records = [
            {
                **self._record(card),
                "seen_at": card["fetched_at"],
                "built": True,
                "record_id": 0,
            }
            for card in self._kept()
        ]
        sorted_records = sorted(
            saved_records + built_records,
            key=itemgetter("seen_at", *POSITION_FIELDS, "built", "record_id"),
        )
        for history in group_by(sorted_records, "listing_id").values():
            yield {
                **pick(history[-1], *CARD_FIELDS, "description"),
                "first_seen": history[0]["seen_at"],
                "last_seen": history[-1]["seen_at"],
                "sightings": len(history),
                "phone": next(
                    (
                        row["phone"]
                        for row in reversed(history)
                        if row["phone"] is not None
                    ),
                    None,
                ),
            }

    def refetch_queue(self) -> Iterable[dict]:
        for url, cards in group_by(self._previews, "url").items():
            fetches = self._fetches.get(url, [])
            last_card_at = max(card["fetched_at"] for card in cards)
            if not url.startswith(("http://", "https://")) or (
                fetches and fetches[-1]["status"] in (404, 410)
            ):
                continue
            if url not in self._details or fetches[-1]["fetched_at"] < last_card_at:
                yield {
                    "url": url,
                    "reason": (
                        "stale" if url in self._details else self._failure(url)[1]
                    ),
                    "cards": len(cards),
                    "last_card_at": last_card_at,
                    "last_fetched_at": fetches[-1]["fetched_at"] if fetches else None,
                    "failures_in_row": [*map(answered, reversed(fetches)), True].index(
                        True
                    ),
                }

    def page_overlap(self) -> Iterable[dict]:
        for crawl_id, previews in group_by(self._previews, "crawl_id").items():
            pages, seen_urls = group_by(previews, "page_start"), set()
            for start in sorted(pages):
                urls, previous_urls = (
                    {card["url"] for card in pages.get(offset, [])}
                    for offset in (start, start - 4)
                )
                yield {
                    "crawl_id": crawl_id,
                    "page_start": start,
                    "cards": len(pages[start]),
                    "urls": len(urls),
                    "new_urls": len(urls - seen_urls),
                    "on_previous_page": len(urls & previous_urls),
                    "urls_so_far": len(seen_urls | urls),
                }
                seen_urls |= urls

    def field_fill_drift(self) -> Iterable[dict]:
        pages = [
            {**page, "token_id": page["token"] and page["token"][0]}
            for page in self._all_details.values()
        ]
        total_counts, filled_counts = Counter(), Counter()
        for rows, fields in (
            (self._all_previews, [*CARD_FIELDS[2:], "image_url"]),
            (pages, [*DETAIL_FIELDS, "token_id"]),
        ):
            total_counts.update(
                (field, row["fetched_at"].date()) for row in rows for field in fields
            )
            filled_counts.update(
                (field, row["fetched_at"].date())
                for row in rows
                for field in fields
                if row[field]
            )
        for field, day in total_counts:
            baseline_keys = [
                (field, day - timedelta(days=days_back)) for days_back in range(1, 29)
            ]
            baseline_total, baseline_filled = (
                sum(counts[key] for key in baseline_keys)
                for counts in (total_counts, filled_counts)
            )
            yield {
                "field": field,
                "day": day,
                "units": total_counts[field, day],
                "filled": filled_counts[field, day],
                "fill_rate": filled_counts[field, day] / total_counts[field, day],
                "baseline_rate": (
                    baseline_filled / baseline_total if baseline_total else None
                ),
                "drifted": 2 * filled_counts[field, day] * baseline_total
                < total_counts[field, day] * baseline_filled,
            }

    def cards_with_detail_as_of(self) -> Iterable[dict]:
        for card in self._previews:
            later_fetches = (
                row
                for row in self._fetches.get(card["url"], [])
                if row["fetched_at"] >= card["fetched_at"]
            )
            match = next(filter(answered, later_fetches), None)
            detail = match and self._all_details.get(match["capture_id"])
            detail_price = detail and detail["labels"].get("Qiymət")
            prices = [detail_price, card["price"]]
            yield {
                **pick(card, *POSITION_FIELDS, "url"),
                "card_price": card["price"],
                "detail_capture_id": match and match["capture_id"],
                "lag_ms": match
                and (match["fetched_at"] - card["fetched_at"])
                // timedelta(milliseconds=1),
                "detail_price": detail_price,
                "same_price": (
                    len({"".join(text.split()) for text in prices}) == 1
                    if all(prices)
                    else None
                ),
            }

    def detail_change_log(self) -> Iterable[dict]:
        for versions in group_by(self._all_details.values(), "url").values():
            for old, new in zip(versions, versions[1:]):
                metadata = {
                    **pick(new, "capture_id", "url", "fetched_at"),
                    "previous_capture_id": old["capture_id"],
                }
                comparisons = {
                    "field": (pick(old, *DETAIL_FIELDS), pick(new, *DETAIL_FIELDS)),
                    "label": (old["labels"], new["labels"]),
                }
                for source, (before, after) in comparisons.items():
                    for name in (
                        name
                        for name in before | after
                        if before.get(name) != after.get(name)
                    ):
                        yield {
                            **metadata,
                            "source": source,
                            "name": name,
                            "old_value": before.get(name),
                            "new_value": after.get(name),
                        }

    def photo_clusters(self) -> Iterable[dict]:
        clusters = {url: {url} for url in self._details}
        for rows in group_by(self.gallery_images(), "image_url").values():
            if len(urls := {row["url"] for row in rows}) <= 20:
                merged_cluster = set().union(*(clusters[url] for url in urls))
                clusters.update(dict.fromkeys(merged_cluster, merged_cluster))
        return (
            {"url": url, "cluster_url": min(members), "cluster_size": len(members)}
            for url, members in clusters.items()
        )

    def stream_new_listings(self) -> Iterable[dict]:
        for first_card, *_ in group_by(self._all_previews, "listing_id").values():
            yield {
                **pick(
                    first_card,
                    "listing_id",
                    "crawl_id",
                    "page_start",
                    "url",
                    "title",
                    "price",
                ),
                "first_seen": first_card["fetched_at"],
            }

    def stream_latest_details(self) -> Iterable[dict]:
        for fetches in self._fetches.values():
            change_events = [
                row
                for row in fetches
                if row["capture_id"] in self._all_details or row["status"] in (404, 410)
            ]
            if change_events and (
                detail := self._all_details.get(change_events[-1]["capture_id"])
            ):
                yield {
                    **pick(detail, "url", "capture_id", "fetched_at", *DETAIL_FIELDS),
                    "price": detail["labels"].get("Qiymət"),
                }

    def stream_detail_phone_join(self) -> Iterable[dict]:
        for page in filter(has_lookup, self._all_details.values()):
            replies = self._replies.get(page["token"], [])
            replies_in_window = [
                reply
                for reply in replies
                if 0 <= (reply["fetched_at"] - page["fetched_at"]).total_seconds() <= 30
            ]
            reply = min(
                replies_in_window,
                key=lambda row: (row["fetched_at"], -row["capture_id"]),
                default=None,
            )
            yield {
                "detail_capture_id": page["capture_id"],
                **pick(page, "url", "fetched_at"),
                "phone_capture_id": reply and reply["capture_id"],
                "phone": reply and reply["phone"],
                "phone_status": (
                    "no_reply"
                    if not reply
                    else "failed" if reply["phone"] is None else "ok"
                ),
            }

    def _survivors(self, cards: Iterable[dict]) -> list[dict]:
        return [card for card in cards if card["url"] in self._details]

    def _pages(self, run: dict) -> Iterable[dict]:
        for start in range(0, 4 * run["max_pages"], 4):
            capture, cards = self._index.get((run["crawl_id"], start)), self._cards.get(
                (run["crawl_id"], start), []
            )
            yield {
                "crawl_id": run["crawl_id"],
                "page_start": start,
                "failure": (
                    "missing"
                    if not capture
                    else None if answered(capture) else "failed"
                ),
                "cards": cards,
                "previews": [card for card in cards if card["url"]],
                "survivors": self._survivors(cards),
            }

    def _split_at_stop(self, run: dict) -> tuple[list[dict], list[dict]]:
        pages = list(self._pages(run))
        stop_index = [*(page["survivors"] for page in pages), []].index([])
        return pages[:stop_index], pages[stop_index:]

    def _kept(self) -> list[dict]:
        return [
            card
            for run in self._runs
            for page in self._split_at_stop(run)[0]
            for card in page["survivors"]
        ]

    def _reply(self, token: tuple) -> dict:
        return self._replies.get(token, [{"outcome": "missing", "phone": None}])[-1]

    def _phone(self, detail: dict, attempted: bool, reply: dict | None = None) -> dict:
        phone = (reply or self._reply(detail["token"]))["phone"] if attempted else None
        return {
            "phone": phone,
            "phone_status": (
                "not_attempted"
                if not attempted
                else "failed" if phone is None else "ok"
            ),
        }

    def _page_fields(self, detail: dict) -> dict:
        with_label_overrides = {
            name: detail["labels"].get(name, detail[name]) for name in DETAIL_FIELDS
        }
        return with_label_overrides | {
            name: detail[name] for name in DETAIL_FIELDS[2:] if detail[name] is not None
        }

    def _record(
        self, card: dict, detail: dict | None = None, reply: dict | None = None
    ) -> dict:
        detail = detail or self._details[card["url"]]
        labels = detail["labels"]
        phone = self._phone(detail, has_lookup(detail), reply)
        return {
            **pick(card, *POSITION_FIELDS),
            **{name: labels.get(name, card[name]) for name in CARD_FIELDS},
            **self._page_fields(detail),
            "phone": phone["phone"] if has_lookup(detail) else labels.get("phone"),
            "phone_status": phone["phone_status"],
            "attrs": format_labels(
                labels,
                [
                    *CARD_FIELDS,
                    *DETAIL_FIELDS,
                    "phone",
                    "images",
                    "image_url",
                    "ajax_data",
                ],
            ),
        }

    def _members(self, card: dict) -> dict[str, str]:
        values = self._details[card["url"]]["labels"] | pick(
            self._record(card), *CARD_FIELDS, *DETAIL_FIELDS, "phone"
        )
        excluded_fields = ("images", "image_url", "ajax_data")
        return {
            name: value
            for name, value in values.items()
            if value is not None and name not in excluded_fields
        }

    def _failure(self, url: str | None) -> tuple[str, str] | None:
        if url is None:
            return "card", "no_link"
        if url not in self._fetches:
            return "detail", "missing"
        if url not in self._details:
            return "detail", "empty" if answered(self._fetches[url][-1]) else "failed"
        outcome = self._reply(self._details[url]["token"])["outcome"]
        return (
            ("phone", outcome)
            if has_lookup(self._details[url]) and outcome != "ok"
            else None
        )
