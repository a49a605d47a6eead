"""Tests that fields recovered after a layout change match the values the old layout would have produced."""

from listingloom.plans.monitoring import selector_repair
from tests.support.plain_pages import extract_cards, detail_in
from tests.support.tables import (
    BASE_URL,
    at,
    collect_rows,
    read_table_rows,
    write_tables,
)

OLD_CARD = '<a href="/flat-{n}.html"><img src="/{n}.jpg"></a><b>Flat {n}</b><span class="sprice">{price}</span>'
NEW_CARD = '<a href="/flat-{n}.html"><source src="/{n}.jpg"></a><b>Flat {n}</b><i>0 Azn</i><p><em class="a b">{price}</em></p>'
THIRD_CARD = '<a href="/flat-{n}.html"><img src="/{n}.jpg"></a><b>Flat {n}</b><u id="cost">{price}</u>'
OLD_PAGE = '<article><span class="viewsbb">day {n}</span></article><div id="telshow" data-id="{n}"></div>'
NEW_PAGE = '<article><span>no date any more</span></article><button class="call" data-id="{n}"></button>'


def test_recovers_moved_fields_but_not_removed_fields(spark, tmp_path):
    # The third layout persists beyond the lookback window of the fill-rate baseline.
    layouts_by_day = {
        1: (OLD_CARD, OLD_PAGE),
        2: (OLD_CARD, OLD_PAGE),
        3: (NEW_CARD, NEW_PAGE),
        20: (THIRD_CARD, OLD_PAGE),
        90: (THIRD_CARD, OLD_PAGE),
    }
    index_rows, detail_rows = [], []
    for day, (card, page) in layouts_by_day.items():
        # Listing 0 changes its price every day, and listing 6 is first seen under the new layout.
        prices = {n: f"{100 + n if n else day} Azn" for n in range(6 if day < 3 else 7)}
        cards = "".join(
            f'<div class="nobj prod">{card.format(n=n, price=price)}</div>'
            for n, price in prices.items()
        )
        base_capture = {"fetched_at": at(days=day), "status": 200}
        index_rows.append(
            {
                "capture_id": day,
                "crawl_id": day,
                "page_start": 0,
                "body": cards,
                **base_capture,
            }
        )
        detail_rows += [
            {
                "capture_id": 10 * day + n,
                "url": f"{BASE_URL}/flat-{n}.html",
                "body": page.format(n=n),
                **base_capture,
            }
            for n in prices
        ]

    repaired_rows = collect_rows(
        selector_repair(
            spark,
            write_tables(
                tmp_path, index_captures=index_rows * 2, detail_captures=detail_rows
            ),
        )
    )
    assert sorted(
        (row["fetched_at"], row["field"], row["selector"], row["value"])
        for row in repaired_rows
    ) == sorted(
        (at(days=day), field, selector, value)
        for n in range(7)
        for day, field, selector, value in [
            (3, "price", "em.a.b", f"{100 + n if n else 3} Azn"),
            (3, "image_url", "source", f"{BASE_URL}/{n}.jpg"),
            (3, "token_id", "button.call", str(n)),
            (20, "price", "u#cost", f"{100 + n if n else 20} Azn"),
            (90, "price", "u#cost", f"{100 + n if n else 90} Azn"),
        ]
    )


def test_repairs_renamed_css_classes_in_sample_data(spark, large_sample_dir):
    def read_with_old_class(table, new_class, old_class):
        rows = (
            row
            for row in read_table_rows(large_sample_dir, table)
            if f'"{new_class}"' in (row["body"] or "")
        )
        return [
            {**row, "body": row["body"].replace(f'"{new_class}"', f'"{old_class}"')}
            for row in rows
        ]

    cards = [
        card
        for capture in read_with_old_class("index_captures", "s-price", "sprice")
        for card in extract_cards(capture)
    ]
    pages = filter(
        None,
        map(detail_in, read_with_old_class("detail_captures", "views-bb", "viewsbb")),
    )
    expected = {
        ("price", card["capture_id"], card["card_pos"], card["price"])
        for card in cards
        if card["url"] and card["price"]
    }
    expected |= {
        ("date", page["capture_id"], -1, page["date"]) for page in pages if page["date"]
    }

    repaired_df = selector_repair(spark, large_sample_dir).select(
        "field", "capture_id", "card_pos", "value"
    )
    assert sorted(map(tuple, repaired_df.collect())) == sorted(expected)
