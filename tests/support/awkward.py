"""Edge-case data for a small site: nulls, duplicates, ties, skew towards one listing and malformed markup.

All names, places, phone numbers and corrupted texts are synthetic test data.
"""

from __future__ import annotations

import json
from random import Random

from listingloom.sources.tables import RECORD_FIELDS
from tests.support.tables import BASE_URL, at, make_saved_record

NBSP = "\N{NO-BREAK SPACE}"
BOM = "\N{BYTE ORDER MARK}"
LISTING_COUNT = 45

EDGE_CASE_TEXTS = [
    "",
    " ",
    ' padded, "quoted" ',
    "line\nbreak\r\nand\rreturn",
    "back\\slash\\",
    '\\"',
    "=1+1",
    "#note",
    "007",
    'nul\x00, "bell"\x07',
    "\x01\x02",
    "<b>&amp;</b> ]]>",
    "_x0041_x0042_",
    "Срочно 🏠\N{LINE SEPARATOR}İ",
]
PRICES = [
    "500 Azn/ Ay",
    f"5{NBSP}00 AZN/Ay",
    "450 Azn/ Ay",
    "60 Azn/ Gün",
    "90 000 Azn",
    "85 000 azn",
    "700 USD",
    "0 Azn",
]
INVALID_PRICES = ["", " ", "ask", "1234567890123 Azn", "500 Azn/ ay", "٥٠٠ Azn"]
# Some of these areas differ by exactly 5%, and some by slightly more.
AREAS = ["95", "100", "100", "94,99", "105.26", "999.5", "1000", "47,5"]
EXTRA_LABELS = [
    "Qiymət",
    "Qiymət:",
    "Sahə:",
    "Price",
    "a.b `c`",
    "record_id",
    *EDGE_CASE_TEXTS,
]
LABEL_LINES = [
    "<p><b>Şəhər</b>&nbsp;<i>Port &amp; Bay</i>\n</p>",
    "<p><b>K:</b> <A TITLE='a\"b' href=/x>v</A><br></p>",
    "<p><b>K</b>x<b>K</b><b>J</b></p>",
    "<p><span><b>K</b></span> v</p>",
    "<p><b></b> no label</p><p><b> </b></p><p> </p>",
    "<p><b>unclosed <p><b>inner</b> one</p>",
    "<p><b>open</b> outer",
    "<p><b>&nbsp;Qiymət </b> revised</p><p><b>Qiymət:</b> another label</p>",
    "<p><b>stray</b> a</i>b<!-- <b>not</b> --><u/></p>",
    "<p><b>Price</b> capital</p><p><b>a.b `c`</b> dotted</p><p><b>blank</b></p>",
    *[
        f"<p><b>{name}</b> labelled {name}</p>"
        for name in (*RECORD_FIELDS, "images", "image_url", "ajax_data")
    ],
]
PHONE_RESPONSES = [
    '{"ok":1,"tel":"0000001"}',
    '{"ok":1,"tel":"(000) 00-02, 0000003"}',
    '\n{"ok":1.0,"tel":"\\u0259\\"\\\\"} ',
    '{"tel": "", "ok": true}',
    '{"ok":1e0,"tel":12}',
    '{"ok":1,"tel":{"z": [1, 2.5, null], "a": "ə"}}',
    '{"ok":1,"tel":false}',
    '{"ok":0,"ok":1,"tel":"first","tel":"last"}',
    '{"ok":1,"tel":"x","ok":"1"}',
    '{"ok":"true","tel":"x"}',
    '{"OK":1,"tel":"x"}',
    '{"ok":[1],"tel":"x"}',
    '{"ok":1,"tel":null}',
    '{"ok":1,"tel":"x"} trailing',
    '{"ok":1,"tel":"x"},{}',
    '{"ok":1,"tel":"x"}]',
    "{'ok':1,'tel':'x'}",
    '{"ok":1,"tel":NaN}',
    '[{"ok":1,"tel":"x"}]',
    '{"ok":1,"tel":"cut',
    "{}",
    "null",
    "",
]
JSON_FILES = [
    BOM
    + '[\r\n {"listing_id": "1", "url": "u", "Price": "9", "": "e", "phone": null, "ajax_data": {"id": "7"}}\r\n]',
    '[{"listing_id": "1", "A": "1", "url": "", "B": null, "A": "3", "C": "", "ajax_data": {"id": 7}}, 5, null, "x", [],'
    ' {"listing_id": 1, "url": "u"}, {"listing_id": "2"}, {"listing_id": "3", "url": "u", "images": []},'
    ' "{\\"listing_id\\": \\"4\\", \\"url\\": \\"u\\"}", {"listing_id": "5", "url": "u", "N": 1, "N": "text"},'
    ' {"listing_id": "6", "url": "u", "ajax_data": "{\\"id\\": \\"7\\"}"}]',
    json.dumps(
        [
            {"listing_id": "7", "url": "u", "description": text, text: text}
            for text in EDGE_CASE_TEXTS
        ],
        indent=2,
    ),
    '[{"listing_id": "1", "url": "u"}] []',
    '[{"listing_id": "1", "url": "u"},]',
    '[{"listing_id": "1", "url": "u"}',
    '{"listing_id": "1", "url": "u"}',
    "[]",
    "",
    None,
]
CSV_FILES = [
    BOM
    + 'url,,listing_id,Price,price\r\nu,e,1,"a,""b""\r\nc", 5 \r\n,,,,\r\nu,a"b,2,\\,""\r\n',
    "listing_id,url\n1,u\n1,u\n",
    'listing_id,url,description\n1,u,"' + 'long ""quote""\n' * 5000 + '"\n',
    "listing_id,url\n",
    "listing_id,url\n1,u",
    'listing_id,url\n1,"u\n',
    'listing_id,url\n1,"u"x\n',
    "listing_id,url\n1,u\n\n",
    "listing_id,url\n1,u,3\n",
    "listing_id,url,url\n1,u,v\n",
    "listing_id,URL\n1,u\n",
    "\n",
    "",
    None,
]
LINKS = [
    "",
    "?p=2",
    "#top",
    "b.html",
    "./c",
    "/a/../b",
    "../../x/./y/..",
    "/a/b/.?q=/../#/..",
    "//cdn.example/a/../x",
    "..a/b..",
    "HTTP://Other.example/a/../b",
    "mailto:a@b.example",
    "/ə ü&amp;=1",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    files = (
        [(".json", text) for text in JSON_FILES]
        + [(".csv", text) for text in CSV_FILES]
        + [(".CSV", CSV_FILES[1])]
    )
    return {
        "crawl_runs": [
            {
                "crawl_id": crawl_id,
                "started_at": at(days=crawl_id),
                "max_pages": max_pages,
            }
            for crawl_id, max_pages in enumerate([0, -3, 1, 2, 3, 3, 4, 4, 5, 5, 6, 9])
        ],
        "index_captures": _captures(rng, _generate_index_pages(rng)),
        "detail_captures": _captures(rng, _generate_detail_pages(rng)),
        "phone_captures": _captures(rng, _generate_phone_responses(rng)),
        "capture_lines": [
            {"line_id": line_id, "file_name": "part.jsonl", "line_text": text}
            for line_id, text in enumerate(_lines())
        ],
        "lookup_requests": [
            {"request_id": request_id, "url": url, "requested_at": at(days=1)}
            for request_id, url in enumerate(
                [
                    None,
                    "",
                    f" {_listing_url(1)}",
                    "/flat-2.html",
                    _listing_url(3),
                    *map(_listing_url, range(LISTING_COUNT)),
                ]
            )
        ],
        "saved_listings": _add_duplicates(
            rng, [_saved(rng, record_id) for record_id in range(900)]
        ),
        "export_files": [
            {
                "file_id": file_id,
                "file_name": f"export{extension}",
                "written_at": at(days=file_id),
                "file_text": text,
            }
            for file_id, (extension, text) in enumerate(files)
        ],
        "repost_labels": [
            {
                "pair_id": pair_id,
                "listing_a": _generate_listing_id(rng),
                "listing_b": rng.choice([_generate_listing_id(rng)] * 9 + ["unknown"]),
                "same_property": rng.choice([0, 0, 1, 1, 2, None]),
                "reviewed_at": at(days=rng.randrange(90)),
            }
            for pair_id in range(120)
        ],
        "pages": _generate_other_pages(),
    }


def _listing_url(listing: int) -> str:
    return f"{BASE_URL}/flat-{listing}.html"


def _draw_skewed_key(rng: Random, key_count: int) -> int:
    """Return the hot key 0 a third of the time, otherwise a uniformly random key below ``key_count``."""
    return 0 if rng.random() < 1 / 3 else rng.randrange(key_count)


def _choose_weighted(rng: Random, default: object, *alternatives: object) -> object:
    return default if rng.random() < 0.8 else rng.choice(alternatives)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 6) + rows[:1] * 20
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))


def _captures(rng: Random, responses: list[dict]) -> list[dict]:
    """Build capture rows with few distinct timestamps, many around midnight and exactly 30 seconds apart."""
    rows = []
    for capture_id, response in enumerate(responses):
        fetched_at = at(
            days=rng.choice([1, 2, 29, 30, 31]),
            seconds=rng.choice([-61, -15, 0, 15, 15.000001, 45, 60, 300]),
        )
        status = _choose_weighted(rng, 200, 302, 399, 400, 404, 410, 429, 500, None)
        body = response["body"]
        if (
            fetched_at.minute in (59, 0)
            and fetched_at.day in (1, 2)
            and rng.random() < 0.7
        ):
            status, body = rng.choice([(429, body), (200, None), (None, None)])
        rows.append(
            {
                **response,
                "capture_id": capture_id,
                "fetched_at": fetched_at,
                "status": status,
                "body": body,
            }
        )
    return _add_duplicates(rng, rows)


def _generate_card(rng: Random) -> str:
    path = f"flat-{_draw_skewed_key(rng, LISTING_COUNT + 5)}.html"
    href = _choose_weighted(
        rng,
        rng.choice(["/", "", "/x/../", "//listings.example/"]) + path,
        f"/{path}?a=1&amp;b-2",
        *LINKS,
    )
    return "".join(
        [
            _choose_weighted(
                rng,
                '<div class="nobj prod">',
                "<DIV CLASS='nobj  prod' k=1>",
                '<div class="prod nobj">',
                '<div class="nobj prod vip">',
            ),
            _choose_weighted(
                rng,
                f'<a href="{href}"></a>',
                "<a name=off></a>",
                "<a href></a>",
                f"<a></a><a href=/{path}></a>",
            ),
            _choose_weighted(
                rng,
                '<img src="t.jpg">',
                '<img><img src="/second.jpg">',
                '<img src="">',
                "",
            ),
            _choose_weighted(
                rng,
                "<b> North r. </b>",
                "<b>&nbsp;a<i>b</i><!-- c -->\n</b>",
                "<B>&#601;</B>",
                "",
            ),
            _choose_weighted(
                rng,
                '<small class="catshwopen">Flat,\n2 rooms\n</small>',
                '<small class="catshwopen"><i>a</i> \n <i>b</i></small>',
            ),
            _choose_weighted(
                rng,
                f'<span class="big sprice">{rng.choice(PRICES)}</span>',
                '<span class="Sprice">1</span>',
            ),
            _choose_weighted(
                rng,
                "</div>\n",
                "",
                "</p></div>",
                "</div><script>'<div class=\"nobj prod\">'</script>",
            ),
        ]
    )


def _generate_index_pages(rng: Random) -> list[dict]:
    return [
        {
            "crawl_id": crawl_id,
            "page_start": page_start,
            "body": "".join(
                _generate_card(rng) for _ in range(_choose_weighted(rng, 5, 0, 1, 2))
            ),
        }
        for crawl_id in range(13)
        for page_start in [-4, 0, 2, 4, 8, 12, 16, 20, 2**40]
        for _ in range(_choose_weighted(rng, 1, 0, 2, 3))
    ]


def _generate_token(rng: Random, listing: int) -> dict[str, str | None]:
    return {
        "id": _choose_weighted(rng, str(listing % 30), ""),
        "t": "product",
        "h": "h",
        "rf": _choose_weighted(rng, None, "", "top"),
    }


def _generate_detail_page(rng: Random, listing: int) -> str:
    token_attrs = " ".join(
        f'data-{key}="{value}"'
        for key, value in _generate_token(rng, listing).items()
        if value is not None
    )
    image_urls = [
        f"/photo/{listing // 2}.jpg",
        _choose_weighted(rng, "", f"photo/{listing // 2 + 1}.jpg"),
        "/stock.jpg",
        "/stock.jpg",
    ]
    gallery = "".join(
        f'<a rel="nofollow slider" href="{href}"></a>' for href in image_urls
    )
    contact = _choose_weighted(
        rng, " Made Up <br>", "<i>element</i>", " <i>space</i>", ""
    )
    article_parts = [
        _choose_weighted(
            rng,
            f"<p><b>Qiymət</b> {rng.choice(PRICES)}</p>",
            "<p><b>Qiymət</b></p>",
            "",
        ),
        *rng.sample(LABEL_LINES, 3),
        _choose_weighted(
            rng,
            '<p class="infop100 fullteshow"> Bright &lt;flat&gt;\n</p>',
            '<p class="infop100 fullteshow"></p>',
            "",
        ),
        f'<div class="infocontact"><span class="glyphicon glyphicon-user"></span>{contact}</div>',
        _choose_weighted(rng, '<span class="viewsbb">01.02.2024</span>', ""),
    ]
    page_parts = [
        _choose_weighted(
            rng, f'<span class="open_idshow">Elan kodu: {listing}</span>', ""
        ),
        _choose_weighted(
            rng, "<style>h1>b{}</style><h1>\n Flat </h1>", "<h1></h1>", ""
        ),
        f'<div id="picsopen">{gallery}<a href="/plan.pdf"></a></div>',
        _choose_weighted(
            rng, "<article>{}</article>", "<article>{}", "<section>{}</section>"
        ).format("".join(article_parts)),
        _choose_weighted(
            rng,
            f'<div id="telshow" {token_attrs}></div>',
            '<div id="telshow"></div>',
            "",
        ),
    ]
    return (
        "".join(page_parts)
        if rng.random() < 0.92
        else rng.choice(["", "<html></html>", "<article>"])
    )


def _generate_detail_pages(rng: Random) -> list[dict]:
    listings = [
        *range(LISTING_COUNT),
        *(_draw_skewed_key(rng, LISTING_COUNT) for _ in range(150)),
    ]
    return [
        {"url": _listing_url(listing), "body": _generate_detail_page(rng, listing)}
        for listing in listings
    ]


def _generate_phone_responses(rng: Random) -> list[dict]:
    unique_id_responses = [
        {"id": f"only{index}", "body": body}
        for index, body in enumerate(PHONE_RESPONSES * 3)
    ]
    return unique_id_responses + [
        {
            **_generate_token(rng, _draw_skewed_key(rng, 30)),
            "body": _choose_weighted(rng, PHONE_RESPONSES[0], *PHONE_RESPONSES),
        }
        for _ in range(250)
    ]


def _lines() -> list[str | None]:
    base_record = {
        "kind": "detail",
        "url": "u",
        "fetched_at": "2024-02-29T23:59:59Z",
        "status": 200,
        "body": 'ə🏠"\\',
    }
    overrides = [
        {},
        {"kind": "index", "crawl_id": 1, "page_start": -4, "extra": {"kind": 1}},
        {"kind": "index", "crawl_id": "1", "page_start": 0},
        {"kind": "phone", "id": "", "t": None, "status": None, "body": None},
        {"kind": "phone", "id": 5},
        *[{"kind": kind} for kind in ("Detail", None, ["detail"])],
        *[
            {"capture_id": capture_id}
            for capture_id in (0, "1", 1.0, True, None, 2**63 - 1, 2**63, -(2**63))
        ],
        {"kind": "phone", "id": "1", "capture_id": 0},
        *[
            {"fetched_at": fetched_at}
            for fetched_at in (
                "2023-02-29T00:00:00Z",
                "2024-01-01T25:00:00Z",
                "2024-06-30T23:59:60Z",
                "2024-1-1T0:0:0Z",
                "2024-01-01T00:00:00Z\n",
                "0000-01-01T00:00:00Z",
                5,
            )
        ],
        *[{"status": status} for status in ("200", 200.0, 2**31, -(2**31), False)],
        {"url": None},
        {"body": 5},
        {"rf": {}},
    ]
    lines = [
        json.dumps({"capture_id": capture_id, **base_record, **override})
        for capture_id, override in enumerate(overrides)
    ]
    valid_line = lines[0]
    duplicate_keys_line = valid_line.replace(
        '"kind"', '"capture_id": 900, "kind": 5, "kind"'
    )
    return [
        *lines,
        duplicate_keys_line,
        valid_line.replace(": 0,", ": 1e3,"),
        valid_line,
        valid_line[:-1],
        valid_line * 2,
        f"[{valid_line}]",
        None,
        "",
        f" \t{NBSP}",
        "text",
    ]


def _generate_listing_id(rng: Random) -> str:
    return (
        str(_draw_skewed_key(rng, 260))
        if rng.random() < 0.97
        else rng.choice(["", "12?x=1", "007", "7\n"])
    )


def _saved(rng: Random, record_id: int) -> dict:
    listing_id = _generate_listing_id(rng)
    area = rng.choice([*AREAS, rng.randrange(900, 1100)])
    labels = {
        "Kateqoriya": _choose_weighted(
            rng, "Flat", '<a href="/flat/">Flat</a>', "House", ""
        ),
        _choose_weighted(
            rng, "Şəhər", "Şəhər:", "şəhər", " Şəhər : "
        ): _choose_weighted(rng, "Port", f"<i>Port</i>{NBSP}", "İnland", "<br/>"),
        "Otaq Sayı": _choose_weighted(rng, "2", "0", "5+", "12345", "3"),
        "Mərtəbə": _choose_weighted(rng, "3", "12", "x"),
        "Mərtəbə sayı": "9",
        "Sahə": _choose_weighted(rng, f"{area} m²", "6 sot", "0 m²", "1.234 m²"),
        "Ünvan": _choose_weighted(
            rng, "Made küç. 1", "MADE  küçəsi, 1", "İn küç 2", "küç."
        ),
        **{
            rng.choice(EXTRA_LABELS): rng.choice([*PRICES, *EDGE_CASE_TEXTS])
            for _ in range(2)
        },
    }
    phone_numbers = [
        f"000 {_draw_skewed_key(rng, 400):04d}",
        f"(000) {rng.randrange(400):04d}",
        "123456",
        "hidden",
    ]
    return make_saved_record(
        record_id,
        listing_id,
        labels if rng.random() < 0.95 else rng.choice([None, {}]),
        crawl_id=rng.randrange(14),
        page_start=4 * rng.randrange(3),
        card_pos=rng.randrange(4),
        seen_at=at(
            days=rng.choice([1, 15, 29, 30, 31, 35, 60, 91, 121]),
            microseconds=rng.choice([0, 0, -1, 6e8, 12e8]),
        ),
        url=_choose_weighted(
            rng,
            f"{BASE_URL}/flat-{listing_id}.html",
            f"{BASE_URL}/other-{listing_id}.html",
        ),
        title=_choose_weighted(
            rng,
            "North r., Harbour m.",
            f" South{NBSP} r. ,North r.",
            " r., m.",
            "north R.",
            NBSP,
            "",
        ),
        price=_choose_weighted(
            rng,
            _choose_weighted(
                rng,
                f"{rng.randrange(8, 12)}0 000 Azn",
                "9 000 Azn",
                "900 000 Azn",
                *PRICES,
            ),
            *PRICES,
            *INVALID_PRICES,
        ),
        listing_code=_choose_weighted(
            rng, f"Elan kodu: {listing_id}", None, "no digits", "1 then 2 ."
        ),
        full_title=rng.choice([None, *EDGE_CASE_TEXTS]),
        description=(
            "🏠" * 33_000 if record_id == 5 else rng.choice([None, *EDGE_CASE_TEXTS])
        ),
        contact_name=rng.choice([None, "", "Made", "made", "Ünreal"]),
        date=rng.choice([None, "01.02.2024"]),
        ajax_data=rng.choice(
            [None, {}, {"id": ""}, {"id": "1", "t": "product", "rf": ""}]
        ),
        phone=_choose_weighted(
            rng,
            ", ".join(rng.sample(phone_numbers, _choose_weighted(rng, 1, 2))),
            None,
            "",
        ),
    )


def _generate_other_pages() -> list[dict]:
    links = "".join(f'<li><a href="{href}"> {href} </a></li>' for href in LINKS)
    bodies = [
        f"<h1> </h1><ul>{links}<li>plain<li><a href>nested</a></ul><footer>&copy; made up",
        "<article><p><b>one<p><b>two<br><p><b> two </b></p><p><b></b></p></article><article><p><b>other</b></p>",
        "",
        None,
    ]
    urls = [
        "https://a.example/deep/path?q#f",
        "http://b.example:8080?x",
        "ftp://c.example",
        "https:///no-host",
        "a.example/x",
        "",
        None,
    ]
    pages = [{"url": url, "html": html} for url in urls for html in bodies]
    return [{"page_id": page_id, **page} for page_id, page in enumerate(pages)]
