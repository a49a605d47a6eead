"""Test column expressions against the standard library on batches of generated inputs."""

import csv
import io
import json
import sys
from datetime import UTC, datetime
from decimal import Decimal
from itertools import product
from random import Random
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, transform

from listingloom.functions import values
from listingloom.functions.csv_text import csv_cells, split_csv_records
from listingloom.functions.json_text import (
    array_elements,
    object_members,
    value_as_text,
)
from listingloom.functions.labels import last_value_wins
from listingloom.functions.text import (
    WHITESPACE,
    plain_text,
    trimmed,
    without_whitespace,
)
from listingloom.functions.times import utc_day, utc_month, utc_week
from listingloom.functions.urls import resolve_url, listing_id, site_root
from tests.support.plain_pages import parse_strict_json
from tests.support.tables import BASE_URL


@pytest.fixture
def evaluate(spark):
    def run(function, inputs):
        df = spark.createDataFrame(pa.table({"input": list(inputs)}))
        return df.select(function(col("input"))).toArrow().column(0).to_pylist()

    return run


def resolved(href):
    return resolve_url(href, lit(BASE_URL))


def test_resolve_url_matches_urljoin(evaluate):
    paths = [
        "/".join(parts)
        for length in range(5)
        for parts in product(["a", ".", "..", "b.ə", "..."], repeat=length)
    ]
    links = [
        prefix + path + suffix
        for path in paths
        for prefix in ("", "/")
        for suffix in ("", "?q=/../1", "#/./top")
    ]
    links += [f"{path}/" for path in paths]
    assert evaluate(resolved, links) == [urljoin(BASE_URL, link) for link in links]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            resolved,
            {
                "//cdn.example/x.jpg": "https://cdn.example/x.jpg",
                "javascript:void(0)": "javascript:void(0)",
                "HTTP://o.example/a/../b": "HTTP://o.example/a/../b",
                "/a:b c": f"{BASE_URL}/a:b c",
                None: None,
            },
        ),
        (
            listing_id,
            {
                f"{BASE_URL}/a-b-12.html?x=1": "12?x=1",
                f"{BASE_URL}/12.html": f"{BASE_URL}/12",
                "a-.html.html": "",
            },
        ),
        (
            site_root,
            {
                "HTTP://A.example:80/x": "HTTP://A.example:80",
                "https://a?b/c": "https://a",
                " https://a": None,
            },
        ),
        (
            plain_text,
            {" <i>a</i> < b << c": "a < b << c", "a < b > c": "a  c", "<br/> ": None},
        ),
        (
            values.price_amount,
            {
                "1 450 Azn/ Ay": 1450,
                "0 usd": 0,
                "9" * 13 + " Azn": None,
                "12": None,
                "5 Azn/": None,
            },
        ),
        (values.price_currency, {"5 Azn": "AZN", "5 usd/ Gün\n": "USD", "5 ₼": None}),
        (
            values.price_deal,
            {
                "5 Azn": "sale",
                "5 Azn / Ay": "month",
                "5 Azn/Gün": "day",
                "5 Azn/ay": None,
                "": None,
            },
        ),
        (
            values.square_metres,
            {
                "<i>48,5</i> m² ": Decimal("48.50"),
                "48m²": None,
                "6 sot": None,
                "1.234 m²": None,
            },
        ),
        (
            values.district,
            {"A m., B  r. , C r.": "B", "A r. r.": "A r.", " r.,B r.x": None},
        ),
        (values.comparable_address, {"Made  küç., 1": "made 1", "küçəsi": None}),
        (values.code_number, {"Elan 7 kodu: 0012.": "0012", "none": None}),
        # The phone numbers are synthetic.
        (
            values.phone_numbers,
            {"(000) 00-01, 000 0001,123456, x": ["0000001"], "hidden": []},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_examples(evaluate, function, cases):
    assert dict(zip(cases, evaluate(function, cases))) == cases


def test_whitespace_handling_matches_python(evaluate):
    assert set(WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    texts = [
        f"{chr(code)}a{chr(code)}b{chr(code)}"
        for code in [*range(0x3100), 0xFEFF, 0x1F3E0]
    ]
    assert evaluate(trimmed, texts) == [text.strip() for text in texts]
    assert evaluate(without_whitespace, texts) == [
        "".join(text.split()) for text in texts
    ]


def test_date_truncation_uses_utc(evaluate):
    timestamps = [
        datetime(2024, 3, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    dates = evaluate(
        lambda ts: array(utc_day(ts), utc_week(ts), utc_month(ts)), timestamps
    )
    assert [list(map(str, row)) for row in dates] == [
        ["2024-03-31", "2024-03-25", "2024-03-01"],
        ["1969-12-31", "1969-12-29", "1969-12-01"],
    ]


def test_duplicate_keys_follow_dict_semantics(evaluate):
    rng = Random(1)
    pair_lists = [
        [(rng.choice("abcd"), str(position)) for position in range(rng.randrange(9))]
        for _ in range(200)
    ]

    def to_entries(pairs):
        return [{"key": key, "value": value} for key, value in pairs]

    assert evaluate(last_value_wins, map(to_entries, pair_lists)) == [
        to_entries(dict(pairs).items()) for pairs in pair_lists
    ]


def generate_corrupted_texts(text, count):
    """Yield synthetically corrupted copies of the text with up to two characters inserted, replaced or deleted."""
    rng = Random(2)
    for _ in range(count):
        mutated = text
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice([*'{}[]",:\\ \n\x01e.-0u/', ""])
                + mutated[pos + rng.randrange(2) :]
            )
        yield mutated


def decoded(found):
    return (
        found["value"]
        if found["is_string"] or found["value"] is None
        else json.loads(found["value"])
    )


def test_json_object_parsing_is_as_strict_as_stdlib(evaluate):
    texts = list(
        generate_corrupted_texts(
            '{"a": 1, "b": "1", "c": [2.5, {"d": null}], "e": "q\\"\\\\\\u0259", "a": true, "f": null}',
            6000,
        )
    )
    for text, members in zip(texts, evaluate(object_members, texts)):
        expected = parse_strict_json(text)
        actual = (
            None
            if members is None
            else {member["key"]: decoded(member) for member in members}
        )
        assert actual == (expected if isinstance(expected, dict) else None), text


def test_json_array_parsing_is_as_strict_as_stdlib(evaluate):
    texts = list(
        generate_corrupted_texts(
            '[{"a": "x\\n"}, "{}", 12, null, ["y", false], ""]', 6000
        )
    )
    for text, elements in zip(texts, evaluate(array_elements, texts)):
        expected = parse_strict_json(text)
        actual = None if elements is None else list(map(decoded, elements))
        assert actual == (expected if isinstance(expected, list) else None), text


@pytest.mark.parametrize(
    ("read", "template"),
    [
        (object_members, '{"big": %s, "a": REST, "": ":"}'),
        (array_elements, "[%s, REST, null]"),
    ],
)
def test_json_parsing_stays_strict_beyond_parser_limits(evaluate, read, template):
    fragments = generate_corrupted_texts(
        '{"b" : "1", "c": [-2.5e1, {}, [], {"d": null}], "e": "q\\"\\\\\\u0259", "n": [true, 0]}',
        1500,
    )
    texts = [
        (template % ("9" * 1001)).replace("REST", fragment)
        for fragment in [*fragments, "n", "v", "1],[2", '1},{"x":2']
    ]
    for text, items in zip(texts, evaluate(read, texts)):
        values = items and list(map(decoded, items))
        actual = (
            dict(zip((item["key"] for item in items), values))
            if items and read is object_members
            else values
        )
        assert actual == parse_strict_json(text), text


def test_long_keys_and_deep_nesting_are_valid_json(evaluate):
    long_key = "n" * 55_000
    nested = "[" * 20_000 + "]" * 20_000
    texts = [
        f'{{"{long_key}": "v", "ok": 1.00}}',
        f'{{"deep": {nested}}}',
        f'{{"deep": {nested[1:]}}}',
    ]
    assert evaluate(object_members, texts) == [
        [
            {"key": long_key, "value": "v", "is_string": True},
            {"key": "ok", "value": "1.0", "is_string": False},
        ],
        [{"key": "deep", "value": nested, "is_string": False}],
        None,
    ]


def test_json_number_formatting_matches_stdlib(evaluate):
    numbers = ["7", "1.50", "501234567.0", "-12345678.25", "1e7", "9.5e15", str(10**30)]
    numbers += ["[994501234567.0]", '["1.0E7"]']
    formatted = evaluate(
        lambda text: value_as_text(array_elements(text)[0]),
        [f"[{number}]" for number in numbers],
    )
    assert formatted == [json.dumps(json.loads(number)) for number in numbers]


def test_parses_csv_written_by_stdlib(evaluate):
    rng = Random(3)
    tables, texts = [], []
    for _ in range(300):
        table = [
            ["".join(rng.choices('a,"\n \\ə', k=rng.randrange(4))) for _ in range(3)]
            for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(table)
        tables.append(table)
        texts.append(buffer.getvalue())
    assert (
        evaluate(lambda text: transform(split_csv_records(text), csv_cells), texts)
        == tables
    )
