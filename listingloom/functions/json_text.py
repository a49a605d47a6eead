"""Strict JSON parsing in the JVM that preserves member order, duplicate keys and the difference between 1 and "1".

``from_json`` alone ignores anything after the first value and reads every scalar as a string. To detect
trailing content, the input is parsed inside an array that must end with a checksum sentinel. It is then
parsed again with every string emptied, to identify which values were strings.

Spark's parser also rejects very long keys and numbers and very deep nesting. Long inputs that it rejects
fall back to a regex tokenizer, and are validated and split using the tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    size,
    struct,
    substr,
    to_json,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from listingloom.functions.binding import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_SCHEMA = "map<string,string>"
_ARRAY_SCHEMA = "array<string>"
_MEMBERS_SCHEMA = "array<struct<key:string,value:string,is_string:boolean>>"
_ELEMENTS_SCHEMA = "array<struct<value:string,is_string:boolean>>"

# Inputs up to this many bytes cannot hit any of the parser's limits.
_PARSER_SAFE_LENGTH = 1000
# Matches a string, a key with its colon, a number, a literal, or any other non-whitespace character.
_TOKEN = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"(?:[ \t\n\r]*+:)?'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null|[^ \t\n\r]"
)
# Valid token sequences, where n is a member name and v is a scalar value.
_INNERMOST_VALUE = r"(?:\[(?!\])|\{n)*+(?:v|\[\]|\{\})[\]}]*+"
_TOKEN_ORDER = rf"\A{_INNERMOST_VALUE}(?:,n?+{_INNERMOST_VALUE})*+\z"


def object_members(text: Column) -> Column:
    """Return ``(key, value, is_string)`` for each member in order, or null unless the text is exactly one object.

    Non-string values are returned as compact JSON, and JSON null as SQL null.
    """
    string_flags = transform(
        map_values(_parse_with_blank_strings(text, _OBJECT_SCHEMA)),
        lambda value: value.eqNullSafe(""),
    )

    def build_members(parsed: Column) -> Column:
        members = arrays_zip(map_keys(parsed), map_values(parsed), string_flags).cast(
            _MEMBERS_SCHEMA
        )
        return when(parsed.isNotNull(), members).otherwise(
            parse_oversized_members(text)
        )

    return bind(_parse_complete_json(text, _OBJECT_SCHEMA, '{"":"%d"}'), build_members)


def parse_oversized_members(text: Column) -> Column:
    """Parse members like :func:`object_members`, for input that Spark's parser rejected."""

    def parse_member(tokens: Column) -> Column:
        name = _decode_value(rtrim(tokens[0], lit(":")))
        return struct(name, *_parse_value_tokens(F.slice(tokens, 2, size(tokens))))

    return _split_items(text, "{}", parse_member).cast(_MEMBERS_SCHEMA)


def array_elements(text: Column) -> Column:
    """Return ``(value, is_string)`` for each element, or null unless the text is exactly one array."""
    string_flags = transform(
        _parse_with_blank_strings(text, _ARRAY_SCHEMA),
        lambda value: value.eqNullSafe(""),
    )
    fallback_elements = _split_items(
        text, "[]", lambda tokens: struct(*_parse_value_tokens(tokens))
    ).cast(_ELEMENTS_SCHEMA)

    def build_elements(parsed: Column) -> Column:
        return when(
            parsed.isNotNull(), arrays_zip(parsed, string_flags).cast(_ELEMENTS_SCHEMA)
        ).otherwise(fallback_elements)

    return bind(_parse_complete_json(text, _ARRAY_SCHEMA, '["%d"]'), build_elements)


def member(members: Column, name: str) -> Column:
    """Return the last member with the given name, or null if there is none."""
    return try_element_at(
        F.filter(members, lambda found: found["key"] == name), lit(-1)
    )


def string_value(found: Column) -> Column:
    """Return the member's value if it is a string, otherwise null."""
    return when(found["is_string"], found["value"])


def non_string_value(found: Column) -> Column:
    """Return the member's JSON text if it is not a string, otherwise null."""
    return when(~found["is_string"], found["value"])


def value_as_text(found: Column) -> Column:
    """Return strings unchanged and other values as compact JSON, with large numbers below 1e16 in plain notation."""

    def expand_scientific_notation(token: Column) -> Column:
        decimal_text = regexp_replace(
            token.cast("decimal(38,17)").cast("string"), r"(?<=[0-9])0+\z", ""
        )
        return when(
            token.rlike(r"\A-?[0-9]\.[0-9]+E([7-9]|1[0-5])\z"), decimal_text
        ).otherwise(token)

    normalized = array_join(
        transform(
            regexp_extract_all(found["value"], lit(_TOKEN), 0),
            expand_scientific_notation,
        ),
        "",
    )
    return when(non_string_value(found).contains("E"), normalized).otherwise(
        found["value"]
    )


def integer_value(found: Column, integer_type: str = "bigint") -> Column:
    """Return the member's value as an integer if it is unquoted, has no fraction or exponent, and fits the type."""
    return non_string_value(found).try_cast(integer_type)


def _parse_complete_json(text: Column, schema: str, sentinel_format: str) -> Column:
    prefix, suffix = sentinel_format.split("%d")
    sentinel = concat(lit(prefix), xxhash64(text).cast("string"), lit(suffix))
    parsed = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return bind(
        parsed, lambda values: when(to_json(get(values, 1)) == sentinel, values[0])
    )


def _parse_with_blank_strings(text: Column, schema: str) -> Column:
    return from_json(regexp_replace(text, _STRING, '""'), schema, _STRICT_JSON_OPTIONS)


def _split_items(
    text: Column, brackets: str, parse_item: Callable[[Column], Column]
) -> Column:
    """Apply ``parse_item`` to the tokens of each item in the outer ``brackets``; null for short or invalid input."""

    def classify_token(token: Column) -> Column:
        is_name_or_value = (length(token) > 1) | token.between("0", "9")
        return when(
            is_name_or_value, when(token.endswith(":"), "n").otherwise("v")
        ).otherwise(upper(token))

    def parse_tokens(tokens: Column) -> Column:
        def parse_items(delimiters: Column) -> Column:
            ends = array_append(
                F.slice(delimiters, 2, size(delimiters)), size(tokens) - 1
            )
            items = zip_with(
                delimiters,
                ends,
                lambda start, end: F.slice(tokens, start + 2, end - start - 1),
            )
            return transform(
                F.filter(items, lambda item: size(item) > 0),
                lambda item: parse_item(item),
            )

        return bind(
            bind(transform(tokens, classify_token), _find_top_level_delimiters),
            parse_items,
        )

    is_enclosed = text.rlike(rf"(?s)\A\s*+\{brackets[0]}.*\{brackets[1]}\s*+\z")
    tokens = regexp_extract_all(text, lit(_TOKEN), 0)
    return when(
        (octet_length(text) > _PARSER_SAFE_LENGTH) & is_enclosed,
        bind(tokens, parse_tokens),
    )


def _find_top_level_delimiters(kinds: Column) -> Column:
    """Return the indices of the opening bracket and top-level commas, or null unless the tokens form one value."""

    def consume_token(state: Column, index: Column) -> Column:
        kind = kinds[index]
        bracket_stack = state["awaited"]
        delimiters = state["cuts"]
        closing_bracket = when(get(kinds, index + 1) == "n", "}").otherwise("]")
        next_stack = (
            when(
                kind.isin("[", "{"), concat(translate(kind, "[{", "]}"), bracket_stack)
            )
            .when(
                kind.isin("]", "}"),
                when(bracket_stack.startswith(kind), substr(bracket_stack, lit(2))),
            )
            .when(
                (kind != ",") | bracket_stack.startswith(closing_bracket), bracket_stack
            )
        )
        next_delimiters = when(
            (kind == ",") & (bracket_stack == closing_bracket),
            array_append(delimiters, index),
        ).otherwise(delimiters)
        return struct(next_stack.alias("awaited"), next_delimiters.alias("cuts"))

    initial_state = struct(lit(""), lit([0])).cast(
        "struct<awaited:string,cuts:array<int>>"
    )
    indices = sequence(lit(0), size(kinds) - 1)
    delimiter_indices = aggregate(
        indices,
        initial_state,
        consume_token,
        lambda state: when(state["awaited"] == "", state["cuts"]),
    )
    return when(array_join(kinds, "").rlike(_TOKEN_ORDER), delimiter_indices)


def _parse_value_tokens(tokens: Column) -> tuple[Column, Column]:
    """Return a value's text and whether it is a string."""
    return when(tokens[0] != "null", _decode_value(array_join(tokens, ""))), tokens[
        0
    ].startswith('"')


def _decode_value(value: Column) -> Column:
    """Decode one JSON value, falling back to the raw text if the parser rejects it."""
    return coalesce(
        get(from_json(concat(lit("["), value, lit("]")), _ARRAY_SCHEMA), 0), value
    )
