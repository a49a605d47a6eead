"""Extract candidate personal identifiers (PII) and their context patterns from text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

KINDS = ("email", "ip", "card", "phone")
MENTIONS_TYPE = "array<struct<kind:string,start:int,end:int,instance:binary,patterns:array<string>>>"

_MENTION = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.binary(),
        "patterns": pa.list_(pa.string()),
    }
)
# The lookbehinds and possessive quantifiers do not affect matches; they avoid rescanning and backtracking on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# A word containing a digit or "@", with an optional leading area code and trailing digit groups.
_CANDIDATE = re.compile(
    r"(?<![\w.+@/-])(?:\([0-9]+\) ?)?(?=[\w.+/-]*[0-9@])[\w.+@/-]++(?:(?<=[0-9]) [0-9][\w.+@/-]*+)*"
)
_MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 60
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_DIGITS = re.compile(r"[0-9]+")


def mentions_column(texts: pa.Array) -> pa.Array:
    """Extract the mentions in each text. Texts without a digit or ``@`` yield an empty list."""
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    results = [
        list(mentions(text.as_py())) if should_scan else []
        for text, should_scan in zip(texts, candidate_mask)
    ]
    return pa.array(results, pa.list_(_MENTION))


def mentions(text: str) -> Iterator[tuple]:
    """Yield format-validated identifiers with their kind, then the remaining candidates with kind ``None``."""
    covered = bytearray(len(text))
    for kind, start, end in find_validated_spans(text):
        covered[start:end] = b"\1" * (end - start)
        yield _build_mention(text, kind, start, end)
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip("./-"))
        if end - start >= _MIN_CANDIDATE_CHARS and covered.find(1, start, end) < 0:
            yield _build_mention(text, None, start, end)


def find_validated_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield each kind's leftmost non-overlapping matches that pass validation. Rejected spans are not rescanned."""
    detectors: tuple[tuple[Iterator[re.Match], Callable[[str], bool]], ...] = (
        (_find_emails(text), bool),
        (_IP.finditer(text), _is_valid_ip),
        (_CARD.finditer(text), _is_valid_card),
        (_PHONE.finditer(text), lambda number: 9 <= len(_extract_digits(number)) <= 15),
    )
    for kind, (matches, is_valid) in zip(KINDS, detectors):
        yield from ((kind, *match.span()) for match in matches if is_valid(match[0]))


def _build_mention(text: str, kind: str | None, start: int, end: int) -> tuple:
    """Build a mention. The identifier is stored only as a hash (``instance``) and masked as ``_`` in the patterns."""
    before = ["^", *_tokens(text[max(0, start - _CONTEXT_CHARS) : start])]
    after = [*_tokens(text[end : end + _CONTEXT_CHARS]), "$"]
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-3:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    word_contexts = [
        (left, right)
        for left, right in contexts
        if any(token.isalpha() for token in left + right)
    ]
    patterns = sorted({" ".join([*left, "_", *right]) for left, right in word_contexts})
    return kind, start, end, xxh3_128_digest(text[start:end].lower().encode()), patterns


def _tokens(context: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", context.lower()))


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches that begin a run of local-part characters or immediately follow the previous match."""
    match = _NEXT_EMAIL.search(text) if "@" in text else None
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _NEXT_EMAIL.search(text, match.end())


def _extract_digits(number: str) -> str:
    return "".join(_DIGITS.findall(number))


def _is_valid_ip(address: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(number: str) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(number)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )
