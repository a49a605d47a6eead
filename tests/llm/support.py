"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    *"content_id count digest group ids key kind lane length offset piece row rules score set_no size".split(),
    *"sequence_id spans start words text_key found fingerprint secrets mentions with.dot".split(),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, different for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    """Replace the words at ``positions`` with placeholders that never occur in generated text."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"zz{tag}x{position}"
    return " ".join(words)


# Null and empty texts, a very long text and a very long word, duplicate rows, duplicate IDs and null IDs.
EDGE_CASE_ROWS = (
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(4, 40_000)),
    (5, "x" * 30_000),
    (6, generate_text(6, 50)),
    (6, generate_text(6, 50)),
    (7, generate_text(70, 50)),
    (7, generate_text(71, 50)),
    (None, generate_text(8, 50)),
    (None, None),
    (-9, "Ünï 😀 cödé\u00a0 <|endoftext|> \x01 it's"),
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({id_col: ids, "text": texts}))


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    )


def assert_columns_preserved(result_df: DataFrame, rows: Sequence[tuple]) -> None:
    """Assert that the columns added by :func:`with_clashing_columns` keep their original values in ``rows``."""
    assert result_df.columns[-len(CLASHING_NAMES) :] == list(CLASHING_NAMES)
    assert {row[-len(CLASHING_NAMES) :] for row in rows} == {
        tuple(f"own {name}" for name in CLASHING_NAMES)
    }


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def pack_ids(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


def reference_shingles(
    text: str | None, shingle_size: int
) -> frozenset[tuple[str, ...]]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def reference_links(
    sets: Sequence[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if (intersection_size := len(sets[i] & sets[j]))
        and 100 * intersection_size
        >= threshold_pct * (len(sets[i]) + len(sets[j]) - intersection_size)
    ]


def reference_components(
    rows: Sequence[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return each row's ID, shingle count and the minimum ID in its connected component, by brute force."""
    shingle_sets = [reference_shingles(text, shingle_size) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in reference_links(shingle_sets, threshold_pct):
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    min_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in components
    ]
    return sort_rows(
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def reference_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def reference_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def is_valid_card_number(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        doubled = [2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]]
        return (
            13 <= len(reversed_digits) <= 19
            and (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0
        )

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def span_tuples(spans: Iterable[dict]) -> list[tuple[str, int, int]]:
    return sorted((span["kind"], span["start"], span["end"]) for span in spans)


def assert_contiguous(pieces: Iterable[dict], capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous from 0 and fit ``capacity``; return the sequence count."""
    sequence_lengths: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths.get(piece["sequence_id"], 0)
        sequence_lengths[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
