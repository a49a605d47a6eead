"""Compute the exact token count of every prefix of a text with dynamic programming.

Truncating a text can change its last tokens, so prefix counts cannot be derived from token offsets. ``last_tokens``
computes the counts within each pre-token, and these are accumulated over the text. Truncation and token budget
queries then become lookups in the stored counts.
"""

from __future__ import annotations

import json
import re
from array import array
from itertools import permutations
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    element_at,
    get,
    greatest,
    least,
    lit,
    octet_length,
    reverse,
    size,
    transform,
    when,
)
from tokenizers.pre_tokenizers import PreTokenizer

from listingloom.llm.batches import flat_view, to_list_array, map_text
from listingloom.llm.encoding import load_tokenizer, cache_per_worker
from listingloom.llm.last_tokens import LastTokens
from listingloom.llm.tables import text_or_empty
from listingloom.llm.word_cache import WordCache
from listingloom.storage import repartition_if_small

# Byte-level BPE pre-tokenization of ASCII text. Each piece (pre-token) is encoded independently.
_PIECE = re.compile(
    r"'[stmd]|(?P<contraction>'(?:re|ve|ll))| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|(?P<spaces>\s+(?=\s\S))|\s+",
    re.ASCII,
)
# Fast path: most words are a single short pre-token and can be counted in one batch.
_PLAIN_WORD = re.compile(r" ?[A-Za-z]{1,32}")


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens``, whose element k counts tokens in the first k code points.

    The tokenizer must be a plain byte-level BPE. Each special token in the text counts as one, and none are added.
    Returns one row per input row, including duplicates and null ids; a null or empty text yields ``[0]``.
    Long texts are not truncated, and other columns are ignored.
    """
    counts = map_text(
        cache_per_worker(docs.sparkSession, tokenizer_path, PrefixCounter), "array<int>"
    )
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        counts.alias("prefix_tokens"),
    )


def total_tokens(prefix_tokens: Column) -> Column:
    return element_at(prefix_tokens, -1).cast("bigint")


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    index = greatest(lit(0), least(lit(n_chars), size(prefix_tokens) - 1))
    return get(prefix_tokens, index.cast("int")).cast("bigint")


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, or null for a negative budget.

    A longer prefix can have fewer tokens than a shorter one, so the search runs backward from the end.
    """
    reverse_position = array_position(
        reverse(transform(prefix_tokens, lambda count: count <= budget)), True
    )
    offset_from_end = when(total_tokens(prefix_tokens) <= budget, 1).when(
        lit(budget) >= 0, reverse_position
    )
    return size(prefix_tokens) - offset_from_end


class PrefixCounter:
    """Computes the token count of every prefix for batches of texts."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        _require_byte_level_bpe(config)
        tokenizer = load_tokenizer(definition)
        self._last_tokens = LastTokens(tokenizer.model, config["model"]["vocab"])
        self._stand_ins = _AsciiTranslationTable(tokenizer.pre_tokenizer)
        special_pattern = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._special = re.compile(special_pattern or "(?!)")
        self._cache = WordCache(self._steps)

    def __call__(self, texts: pa.Array) -> pa.Array:
        deltas, offsets = flat_view(self._cache.concatenated(texts), "i2")
        counts = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        return to_list_array(
            counts - np.repeat(counts[offsets[:-1]], np.diff(offsets)), offsets
        )

    def _steps(self, words: list[str]) -> list[bytes]:
        """Return the token count delta at each code point of each word."""
        plain = [
            word
            for word in words
            if _PLAIN_WORD.fullmatch(self._shape(word))
            and not self._special.search(word)
        ]
        plain_deltas = self._last_tokens.steps(pa.array(plain, pa.string()))
        deltas_by_word = dict(zip(plain, plain_deltas.to_numpy(zero_copy_only=False)))
        return [deltas_by_word.get(word) or self._steps_of(word) for word in words]

    def _steps_of(self, word: str) -> bytes:
        """Return the token count deltas for one word, treating an incomplete special token as plain text."""
        counts, start = [0], 0
        for match in self._special.finditer(word):
            self._extend(counts, word[start : match.end() - 1])
            counts.append(counts[match.start()] + 1)
            start = match.end()
        self._extend(counts, word[start:])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix token count at each code point of plain text.

        Handles the two cases where truncation changes pre-tokenization: whitespace runs and contractions.
        """
        base_index, base_count = len(counts), counts[-1]
        for piece in _PIECE.finditer(self._shape(text)):
            start, end = piece.span()
            # The last character of a whitespace run moves to the next pre-token only once that pre-token has started.
            piece_counts = self._last_tokens.counts(
                text[start : end + (piece.lastgroup == "spaces")], base_count
            )
            if piece.lastgroup == "contraction":
                piece_counts[1] = base_count + 2
            counts += piece_counts[len(counts) - base_index - start :]
            base_count = piece_counts[end - start - 1]

    def _shape(self, text: str) -> str:
        return text if text.isascii() else text.translate(self._stand_ins)


class _AsciiTranslationTable(dict):
    """A ``str.translate`` table mapping each code point to an ASCII character of the same pre-tokenizer class."""

    def __init__(self, pre_tokenizer: PreTokenizer) -> None:
        super().__init__((code, chr(code)) for code in range(128))
        self._split = pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = next(
            (char for char in "a0!" if len(self._split(char + chr(code))) == 1), "\t"
        )
        return self[code]


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(
            not re.fullmatch(r"[\w<|>/\[\]-]+", token["content"])
            for token in added_tokens
        ),
        *(
            token["content"] in other["content"]
            for token, other in permutations(added_tokens, 2)
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Prefix counts need a plain byte-level BPE tokenizer.")
    if sum(len(token) == 1 for token in model["vocab"]) < 256:
        raise ValueError("Prefix counts need a token for every byte.")
