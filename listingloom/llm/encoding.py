"""Encode full texts as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, length, lit
from tokenizers import AddedToken, Tokenizer

from listingloom.llm.batches import TextFunction, map_text
from listingloom.llm.word_cache import WordCache

ID_TYPE = "<u4"
ID_BYTES = 4

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"
# Covers every type of boundary at which the word cache splits text.
_PROBE_TEXT = "It's  one.\nTwo,\t3 (é) x!\n\n y: z?!\r\n#a%b&c*d$e;f "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)


def token_ids(spark: SparkSession, tokenizer_path: str, eos_id: int) -> Column:
    """Encode the ``text`` column as little-endian uint32 token IDs and append ``eos_id``.

    No other special tokens are added and nothing is truncated. Null or empty text yields only ``eos_id``.
    """
    ids = map_text(cache_per_worker(spark, tokenizer_path, Encoder), "binary")
    return concat(ids, lit(eos_id.to_bytes(ID_BYTES, "little")))


def count_token_ids(ids: Column | str) -> Column:
    return (length(ids) / ID_BYTES).cast("bigint")


def cache_per_worker(
    spark: SparkSession, tokenizer_path: str, factory: Callable[[str], TextFunction]
) -> TextFunction:
    """Return a text function that ``factory`` lazily builds from the tokenizer definition, once per Python worker.

    The definition is broadcast, so executors do not need the file. Workers retain broadcast values across
    tasks, so the function and its word cache are reused as well.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def apply(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "function" not in state:
            state["function"] = factory(state["definition"])
        return state["function"](texts)

    return apply


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, leaving parallelism to Spark by default."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes texts through a word cache, falling back to full-text encoding if tokens span word boundaries."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._separating = load_tokenizer(definition)
        self._separating.model = self._tokenizer.model
        self._separating.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        space_map = _spellings(self._tokenizer, "", " \n")
        letter_map = _spellings(self._tokenizer, "a", _LATIN_LETTERS)
        self._spelling = str.maketrans(space_map | letter_map)
        self._plain_word = re.compile(
            f"(?:{'|'.join(space_map)})?[{''.join(letter_map)}]+"
            if letter_map
            else "(?!)"
        )
        self._cache = WordCache(self._encode_words)
        self._by_word = self._cache.concatenated(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() == self._encode(_PROBE_TEXT)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            return self._cache.concatenated(texts)
        return pa.array(map(self._encode, texts.to_pylist()), pa.binary())

    def _encode(self, text: str) -> bytes:
        return _encode_text(self._tokenizer, text).tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode each word. Alphabetic words skip normalization and pre-tokenization, which dominate the cost."""
        complex_words = [word for word in words if not self._plain_word.fullmatch(word)]
        encoded = dict(zip(complex_words, self._encode_together(complex_words)))
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if word in encoded:
                yield encoded[word]
            else:
                ids = [token.id for token in tokenize(word.translate(self._spelling))]
                yield struct.pack(f"<{len(ids)}I", *ids)

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches, delimited by a special token, to amortize the per-call overhead."""
        separator_id = self._separating.token_to_id(_SEPARATOR)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = _encode_text(self._separating, _SEPARATOR.join(batch))
            separator_indices = np.flatnonzero(ids == separator_id).tolist()
            if len(separator_indices) != len(batch) - 1:
                yield from map(self._encode, batch)
                continue
            packed = ids.tobytes()
            for prev_sep, next_sep in pairwise([-1, *separator_indices, len(ids)]):
                yield packed[(prev_sep + 1) * ID_BYTES : next_sep * ID_BYTES]


def _spellings(tokenizer: Tokenizer, prefix: str, characters: str) -> dict[str, str]:
    """Map characters to their normalized, pre-tokenized form.

    Only characters that form a single pre-token with ``prefix`` and a trailing letter are included.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        re.fullmatch(r"[\w\s]+", token.content) for token in added_tokens
    ):
        return {}
    normalize = (
        str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
    )
    char_map = {}
    for character in characters:
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            normalize(f"{prefix}{character}a")
        )
        if len(pre_tokens) == 1 and (
            match := re.fullmatch(f"{prefix}(.*)a", pre_tokens[0][0])
        ):
            char_map[character] = match[1]
    return char_map


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )
