"""Count the tokens in every prefix of a byte-level BPE pre-token using dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text.
So exactly one token ending at a given position can follow the last token of the preceding prefix, and the count at
that position is that prefix's count plus one. Candidates are tried shortest first, using a trie of token suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.models import Model

from listingloom.llm.batches import to_binary_array, flat_view, lengths_to_offsets

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
# Size of the direct-mapped token pair cache (a prime). Each slot holds the latest pair that hashed to it.
_PAIR_SLOTS = 2_097_143
_PAIR_CACHE_SIZE = 2**16


class LastTokens:
    """Computes prefix token counts for a BPE model. Each token suffix has an ID; 0 marks the start of a pre-token."""

    def __init__(self, model: Model, vocabulary: Iterable[str]) -> None:
        byte_decoder = dict(
            enumerate(
                (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=256
            )
        )
        tokens = {
            token.translate(byte_decoder).encode("latin-1"): token
            for token in vocabulary
        }
        suffixes = sorted(
            {token[start:] for token in tokens for start in range(len(token) + 1)}
        )
        suffix_to_id = {suffix: suffix_id for suffix_id, suffix in enumerate(suffixes)}

        self._model = model
        self._tokens = {token: suffix_to_id[token] for token in tokens}
        self._spellings = [tokens.get(suffix, "") for suffix in suffixes]
        self._is_token = np.array([suffix in tokens for suffix in suffixes])
        self._trie = pd.Index(
            [
                suffix_to_id[suffix[1:]] * 256 + suffix[0] if suffix else -1
                for suffix in suffixes
            ]
        )
        self._pairs = np.full(_PAIR_SLOTS, -1)
        self._pair_fits = np.zeros(_PAIR_SLOTS, bool)
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._encodes_as_pair)

    def counts(self, pre_token: str, initial_count: int) -> list[int]:
        """Return the token count after each code point of a pre-token of any length, offset by ``initial_count``."""
        content = pre_token.encode()
        lookup_token = self._tokens.get
        can_follow = self._can_follow
        last_tokens, counts = [0], [initial_count]
        for end in range(1, len(content) + 1):
            start = end - 1
            while not (
                (token := lookup_token(content[start:end]))
                and can_follow(last_tokens[start], token)
            ):
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return [
            count
            for count, next_byte in zip(counts[1:], content[1:] + b"\0")
            if next_byte & 0xC0 != 0x80
        ]

    def steps(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the int16 token count delta at each code point, vectorized over many short pre-tokens."""
        content, offsets = flat_view(pre_tokens)
        # Insert a slot before each pre-token to represent its empty prefix.
        padded = np.insert(content, offsets[:-1], 0)
        padded_offsets = offsets + np.arange(len(offsets))
        last_tokens = np.zeros(len(padded), np.int64)
        counts = np.zeros(len(padded), np.int16)
        for length in range(1, np.diff(offsets).max(initial=0) + 1):
            starts = ends = padded_offsets[:-1][np.diff(offsets) >= length] + length
            suffix_ids = np.zeros(len(ends), np.int64)
            while len(ends):
                suffix_ids = self._trie.get_indexer(suffix_ids * 256 + padded[starts])
                starts = starts - 1
                valid = self._is_token[suffix_ids]
                valid[valid] = self._can_each_follow(
                    last_tokens[starts[valid]], suffix_ids[valid]
                )
                last_tokens[ends[valid]], counts[ends[valid]] = (
                    suffix_ids[valid],
                    counts[starts[valid]] + 1,
                )
                starts = starts[~valid]
                ends = ends[~valid]
                suffix_ids = suffix_ids[~valid]

        is_char_end = np.append(padded, 0)[1:] & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_end)[padded_offsets]
        deltas = np.diff(counts[is_char_end], prepend=np.int16(0))
        return to_binary_array(
            np.delete(deltas, char_offsets[:-1]),
            char_offsets - np.arange(len(padded_offsets)),
        )

    def _can_each_follow(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        pair_keys = left_ids * len(self._spellings) + right_ids
        slots = pair_keys % _PAIR_SLOTS
        valid = self._pair_fits[slots]
        cache_misses = self._pairs[slots] != pair_keys
        new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
        new_results = [
            self._encodes_as_pair(*divmod(key, len(self._spellings)))
            for key in new_keys.tolist()
        ]
        self._pairs[new_keys % _PAIR_SLOTS], self._pair_fits[new_keys % _PAIR_SLOTS] = (
            new_keys,
            new_results,
        )
        valid[cache_misses] = np.array(new_results, bool)[inverse]
        return valid

    def _encodes_as_pair(self, left_id: int, right_id: int) -> bool:
        right_token = self._spellings[right_id]
        return (
            self._model.tokenize(self._spellings[left_id] + right_token)[-1].value
            == right_token
        )
