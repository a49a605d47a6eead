"""Cache an expensive computation per distinct word and concatenate the results for each text.

Texts are split only where common BPE pre-tokenizers also split, regardless of what follows: before ASCII
whitespace that follows non-whitespace, and between an ASCII letter and a punctuation mark.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from listingloom.llm.batches import to_binary_array, flat_view

CACHE_BYTES = 48 * 2**20
_ENTRY_BYTES = 130

_IS_SPACE, _IS_LETTER, _IS_MARK = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (string.whitespace, string.ascii_letters, ".,;:!?#$%&*")
)


class WordCache:
    """A memory-bounded cache of the bytes that ``compute`` returns for each word."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        max_bytes: int = CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def concatenated(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated per-word results for each text."""
        content, offsets = flat_view(texts)
        boundaries = _word_offsets(content, offsets)
        words = (
            to_binary_array(content, boundaries).view(pa.string()).dictionary_encode()
        )
        results = self._results(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        result_bytes, result_offsets = flat_view(
            pa.array(results, pa.binary()).take(words.indices)
        )
        return to_binary_array(
            result_bytes, result_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _results(self, words: list[str]) -> list[bytes]:
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = [words[index] for index in miss_indices]
        for index, word, result in zip(
            miss_indices, uncached_words, self._compute(uncached_words), strict=True
        ):
            results[index] = self._known[word] = result
            self._bytes += _ENTRY_BYTES + len(word) + len(result)
        if self._bytes > self._max_bytes:
            self._forget_newest()
        return results

    def _forget_newest(self) -> None:
        """Evict the newest entries. Frequent words appear early, so the newest are the least likely to recur."""
        while self._bytes > 0.75 * self._max_bytes:
            word, result = self._known.popitem()
            self._bytes -= _ENTRY_BYTES + len(word) + len(result)


def _word_offsets(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_space = _IS_SPACE[content]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        _IS_MARK[content[1:]] & _IS_LETTER[content[:-1]]
    )
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes, and a whitespace run must not be split.
    is_boundary[2:] &= content[:-1] != 0xC2
    is_boundary[3:] &= (content[:-2] < 0xE1) | (content[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
