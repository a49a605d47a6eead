"""Language-agnostic text statistics that distinguish prose from menus and all-caps, symbol-heavy or repetitive text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listingloom.llm.batches import (
    flat_view,
    flatten_nonempty_parts,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t",
    "newline_share": b"\n",
    "stop_share": b".,;:",
    "emphasis_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_SHORT_WORD_BYTES = 3
# Lexical diversity decreases with text length, so it is measured over windows of this many words.
_PASSAGE_WORDS = 128

STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "echoed_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "words_per_line",
    "distinct_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``STATISTICS`` order. All values are 0 for an empty text."""
    words, word_offsets = split_words(texts)
    lines, line_offsets = flatten_nonempty_parts(pc.split_pattern(texts, "\n"))
    row_ids = offsets_to_row_indices(word_offsets)
    n_words = np.diff(word_offsets)
    word_ids = words.indices.to_numpy().astype(np.int64)
    word_bytes = pc.binary_length(words.dictionary).to_numpy()[word_ids]
    bigrams = (word_ids[:-1] * len(words.dictionary) + word_ids[1:])[
        row_ids[:-1] == row_ids[1:]
    ]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, values, len(texts)) / np.maximum(n_words, 1)

    return np.column_stack(
        [
            *_compute_byte_statistics(texts),
            n_words,
            average_over_words(word_bytes),
            average_over_words(word_bytes <= _SHORT_WORD_BYTES),
            average_over_words(
                _flag_repeated_words(word_ids, row_ids, 1)
                | _flag_repeated_words(word_ids, row_ids, 2)
            ),
            *_compute_diversity_statistics(word_ids, word_offsets, _PASSAGE_WORDS),
            *_compute_diversity_statistics(
                bigrams, lengths_to_offsets(np.maximum(n_words - 1, 0)), _PASSAGE_WORDS
            ),
            n_words / np.maximum(np.diff(line_offsets), 1),
            _compute_diversity_statistics(
                lines.indices.to_numpy(), line_offsets, len(lines) + 1
            )[0],
        ]
    )


def _compute_byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    content, offsets = flat_view(texts)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * 256 + content, minlength=256 * len(texts)
    ).reshape(-1, 256)
    lengths = np.maximum(np.diff(offsets), 1)
    frequencies = counts / lengths[:, None]
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    return [
        *(
            counts[:, list(byte_class)].sum(axis=1) / lengths
            for byte_class in _BYTE_CLASSES.values()
        ),
        entropy,
    ]


def _flag_repeated_words(
    word_ids: np.ndarray, row_ids: np.ndarray, lag: int
) -> np.ndarray:
    """Flag each word that equals the word ``lag`` positions earlier in the same text."""
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[lag:] = (word_ids[lag:] == word_ids[:-lag]) & (
        row_ids[lag:] == row_ids[:-lag]
    )
    return is_repeated


def _compute_diversity_statistics(
    codes: np.ndarray, offsets: np.ndarray, window_size: int
) -> list[np.ndarray]:
    """Return each text's distinct-code ratio and most-frequent-code ratio, counted within non-overlapping windows."""
    row_ids = offsets_to_row_indices(offsets)
    vocab_size = int(codes.max(initial=0)) + 1
    window_offsets = lengths_to_offsets(-(-np.diff(offsets) // window_size))
    window_ids = (
        window_offsets[row_ids]
        + (np.arange(len(codes)) - offsets[row_ids]) // window_size
    )
    keys, counts = np.unique(window_ids * vocab_size + codes, return_counts=True)
    max_counts = np.zeros(window_offsets[-1], np.int64)
    np.maximum.at(max_counts, keys // vocab_size, counts)
    per_window = (np.bincount(keys // vocab_size), max_counts)
    return [
        np.diff(lengths_to_offsets(values)[window_offsets])
        / np.maximum(np.diff(offsets), 1)
        for values in per_window
    ]
