"""Convert texts to sorted sets of hashed word shingles."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from listingloom.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)

BITMAP_WORDS = 8

_LENGTH_BITS = 7
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingles as ascending 64-bit codes, and the per-text offsets.

    Each code is a hash whose high bits encode the length so that longer shingles, which tend to be rarer, sort first.
    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words, word_offsets = split_words(texts)
    vocab = words.dictionary.view(pa.binary())
    word_ids = words.indices.to_numpy()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )

    # Pad short texts to one full shingle.
    n_words = np.diff(word_offsets)
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)

    def gather_by_position(values: np.ndarray) -> list[np.ndarray]:
        """Return one array per shingle position: the values of all first words, all second words, and so on."""
        padded = np.pad(
            np.insert(values[word_ids], np.repeat(word_offsets[1:], padding), 0),
            (0, width),
        )
        return [padded[position : position - width] for position in range(width)]

    hashes = np.zeros(len(word_ids) + padding.sum(), np.uint64)
    for position_hashes in gather_by_position(word_hashes):
        hashes ^= position_hashes
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    lengths = np.minimum(
        sum(gather_by_position(pc.binary_length(vocab).to_numpy())), 2**_LENGTH_BITS - 1
    )
    hashes = (hashes >> np.uint64(_LENGTH_BITS + 1)).view(np.int64) - (
        lengths.astype(np.int64) << 63 - _LENGTH_BITS
    )

    distinct_mask = np.zeros(len(hashes), bool)
    text_offsets = lengths_to_offsets(n_words + padding)
    for start, end in pairwise(text_offsets.tolist()):
        if end > start:
            text_hashes = hashes[start : end - width + 1]
            text_hashes.sort()
            distinct_mask[start] = True
            np.not_equal(
                text_hashes[1:],
                text_hashes[:-1],
                out=distinct_mask[start + 1 : end - width + 1],
            )
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[text_offsets]


def compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    return pa.array(
        [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        pa.binary(),
    )


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a bitmap of ``BITMAP_WORDS`` 64-bit words per set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bits = 64 * BITMAP_WORDS
    flips = np.bincount(
        offsets_to_row_indices(offsets) * bits + shingles % bits,
        minlength=(len(offsets) - 1) * bits,
    )
    return np.packbits(flips & 1).view(np.int64)
