"""Fixed-size, locality-sensitive text digests.

Based on Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), with a custom hash function and
layout. Byte triplets from a sliding window are counted in buckets, and the digest records which
quartile each bucket's count falls in. The layout, in hex digits, is:

    2 checksum | 2 logarithm of the length | 1 + 1 quartile ratios | 64 high bits | 64 low bits
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    conv,
    greatest,
    least,
    lit,
    substring,
    when,
)

from listingloom.functions.binding import bind
from listingloom.llm.batches import flat_view, map_text, offsets_to_row_indices
from listingloom.storage import repartition_if_small

BUCKETS = 256
# Expected total bucket distance between two unrelated digests. Reported distances are capped at this value.
MAX_DISTANCE = BUCKETS * 13 // 8

_WINDOW = 5
# Bitmasks that each select a triplet: the window's first byte and two of its other bytes.
_TRIPLETS = [
    np.uint64(0xFF | 0xFF << 8 * i | 0xFF << 8 * j)
    for i, j in combinations(range(1, _WINDOW), 2)
]
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LENGTH_BASE = 1.3
_HEADER_DIGITS = 6
_WORD_DIGITS = 8
_STEP_PENALTY = 24
_OPPOSITE_PENALTY = 6
# Small enough for a chunk's working arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including duplicates and rows with null IDs."""
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic digest of the full text, regardless of length. Null is treated as an empty string."""
    return map_text(digests, "string", _CHUNK_BYTES, text)


def fingerprint_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``, or null if either is null."""

    def parse_field(digest: Column, start: Column | int, digits: int) -> Column:
        return conv(substring(digest, start + 1, digits), 16, 10).cast("bigint")

    def diff_field(start: int, digits: int) -> Column:
        return F.abs(
            parse_field(left, start, digits) - parse_field(right, start, digits)
        )

    def penalize(diff: Column) -> Column:
        return greatest(diff, (diff - 1) * _STEP_PENALTY)

    def add_word_distance(acc: Column, start: Column) -> Column:
        planes = [
            parse_field(digest, start + shift, _WORD_DIGITS)
            for digest in (left, right)
            for shift in (0, BUCKETS // 4)
        ]
        return acc + bind(array(*planes), _bucket_distance)

    header_distance = (
        least(diff_field(0, 2), lit(1))
        + penalize(diff_field(2, 2))
        + penalize(diff_field(4, 1))
        + penalize(diff_field(5, 1))
    )
    word_offsets = lit(
        list(range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 4, _WORD_DIGITS))
    )
    distance = aggregate(word_offsets, header_distance, add_word_distance)
    return when(
        left.isNotNull() & right.isNotNull(), least(distance, lit(MAX_DISTANCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (unrelated) to 1 (identical)."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def digests(texts: pa.Array) -> pa.Array:
    content, offsets = flat_view(texts)
    counts = _compute_bucket_counts(content, offsets)
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    levels = sum(counts > quartiles[:, [i]] for i in range(3))
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    header = [
        counts @ np.arange(1, BUCKETS + 1) % 251,
        np.log1p(np.diff(offsets)) // np.log(_LENGTH_BASE),
        ratios @ (16, 1),
    ]
    packed = np.column_stack(
        [*header, np.packbits(levels >> 1, axis=1), np.packbits(levels & 1, axis=1)]
    )
    return pa.array(
        [row.tobytes().hex() for row in packed.astype(np.uint8)], pa.string()
    )


def _compute_bucket_counts(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of bucket counts per text. Windows start at every byte and are zero-padded past the text's end."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(content), "<u8", padded, strides=(1,)).copy()
    for remaining in range(1, _WINDOW):
        windows[offsets[1:][np.diff(offsets) >= remaining] - remaining] &= np.uint64(
            256**remaining - 1
        )

    bucket_offsets = offsets_to_row_indices(offsets) * BUCKETS
    counts = np.zeros((len(offsets) - 1) * BUCKETS, np.int64)
    for triplet_mask in _TRIPLETS:
        hashes = windows & triplet_mask
        hashes *= _MULTIPLIER
        hashes >>= np.uint64(56)
        buckets = hashes.view(np.int64)
        buckets += bucket_offsets
        counts += np.bincount(buckets, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)


def _bucket_distance(planes: Column) -> Column:
    """Sum the quartile distances for a block of buckets, given the high and low bit planes of each digest in turn."""
    high_diff = planes[0].bitwiseXOR(planes[2])
    low_diff = planes[1].bitwiseXOR(planes[3])
    outer_quartile_mask = bitwise_not(planes[0].bitwiseXOR(planes[1]))
    n_opposite = bit_count(
        high_diff.bitwiseAND(low_diff).bitwiseAND(outer_quartile_mask)
    )
    n_two_apart = bit_count(high_diff.bitwiseAND(bitwise_not(low_diff)))
    return (
        bit_count(low_diff)
        - n_opposite
        + 2 * n_two_apart
        + _OPPOSITE_PENALTY * n_opposite
    )
