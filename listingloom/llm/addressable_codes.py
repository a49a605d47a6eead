"""Directly addressable codes (DACs): variable-length integer encoding with random access.

Based on Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes" (2013).
Level 0 stores the low-order bits of every value, and each subsequent level stores the next bits of the values
that need them. A continuation bitmap marks those values, and the rank of a value's bit (the number of set bits
before it) is its index in the next level. A rank directory answers each rank query in two small reads.
All numbers are little-endian:

    levels (u8) | per level: width (u8), count (u32) | per level: chunks, bitmap, rank directory (u32 each)

The last level has no bitmap or rank directory.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LEVEL_FORMAT = "<BI"
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_RANK_BYTES = 4


class _Level(NamedTuple):
    """Level metadata: chunk width, chunk count, and byte offsets of the chunks, bitmap and rank directory."""

    width: int
    count: int
    chunks: int
    bitmap: int
    ranks: int


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers using the chunk widths that minimize the encoded size."""
    values = values.astype("<u4")
    widths = find_optimal_widths(values)
    header, body = [bytes([len(widths)])], []
    for level, width in enumerate(widths, start=1):
        header.append(struct.pack(_LEVEL_FORMAT, width, len(values)))
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little"
        )
        body.append(np.packbits(bits, bitorder="little"))
        if level < len(widths):
            values = values >> width
            has_more = np.pad(values > 0, (0, -len(values) % _BLOCK_BITS))
            popcounts = np.count_nonzero(has_more.reshape(-1, _BLOCK_BITS), axis=1)
            body += [
                np.packbits(has_more, bitorder="little"),
                (np.cumsum(popcounts) - popcounts).astype("<u4"),
            ]
            values = values.compress(has_more[: len(values)])
    return b"".join([*header, *(part.tobytes() for part in body)])


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize total bits, using dynamic programming over each level's start bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    flag_bits = 1 + 8 * _RANK_BYTES / _BLOCK_BITS
    best: dict[int, tuple[float, tuple[int, ...]]] = {max_bits: (0, ())}
    for start in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 2**start) if start else len(values)
        best[start] = min(
            (
                count * (end - start + flag_bits * (end < max_bits)) + best[end][0],
                (end - start, *best[end][1]),
            )
            for end in range(start + 1, max_bits + 1)
        )
    return best[0][1]


class CodeReader:
    """Decode DAC values through a ``read(size, offset)`` callable, such as a file's ``read_at``."""

    def __init__(self, read: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read = read
        header = read(read(1, offset)[0] * struct.calcsize(_LEVEL_FORMAT), offset + 1)
        offset += 1 + len(header)
        self._levels = []
        for width, count in struct.iter_unpack(_LEVEL_FORMAT, header):
            bitmap_offset = offset + -(-count * width // 8)
            n_blocks = -(-count // _BLOCK_BITS)
            self._levels.append(
                _Level(
                    width,
                    count,
                    offset,
                    bitmap_offset,
                    bitmap_offset + n_blocks * _BLOCK_BYTES,
                )
            )
            offset = bitmap_offset + n_blocks * (_BLOCK_BYTES + _RANK_BYTES)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        """Decode the value at index ``place``, using at most three reads of up to 64 bytes each per level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = shift = 0
        for level in self._levels:
            value |= self._bits(level.chunks, place * level.width, level.width) << shift
            if level is self._levels[-1]:
                break
            block, bit_offset = divmod(place, _BLOCK_BITS)
            flags = self._bits(level.bitmap, block * _BLOCK_BITS, bit_offset + 1)
            if not flags >> bit_offset:
                break
            place = (
                self._bits(level.ranks + block * _RANK_BYTES, 0, 8 * _RANK_BYTES)
                + flags.bit_count()
                - 1
            )
            shift += level.width
        return value

    def values(self) -> np.ndarray:
        """Decode all values, working from the last level to the first."""
        values = self._chunks(self._levels[-1])
        for level in reversed(self._levels[:-1]):
            bitmap = np.frombuffer(
                self._read(level.ranks - level.bitmap, level.bitmap), np.uint8
            )
            high_bits, values = values, self._chunks(level)
            values[
                np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
            ] |= (high_bits << level.width)
        return values

    def _bits(self, offset: int, start_bit: int, n_bits: int) -> int:
        byte_offset, bit_offset = divmod(start_bit, 8)
        data = self._read(-(-(bit_offset + n_bits) // 8), offset + byte_offset)
        return int.from_bytes(data, "little") >> bit_offset & (2**n_bits - 1)

    def _chunks(self, level: _Level) -> np.ndarray:
        """Unpack a level's chunks using strided views.

        Eight chunks occupy exactly ``width`` bytes, so every eighth chunk has the same bit offset.
        """
        n_groups = -(-level.count // 8)
        data = self._read(level.bitmap - level.chunks, level.chunks) + bytes(
            level.width + 8
        )
        chunks = np.empty((n_groups, 8), "<u4")
        for chunk_index in range(8):
            byte_offset, bit_offset = divmod(chunk_index * level.width, 8)
            words = np.ndarray(n_groups, "<u8", data, byte_offset, (level.width,))
            chunks[:, chunk_index] = words >> bit_offset & (2**level.width - 1)
        return chunks.ravel()[: level.count]
