"""Split a Python task's rows into small chunks, since rows use far more memory as Python objects than in Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20
# Approximate Python object overhead per value, so that empty values also count toward the chunk size.
VALUE_OVERHEAD_BYTES = 128

_Row = TypeVar("_Row")


def chunk_rows(
    rows: Iterable[_Row], size_of: Callable[[_Row], int]
) -> Iterator[list[_Row]]:
    """Yield chunks of rows in order, ending each chunk once its size reaches or exceeds ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += size_of(row) + VALUE_OVERHEAD_BYTES
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty, zero-copy slices of each batch, chunked by the byte size of a binary ``column``."""
    for batch in batches:
        start = 0
        for lengths in chunk_rows(
            pc.binary_length(batch[column]).to_pylist(), lambda length: length or 0
        ):
            yield batch.slice(start, len(lengths))
            start += len(lengths)
