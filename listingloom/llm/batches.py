"""Apply NumPy functions to a text column in size-limited Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 2 * 2**20

# Takes a chunk of texts and returns one value per text.
TextFunction = Callable[[pa.Array], pa.Array]


def map_text(
    func: TextFunction,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    text: Column | str = "text",
) -> Column:
    """Apply ``func`` to a text column in chunks of whole rows, treating nulls as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_chunks(texts, chunk_bytes):
                yield func(texts[row_slice].cast(pa.string()))
            # Workers are reused across tasks, so Arrow would otherwise retain freed memory during later stages.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call when filtering on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(
        coalesce(text, lit(""))
    )


def iter_row_chunks(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of up to ``max_bytes`` of a string or binary array. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def flat_view(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a string or binary array's data, and the row offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    is_large = values.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        values.offset :
    ][: len(values) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]).astype(np.int64) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and row offsets. The inverse of :func:`flat_view`."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat data and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(data))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace, returning the flattened words and row offsets."""
    return flatten_nonempty_parts(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_nonempty_parts(
    parts: pa.ListArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Flatten the unsliced output of a split into dictionary-encoded non-empty strings and row offsets."""
    strings = parts.flatten()
    is_nonempty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.dictionary_encode().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )
