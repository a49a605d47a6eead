"""Store a corpus as a single stream of token ids in binary files, with random access to any token.

Each task writes one file. Sorted by name, the files hold the documents in ascending ``doc_id`` order. A file
is a sequence of segments, each containing whole documents, with this little-endian layout:

    "DAC1" | document count (u32) | code bytes (u64) | per document: id (i64), id is null (u8), token count (u32) | codes

The ``segments`` Parquet table next to the files indexes each segment's file offset and stream position.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from listingloom.llm.addressable_codes import CodeReader, encode
from listingloom.llm.batches import (
    TextFunction,
    to_binary_array,
    flat_view,
    lengths_to_offsets,
    iter_row_chunks,
)
from listingloom.llm.encoding import ID_TYPE, Encoder, cache_per_worker
from listingloom.llm.tables import text_or_empty
from listingloom.operators.sliced_window import with_exclusive_prefix_sum
from listingloom.session import get_shuffle_partitions
from listingloom.storage import (
    Folder,
    materialize,
    resolve_task_filesystem,
    staged,
    task_file,
    work_folder,
)

SEGMENT_TEXT_BYTES = 2 * 2**20

_MAGIC = b"DAC1"
_HEADER_FORMAT = "<4sIQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
# The range join between positions and segments uses buckets of 2**_POSITION_BUCKET_BITS tokens.
_POSITION_BUCKET_BITS = 18


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = SEGMENT_TEXT_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and publish the files to ``folder`` atomically.

    A null or empty text encodes to just ``end_id``, and a very long text gets its own segment. Null ids sort
    first, rows with the same id are ordered by text hash, and duplicate rows are preserved. Empty input
    produces no token files. Extra columns are ignored.
    """
    encoder = cache_per_worker(docs.sparkSession, tokenizer_path, Encoder)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # The last two keys mitigate skew by spreading rows with the same id, even exact duplicates, across tasks.
    sort_keys = ("doc_id", xxhash64("text"), "origin")
    sorted_texts = (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with staged(folder) as staging:
        with work_folder(staging) as attempts:
            segments_of = partial(_encode_segments, encoder, end_id, segment_bytes)
            write_partition = partial(
                _write_file, staging.path, attempts.name, segments_of
            )
            segments = materialize(
                sorted_texts.mapInArrow(
                    write_partition, "file string, offset bigint, n_tokens bigint"
                )
            )
        with_exclusive_prefix_sum(
            segments, ["file", "offset"], "start", col("n_tokens")
        ).write.parquet((staging / "segments").path)


def read_token_files(folder: Folder) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` position in the stream, and ``ids`` as 32-bit integers."""
    segments = _read_segments(folder).repartition(
        get_shuffle_partitions(folder.spark), "start"
    )
    return segments.mapInArrow(
        partial(_read_documents, folder.path), "doc_id bigint, start bigint, ids binary"
    )


def tokens_at(folder: Folder, positions: DataFrame) -> DataFrame:
    """Look up the ``token_id`` at each distinct stream ``position``, dropping null and out-of-range positions."""
    position = col("position")
    start = col("start")
    end = col("start") + col("n_tokens")
    to_bucket = partial(shiftright, numBits=_POSITION_BUCKET_BITS)
    segments = _read_segments(folder).withColumn(
        "stretch", explode(sequence(to_bucket(start), to_bucket(end - 1)))
    )
    return (
        positions.select(position.cast("bigint"))
        .distinct()
        .join(
            segments,
            (to_bucket(position) == col("stretch")) & position.between(start, end - 1),
        )
        .sortWithinPartitions("position")
        .select("file", "offset", "start", "position")
        .mapInArrow(
            partial(_read_tokens, folder.path), "position bigint, token_id bigint"
        )
    )


def _read_segments(folder: Folder) -> DataFrame:
    schema = "file string, offset bigint, n_tokens bigint, start bigint"
    return folder.spark.read.schema(schema).parquet((folder / "segments").path)


def _encode_segments(
    encoder: TextFunction, end_id: int, max_bytes: int, batch: pa.RecordBatch
) -> Iterator[tuple[bytes, int]]:
    """Encode a batch of documents, yielding each serialized segment and its token count."""
    for chunk in iter_row_chunks(batch["text"], max_bytes):
        token_ids, offsets = flat_view(encoder(batch["text"][chunk]), ID_TYPE)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_ids = batch["doc_id"][chunk]
        documents = np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets) + 1],
            dtype=_DOCUMENT_DTYPE,
        )
        codes = encode(token_ids)
        yield struct.pack(
            _HEADER_FORMAT, _MAGIC, len(documents), len(codes)
        ) + documents.tobytes() + codes, len(token_ids)


def _write_file(
    uri: str, attempts: str, segments_of: partial, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a task's file and yield its segment index. The file is renamed on completion; retries are idempotent."""
    segments = chain.from_iterable(map(segments_of, batches))
    if (first_segment := next(segments, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.dac"
    index_rows = []
    with task_file(uri, attempts, file_name) as stream:
        for content, n_tokens in chain([first_segment], segments):
            index_rows.append(
                {"file": file_name, "offset": stream.tell(), "n_tokens": n_tokens}
            )
            stream.write(content)
    yield pa.RecordBatch.from_pylist(index_rows)


def _read_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_task_filesystem(uri)
    for segment in _rows(batches):
        with filesystem.open_input_file(f"{folder}/{segment['file']}") as file:
            n_docs, reader = _open_segment(file, segment["offset"])
            metadata_bytes = file.read_at(
                n_docs * _DOCUMENT_DTYPE.itemsize, segment["offset"] + _HEADER_BYTES
            )
            token_ids = reader.values()
        documents = np.frombuffer(metadata_bytes, _DOCUMENT_DTYPE)
        offsets = lengths_to_offsets(documents["n_tokens"])
        doc_ids = pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())
        starts = segment["start"] + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "ids": to_binary_array(token_ids, offsets),
            }
        )


def _read_tokens(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_task_filesystem(uri)
    for (file_name, offset, start), requests in groupby(
        _rows(batches), itemgetter("file", "offset", "start")
    ):
        positions = [request["position"] for request in requests]
        with filesystem.open_input_file(f"{folder}/{file_name}") as file:
            _, reader = _open_segment(file, offset)
            yield pa.record_batch(
                {
                    "position": positions,
                    "token_id": [reader[position - start] for position in positions],
                }
            )


def _open_segment(file: pa.NativeFile, offset: int) -> tuple[int, CodeReader]:
    """Validate a segment's header and return its document count and a reader for its codes."""
    magic, n_docs, _ = struct.unpack(
        _HEADER_FORMAT, file.read_at(_HEADER_BYTES, offset)
    )
    if magic != _MAGIC:
        raise ValueError(f"No segment of token ids starts at byte {offset}.")
    return n_docs, CodeReader(
        file.read_at, offset + _HEADER_BYTES + n_docs * _DOCUMENT_DTYPE.itemsize
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
