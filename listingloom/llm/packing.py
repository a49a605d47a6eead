"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, which alone determines the packing plan (``configurations``). The plan
reserves ranges of slots for each length, and each piece is assigned a slot by its rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from listingloom.llm.configurations import Configuration, plan_sequences
from listingloom.llm.encoding import ID_BYTES, count_token_ids, token_ids
from listingloom.operators.keys import broadcast_if_small
from listingloom.session import get_shuffle_partitions
from listingloom.storage import materialize, repartition_if_small

_RUN_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_token_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``.
    Null or empty text yields a single one-token piece. Duplicate rows and null IDs are included, and other
    columns are ignored.
    """
    ids = token_ids(docs.sparkSession, tokenizer_path, eos_id)
    piece_indices = sequence(
        lit(0), floor((count_token_ids("ids") - 1) / capacity).cast("int")
    )
    start = col("piece").cast("bigint") * capacity
    return (
        repartition_if_small(docs.select("doc_id", "text"))
        .select("doc_id", ids.alias("ids"))
        .withColumn("piece", explode(piece_indices))
        .withColumn(
            "ids",
            substring("ids", (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES),
        )
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            count_token_ids("ids").alias("length"),
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, aiming for the fewest sequences.

    Each ``length`` must be between 1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced
    and all others are preserved. Pieces of equal length are interchangeable and are assigned slots in input order
    within each salt bucket. Duplicate rows each get their own slot. Empty input returns no rows.
    """
    row_struct = struct("*").alias("row")
    indexed = pieces.drop("sequence_id", "offset").select(
        row_struct, "length", monotonically_increasing_id()
    )
    materialized = materialize(indexed.toDF("row", "length", "number"))
    # Salt the ranking window with "lane" to avoid skew, since one length may account for a large share of the pieces.
    salted = materialized.withColumn(
        "lane",
        pmod(xxhash64("number"), lit(get_shuffle_partitions(pieces.sparkSession))),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("number")
    )
    ranked = salted.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )

    placements = pieces.sparkSession.createDataFrame(
        _build_placement_table(
            plan_sequences(_compute_length_histogram(materialized, capacity))
        )
    )
    slot = col("rank") - col("first_rank")
    return (
        ranked.join(broadcast_if_small(placements, 8 * len(_RUN_FIELDS)), "length")
        .filter((slot >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (col("first_sequence") + floor(slot / col("copies"))).alias("sequence_id"),
            (col("first_offset") + slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    """Count the pieces of each length up to ``capacity``."""
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    lengths, counts = pieces.groupBy(length).count().toArrow().columns
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[lengths.to_numpy()] = counts.to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _build_placement_table(plan: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and length, with its rank range and its starting sequence ID and offset."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for configuration, count in plan.items():
        offset = 0
        for length, copies in configuration:
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * copies,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * copies
            offset += length * copies
        sequence_id += count
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(_RUN_FIELDS)).T),
        _RUN_FIELDS,
    )
