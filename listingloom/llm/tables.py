"""Read the corpus tables and join per-text results back to their documents."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, sha2, unhex, xxhash64

from listingloom.operators.keys import fits_broadcast, join_lookup, measure_table_size
from listingloom.operators.sieve import build_sieve, fits_sieve, filter_by_bitmap
from listingloom.sources.tables import table_path
from listingloom.storage import materialize

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory), selecting only the columns in its declared schema."""
    columns = [field.split()[0] for field in CORPUS_SCHEMAS[name].split(",")]
    return (
        spark.read.schema(CORPUS_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .select(columns)
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def content_id() -> Column:
    """Return the SHA-256 of ``text``, so that exact duplicates share an id."""
    return unhex(sha2(text_or_empty(), 256))


def make_temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def attach_lookup_column(
    docs: DataFrame, key: Column, lookup: DataFrame, name: str
) -> DataFrame:
    """Left join a (key, value) lookup table on ``key`` and add the value as column ``name``, or null if unmatched."""
    key_col = make_temp_column_name()
    return join_lookup(
        docs.withColumn(key_col, key).drop(name), lookup.toDF(key_col, name), [key_col]
    ).drop(key_col)


class JoinSides(NamedTuple):
    """Join inputs: ``candidates`` must be joined to ``table``, while ``others`` are known to have no match."""

    candidates: DataFrame
    others: DataFrame
    table: DataFrame


def prepare_join_sides(
    docs: DataFrame, key: Column, lookup: DataFrame, row_bytes: Column | int
) -> JoinSides:
    """Prepare a join to a materialized lookup table that minimizes how many texts are shuffled.

    ``key`` is matched to the table's first column and must have the same type. A small table, as estimated from
    ``row_bytes``, is broadcast. For a larger one, documents are prefiltered with a bitmap of its keys, and only those
    that pass are shuffled. If the table has too many keys for a bitmap, all documents are shuffled.
    """
    n_rows, value_bytes = measure_table_size(lookup, row_bytes)
    if fits_broadcast(n_rows, value_bytes):
        return JoinSides(docs, docs.filter(lit(False)), broadcast(lookup))
    if not fits_sieve(n_rows):
        return JoinSides(docs, docs.filter(lit(False)), lookup)
    bitmap = materialize(build_sieve(lookup, xxhash64(lookup[0])))
    key_hash = xxhash64(key)
    return JoinSides(
        filter_by_bitmap(docs, key_hash, bitmap),
        filter_by_bitmap(docs, key_hash, bitmap, passing=False),
        lookup,
    )


def having_key(
    docs: DataFrame, key: Column, keys: DataFrame, key_bytes: int
) -> DataFrame:
    """Semi-join ``docs`` on ``key`` to the materialized one-column table ``keys``; ``key_bytes`` is the key size."""
    sides = prepare_join_sides(docs, key, keys, key_bytes)
    return _filter_by_key(sides.candidates, key, sides.table, "left_semi")


def lacking_key(
    docs: DataFrame, key: Column, keys: DataFrame, key_bytes: int
) -> DataFrame:
    """Anti-join ``docs`` on ``key`` to the materialized one-column table ``keys``; ``key_bytes`` is the key size."""
    sides = prepare_join_sides(docs, key, keys, key_bytes)
    return _filter_by_key(sides.candidates, key, sides.table, "left_anti").union(
        sides.others
    )


def _filter_by_key(
    docs: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    left_key = make_temp_column_name()
    right_key = make_temp_column_name()
    return (
        docs.withColumn(left_key, key)
        .join(keys.toDF(right_key), col(left_key).eqNullSafe(col(right_key)), how)
        .drop(left_key)
    )
