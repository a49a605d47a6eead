"""Deduplication and join helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from listingloom.session import get_shuffle_partitions

_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")

MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row memory overhead in a join's hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the last row per key by ``order``, plus any ``totals`` aggregated over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    return _pick_row_per_key(rows, key, order, max_by, totals)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], *totals: Column
) -> DataFrame:
    """Like :func:`last_per_key`, but return the first row per key."""
    return _pick_row_per_key(rows, key, order, min_by, totals)


def _pick_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
    totals: Sequence[Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in key]
    aggregated = rows.groupBy(*key).agg(
        agg_fn(struct(*value_columns), struct(*order)).alias("_row"), *totals
    )
    return aggregated.select(
        *["_row.*" if name == "_row" else name for name in aggregated.columns]
    )


def deduplicate_locally(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, before a shuffle that would send all duplicates to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(list(key)).to_pandas().duplicated().to_numpy()
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one or a few rows per key, using null-safe equality.

    Hot keys are spread across tasks. When enabled, AQE skew join handling does this. It requires a
    fresh shuffle on both sides, which null-safe keys ensure even right after an aggregation.
    When it is disabled, as in stateful streams, the rows are salted and each lookup row is replicated
    once for every salt that its key actually uses.
    """
    conf = rows.sparkSession.conf
    if all(conf.get(name).lower() == "true" for name in _SKEW_SETTINGS):
        return join_null_safe(rows, lookup, key, how)
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", pmod(xxhash64("*"), lit(num_salts)))
    salted_lookup = join_null_safe(
        salted.select(*key, "_salt").distinct(), lookup, key, "inner"
    )
    return join_null_safe(salted, salted_lookup, [*key, "_salt"], how).drop("_salt")


def broadcast_if_small(table: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Broadcast a materialized table if its size, estimated from ``row_bytes``, is small; else joins shuffle it."""
    return (
        broadcast(table)
        if fits_broadcast(*measure_table_size(table, row_bytes))
        else table
    )


def measure_table_size(table: DataFrame, row_bytes: Column | int) -> tuple[int, int]:
    """Return the row count and the sum of ``row_bytes`` over all rows."""
    row_count, value_bytes = table.agg(count("*"), F.sum(lit(row_bytes))).head()
    return row_count, value_bytes or 0


def fits_broadcast(rows: int, value_bytes: int) -> bool:
    return rows * _ROW_OVERHEAD_BYTES + value_bytes <= MAX_BROADCAST_BYTES


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left or semi join on key columns with the same names on both sides."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
