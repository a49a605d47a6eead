"""Bitmap pre-filter that avoids shuffling wide rows when the other side of a join is too large to broadcast.

That side's integer join keys are mapped into a bounded-size bitmap, which is broadcast instead. A row whose bit
is unset cannot match and is filtered out during the scan. As with a Bloom filter, collisions cause some false
positives, so the remaining rows still need the exact join.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
)

from listingloom.operators.keys import MAX_BROADCAST_BYTES

# Each Spark bitmap holds 2 ** 15 bits.
_BITMAP_SHIFT = 15
SIEVE_BITMAPS = 8 * MAX_BROADCAST_BYTES >> _BITMAP_SHIFT


def fits_sieve(num_keys: int) -> bool:
    """Return whether a filter with ``num_keys`` hashed keys still rejects over a third of non-matching rows."""
    return num_keys <= SIEVE_BITMAPS << _BITMAP_SHIFT


def build_sieve(keys: DataFrame, number: Column) -> DataFrame:
    """Build at most ``SIEVE_BITMAPS`` bitmaps, setting a bit for each integer key in ``number``."""
    return keys.groupBy(_bitmap_index(number).alias("page")).agg(
        bitmap_construct_agg(_bit_position(number)).alias("bits")
    )


def filter_by_bitmap(
    rows: DataFrame, number: Column, bitmaps: DataFrame, passing: bool = True
) -> DataFrame:
    """Return the rows whose key ``number`` may be in ``bitmaps``, or all other rows if ``passing`` is false."""
    key_col, page_col, bits_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("number", "page", "bits")
    )
    bit = _bit_position(col(key_col))
    byte = conv(
        F.hex(substring(bits_col, shiftright(bit, 3).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_set = (_bitmap_index(col(key_col)) == col(page_col)) & (
        getbit(byte, bit % 8) == 1
    )
    join_type = "left_semi" if passing else "left_anti"
    return (
        rows.withColumn(key_col, number)
        .join(broadcast(bitmaps.toDF(page_col, bits_col)), is_set, join_type)
        .drop(key_col)
    )


def _bitmap_index(number: Column) -> Column:
    return pmod(shiftright(number, _BITMAP_SHIFT), lit(SIEVE_BITMAPS))


def _bit_position(number: Column) -> Column:
    return pmod(number, lit(2**_BITMAP_SHIFT))
