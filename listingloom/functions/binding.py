"""Prevent Spark from evaluating an expensive expression more than once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions across CASE branches or array function calls.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def add_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a single-row generator to block predicate pushdown.

    Otherwise, a filter on a computed column is pushed below the projection, duplicating the column's
    expression for each reference. Select only the required columns first, as this also blocks column pruning.
    """
    return df.select(inline(array(struct(*df.columns))))
