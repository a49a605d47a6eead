"""Shared model helpers: the holdout month and deterministic vocabularies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from listingloom.functions.times import utc_month


def is_in_last_month(timestamp_col: str, df: DataFrame) -> Column:
    """Return whether a row's ``timestamp_col`` falls in the latest UTC month of that column in ``df``."""
    return utc_month(timestamp_col) == df.agg(utc_month(F.max(timestamp_col))).scalar()


def get_most_frequent(df: DataFrame, value: Column, limit: int) -> dict[str, int]:
    """Return the ``limit`` most frequent values and their counts, breaking ties by value for determinism."""
    value_counts = df.select(value.alias("value")).groupBy("value").count()
    return dict(value_counts.orderBy(desc("count"), "value").take(limit))


def build_count_vectorizer(
    vocabulary: Iterable[str], input_col: str, output_col: str
) -> CountVectorizerModel:
    """Build a count vectorizer from a possibly empty vocabulary. Out-of-vocabulary terms are ignored."""
    return CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], input_col, output_col
    )
