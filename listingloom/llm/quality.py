"""Score document quality with boosted trees trained on text statistics.

Executors compute features for a bounded sample of labeled documents, and the trees are fitted to that small feature
matrix. The model is only a few kilobytes and is serialized with each task, so scoring needs no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from listingloom.llm.batches import to_list_array, map_text
from listingloom.llm.boosted_trees import BoostingConfig, Forest, fit_forest
from listingloom.llm.text_statistics import STATISTICS, compute_text_statistics
from listingloom.operators.keys import broadcast_if_small
from listingloom.storage import materialize, repartition_if_small

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.7
DEFAULT_BOOSTING = BoostingConfig()
_CHUNK_BYTES = 2**19


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = DEFAULT_BOOSTING,
) -> Forest:
    """Train a model to predict ``labels.quality`` (1 for good, 0 for bad) from at most ``max_rows`` documents.

    Documents are sampled by a hash of their ids. Labels with a null id or any other quality value are ignored.
    Multiple labels for an id are resolved by majority vote, and ties are dropped. Duplicate documents count once.
    With no usable labels, the model scores every text 0.9, so nothing is filtered out.
    """
    votes = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
    )
    valid_labels = materialize(
        votes.filter(col("vote") != 0.5).join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    sampled_labels = valid_labels.filter(sample_key * valid_labels.count() < max_rows)

    labeled = repartition_if_small(docs.select("doc_id", "text")).join(
        broadcast_if_small(sampled_labels, 16), "doc_id"
    )
    statistics = map_text(_compute_statistics_array, "array<double>", _CHUNK_BYTES)
    examples = labeled.select(
        "doc_id", (col("vote") > 0.5).alias("good"), statistics.alias("statistics")
    )
    sample = (
        examples.distinct()
        .orderBy(sample_key, "doc_id", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_forest(features, sample["good"].to_numpy(), config)


def quality_score(model: Forest) -> Column:
    """Return the probability that a document is good, based only on its full ``text``. Null is scored as empty."""
    return map_text(
        lambda texts: pa.array(model.probabilities(compute_text_statistics(texts))),
        "double",
        _CHUNK_BYTES,
    )


def score_documents(docs: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including duplicates and null ids."""
    return repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id", quality_score(model).alias("score")
    )


def filter_by_quality_score(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, keeping all columns."""
    return repartition_if_small(docs).filter(quality_score(model) >= min_score)


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    return to_list_array(
        compute_text_statistics(texts).ravel(),
        np.arange(len(texts) + 1) * len(STATISTICS),
    )
