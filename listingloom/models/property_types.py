"""Predict a listing's property type from the words in its description.

The model is naive Bayes, stored as a table of weights for each observed (word, type) pair and applied with a
join. Most words are uninformative and would only add noise, so each word is weighted by the probability that
its distribution over types differs from the class priors.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    ln,
    log1p,
    struct,
    tanh,
    when,
)

from listingloom.analytics.typed import current_listings
from listingloom.functions.text import distinct_words, is_filled, trimmed
from listingloom.models.features import is_in_last_month
from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize

# Bias token appended to every description. Its weights are the log class priors.
_ANY_TEXT = ""
# Number of pseudo-counts added to each word, distributed according to the class priors.
_SMOOTHING = 5.0
# Prior odds that a word is informative about the property type.
_MIN_INFORMATIVE_ODDS = 0.01
# Weights are fixed-point integers in this unit, so sums are order-independent and deterministic.
_WEIGHT_UNIT = 1e-6


def predict_types(records: DataFrame) -> DataFrame:
    """Train on labelled listings last seen before the final month and predict a type for all with a description."""
    split = (
        when(col("property_type").isNull(), "unlabelled")
        .when(is_in_last_month("seen_at", records), "held_out")
        .otherwise("train")
    )
    with_description = current_listings(records, "property_type", "description").filter(
        is_filled(trimmed("description"))
    )
    tokenized = with_description.withColumns(
        {"split": split, "words": distinct_words("description")}
    )
    listings = materialize(
        tokenized.select("listing_id", "property_type", "split", "words")
    )
    weights = materialize(fit(listings.filter(col("split") == "train")))
    return listings.drop("words").join(
        predict_most_likely_types(listings, weights), "listing_id", "left"
    )


def fit(training: DataFrame) -> DataFrame:
    """Compute the ``weight`` that each ``word`` adds to the score of each ``property_type`` it co-occurs with."""
    total = training.agg(F.count("*")).scalar()
    priors = (
        training.groupBy("property_type")
        .count()
        .select("property_type", (col("count") / total).alias("share"))
    )
    word_counts = (
        training.withColumn("word", explode("words"))
        .groupBy("word", "property_type")
        .count()
    )
    word_stats = materialize(
        join_lookup(word_counts, priors, ["property_type"], "inner")
    )

    count = col("count")
    pseudo_count = _SMOOTHING * col("share")
    log_marginal_likelihood = F.sum(
        _log_rising_factorial(pseudo_count, count)
    ) - _log_rising_factorial(lit(_SMOOTHING), F.sum(count))
    log_odds = (
        log(_MIN_INFORMATIVE_ODDS)
        + log_marginal_likelihood
        - F.sum(count * ln("share"))
    )
    informative_probs = word_stats.groupBy("word").agg(
        (0.5 + 0.5 * tanh(F.round(log_odds, 3) / 2)).alias("trust")
    )

    word_weight = col("trust") * log1p(count / pseudo_count)
    word_weights = join_lookup(word_stats, informative_probs, ["word"]).select(
        "word", "property_type", word_weight
    )
    weights = word_weights.union(
        priors.select(lit(_ANY_TEXT), "property_type", ln("share"))
    )
    fixed_point_weight = F.round(col("weight") / _WEIGHT_UNIT).cast("bigint")
    return weights.toDF("word", "property_type", "weight").withColumn(
        "weight", fixed_point_weight
    )


def predict_most_likely_types(listings: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``predicted_type`` for each ``listing_id`` from its ``words``. Ties go to the type that sorts last."""
    words = listings.select(
        "listing_id", explode(array_append("words", _ANY_TEXT)).alias("word")
    )
    return (
        join_lookup(words, weights, ["word"], "inner")
        .groupBy("listing_id", "property_type")
        .agg(F.sum("weight").alias("score"))
        .groupBy("listing_id")
        .agg(
            F.max(struct("score", "property_type"))["property_type"].alias(
                "predicted_type"
            )
        )
    )


def _log_rising_factorial(start: Column, n_terms: Column) -> Column:
    """Approximate log(start * (start + 1) * ... * (start + n_terms - 1)) using Stirling's series."""

    def log_gamma(x: Column) -> Column:
        return (x + 0.5) * log1p(x) - x + 1 / (12 * (x + 1)) - ln(x)

    return log_gamma(start + n_terms) - log_gamma(start)
