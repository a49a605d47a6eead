"""Train a classifier on manually labelled pairs to predict whether two listings advertise the same property."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from listingloom.analytics.typed import current_listings
from listingloom.functions.text import distinct_words, null_if_empty
from listingloom.functions.values import phone_numbers
from listingloom.models.features import is_in_last_month
from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize

_EXACT_MATCH_FIELDS = (
    "city",
    "district",
    "address",
    "deal",
    "property_type",
    "rooms",
    "floor",
    "floors",
    "contact_name",
)
_NUMERIC_FIELDS = ("area_m2", "amount")
_SET_FIELDS = ("words", "numbers")
# Two numbers that differ by this fraction of the larger one have a similarity of 1/e (about 0.37).
_SIMILARITY_SCALE = 0.05
_RIDGE_PENALTY = 0.01


def score_pairs(verdicts: DataFrame, records: DataFrame) -> DataFrame:
    """Score every labelled pair of known listings from 0 to 1, fitting only on the training split."""
    pairs = materialize(build_pair_features(split_verdicts(verdicts), records))
    examples = pairs.withColumn("features", array_to_vector(col("likeness")))
    training = examples.filter(col("split") == "train")
    if training.select("same_property").distinct().count() < 2:
        scored = pairs.withColumn("score", lit(None).cast("double"))
    else:
        model = LogisticRegression(
            labelCol="same_property", regParam=_RIDGE_PENALTY, tol=1e-5
        ).fit(training)
        scored = model.transform(examples).withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    return scored.select(
        "pair_id", "listing_a", "listing_b", "same_property", "split", "score"
    )


def split_verdicts(verdicts: DataFrame) -> DataFrame:
    """Add the ``split`` column. To prevent leakage, hold out all verdicts for any pair reviewed in the final month."""
    with_pair_key = verdicts.withColumn(
        "pair", sort_array(array("listing_a", "listing_b"))
    )
    last_month_verdicts = with_pair_key.filter(
        is_in_last_month("reviewed_at", verdicts)
    )
    recent_pairs = last_month_verdicts.select(
        "pair", lit(True).alias("recent")
    ).distinct()
    split = when(
        col("same_property").isin(0, 1),
        when(col("recent"), "held_out").otherwise("train"),
    )
    return join_lookup(with_pair_key, recent_pairs, ["pair"]).select(
        *verdicts.columns, split.otherwise("undecided").alias("split")
    )


def build_pair_features(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``likeness``, an array of symmetric similarity features comparing the two listings' current records."""
    listings = current_listings(
        records, *_EXACT_MATCH_FIELDS, *_NUMERIC_FIELDS, "description", "phone"
    ).withColumns(
        {
            "contact_name": null_if_empty("contact_name"),
            "words": distinct_words("description"),
            "numbers": phone_numbers(col("phone")),
        }
    )
    attributes = materialize(
        listings.select(
            "listing_id",
            struct(*_EXACT_MATCH_FIELDS, *_NUMERIC_FIELDS, *_SET_FIELDS).alias(
                "traits"
            ),
        )
    )
    enriched_pairs = pairs
    for side in ("a", "b"):
        enriched_pairs = join_lookup(
            enriched_pairs,
            attributes.toDF(f"listing_{side}", side),
            [f"listing_{side}"],
            "inner",
        )
    a, b = col("a"), col("b")
    similarities = [
        *[2 * (a[name] == b[name]).cast("double") - 1 for name in _EXACT_MATCH_FIELDS],
        *[
            _numeric_similarity(a[name].cast("double"), b[name].cast("double"))
            for name in _NUMERIC_FIELDS
        ],
        *[_jaccard_similarity(a[name], b[name]) for name in _SET_FIELDS],
    ]
    features = array(*[coalesce(similarity, lit(0.0)) for similarity in similarities])
    return enriched_pairs.select(*pairs.columns, features.alias("likeness"))


def _numeric_similarity(left: Column, right: Column) -> Column:
    return exp(
        -try_divide(F.abs(left - right), greatest(left, right)) / _SIMILARITY_SCALE
    )


def _jaccard_similarity(left: Column, right: Column) -> Column:
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
