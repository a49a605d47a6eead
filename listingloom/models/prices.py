"""A hedonic price model: log price as a sum of location, type, size, floor and time effects.

Every category seen in training has an effect. Frequent effects are fitted jointly by ridge regression. The long
tail of rare effects is fitted to the regression residuals, stored as a lookup table and applied with a join.
"""

from __future__ import annotations

from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    exp,
    explode,
    greatest,
    least,
    lit,
    ln,
    percentile_approx,
    size,
    unix_seconds,
    when,
)

from listingloom.analytics.typed import priced_listings
from listingloom.models.features import (
    get_most_frequent,
    is_in_last_month,
    build_count_vectorizer,
)
from listingloom.operators.keys import join_lookup
from listingloom.storage import Folder, materialize, staged

# Within each column group, every distinct combination of values gets its own effect.
_EFFECTS = (
    ("deal",),
    ("property_type",),
    ("deal", "property_type"),
    ("city",),
    ("deal", "city"),
    ("district",),
    ("metro",),
    ("rooms",),
    ("storey",),
)
# Small enough for the normal equation solver, which needs only one pass over the training rows.
_MAX_JOINT_EFFECTS = 2000
_RARE_EFFECT_PASSES = 4
_RARE_EFFECT_SCHEMA = "effect string, shift double"
_RIDGE_PENALTY = 1e-3
# A training price off from the first fit by more than this factor is treated as a typo and downweighted in the refit.
_OUTLIER_FACTOR = 3
_OUTLIER_WEIGHT = 1e-3
_MAX_LOG_AMOUNT = log(1e12)


def estimate_prices(records: DataFrame, model_folder: Folder) -> DataFrame:
    """Train on listings last seen before the final month, save the model, and score all listings with the saved model."""
    listings = materialize(
        build_listing_features(records).withColumn(
            "held_out", is_in_last_month("seen_at", records)
        )
    )
    training = listings.filter(~col("held_out"))
    if training.isEmpty():
        scored = listings.withColumn("predicted_amount", lit(None).cast("double"))
    else:
        with staged(model_folder) as staging:
            model = fit(training)
            model.save((staging / "regression").path)
            fit_rare_effects(training, model).write.parquet((staging / "tail").path)
        scored = score(listings, model_folder)
    return scored.select("listing_id", "deal", "amount", "held_out", "predicted_amount")


def build_listing_features(records: DataFrame) -> DataFrame:
    """Build the model features for each priced listing. No feature is derived from a price, an id or a URL."""
    storey = when(col("floor") == 1, "ground").when(
        col("floor") == col("floors"), "top"
    )
    listings = priced_listings(
        records,
        "property_type",
        "city",
        "district",
        "metro",
        "rooms",
        "floor",
        "floors",
    )
    return listings.withColumn("storey", storey).select(
        "listing_id",
        "seen_at",
        "deal",
        "amount",
        array(*[_effect_key(columns) for columns in _EFFECTS]).alias("effects"),
        ln("area_m2").alias("log_area"),
        (unix_seconds("seen_at") / (365.25 * 86400)).alias("years"),
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the regression on :func:`build_listing_features` rows, then refit with the first fit's outliers downweighted."""
    encoders = [
        build_count_vectorizer(
            get_most_frequent(training, explode("effects"), _MAX_JOINT_EFFECTS),
            "effects",
            "effect_flags",
        ),
        VectorAssembler(
            inputCols=["effect_flags", "log_area", "years"], outputCol="features"
        ),
    ]
    examples = (
        PipelineModel(encoders)
        .transform(training)
        .select("features", ln("amount").alias("label"))
    )
    regression = LinearRegression(
        solver="normal",
        regParam=_RIDGE_PENALTY,
        standardization=False,
        weightCol="weight",
    )
    initial_predictions = regression.fit(
        examples.withColumn("weight", lit(1.0))
    ).transform(examples)
    is_outlier = F.abs(col("label") - col("prediction")) > log(_OUTLIER_FACTOR)
    weighted = initial_predictions.select(
        "features",
        "label",
        when(is_outlier, _OUTLIER_WEIGHT).otherwise(1.0).alias("weight"),
    )
    return PipelineModel([*encoders, regression.fit(weighted)])


def fit_rare_effects(training: DataFrame, model: PipelineModel) -> DataFrame:
    """Estimate the log price ``shift`` for each ``effect`` outside the regression's vocabulary.

    Each iteration splits a listing's residual evenly across its rare effects, then updates each effect by the
    median of its shares. The median is robust to mistyped prices.
    """
    rare_effects = F.filter(
        "effects", lambda effect: ~effect.isin(model.stages[0].vocabulary)
    ).alias("effects")
    residual = (ln("amount") - col("prediction")).alias("residual")
    residuals = materialize(
        model.transform(training)
        .select("listing_id", rare_effects, residual)
        .filter(size("effects") > 0)
    )
    effect_shifts = training.sparkSession.createDataFrame([], _RARE_EFFECT_SCHEMA)
    for _ in range(0 if residuals.isEmpty() else _RARE_EFFECT_PASSES):
        share = ((col("residual") - col("shift")) / size("effects")).alias("share")
        shares = _with_rare_effect_shift(residuals, effect_shifts).select(
            explode("effects").alias("effect"), share
        )
        updates = shares.groupBy("effect").agg(percentile_approx("share", 0.5))
        effect_shifts = materialize(
            effect_shifts.union(updates)
            .groupBy("effect")
            .agg(F.sum("shift").alias("shift"))
        )
    return effect_shifts


def score(listings: DataFrame, model_folder: Folder) -> DataFrame:
    """Add ``predicted_amount`` to :func:`build_listing_features` rows, clipped to the valid price range."""
    effect_shifts = listings.sparkSession.read.schema(_RARE_EFFECT_SCHEMA).parquet(
        (model_folder / "tail").path
    )
    predictions = PipelineModel.load((model_folder / "regression").path).transform(
        _with_rare_effect_shift(listings, effect_shifts)
    )
    log_amount = least(
        greatest(col("prediction") + col("shift"), lit(0.0)), lit(_MAX_LOG_AMOUNT)
    )
    return predictions.select(
        *listings.columns, exp(log_amount).alias("predicted_amount")
    )


def _with_rare_effect_shift(listings: DataFrame, effect_shifts: DataFrame) -> DataFrame:
    """Add the total ``shift`` of each listing's rare effects."""
    matched_effects = join_lookup(
        listings.select("listing_id", explode("effects").alias("effect")),
        effect_shifts,
        ["effect"],
        "inner",
    )
    listing_shifts = matched_effects.groupBy("listing_id").agg(
        F.sum("shift").alias("shift")
    )
    return listings.join(listing_shifts, "listing_id", "left").fillna({"shift": 0.0})


def _effect_key(columns: tuple[str, ...]) -> Column:
    return concat_ws("|", *[concat_ws("=", lit(name), name) for name in columns])
