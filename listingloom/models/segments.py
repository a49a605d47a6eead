"""Cluster the listings for sale by size and price level."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    floor,
    hypot,
    lit,
    ln,
    stddev_pop,
    struct,
    transform,
)

from listingloom.analytics.typed import priced_listings
from listingloom.storage import materialize

_FEATURE_COLUMNS = ("log_area", "log_per_m2")
_CELLS_PER_STDDEV = 32
# K-means initialization depends on partitioning and row order, so both are fixed along with the seed.
_CELL_PARTITIONS = 4
_SEED = 1


def assign_market_segments(records: DataFrame, n_segments: int = 8) -> DataFrame:
    """Assign each listing for sale to the nearest segment centroid by log area and log price per square metre."""
    for_sale = priced_listings(records).filter(col("deal") == "sale")
    log_features = for_sale.withColumns(
        {"log_area": ln("area_m2"), "log_per_m2": ln("per_m2")}
    )
    points = materialize(log_features.select("listing_id", *_FEATURE_COLUMNS))

    summary = points.agg(
        *[
            array(F.min(feature), F.max(feature), stddev_pop(feature))
            for feature in _FEATURE_COLUMNS
        ]
    ).head()
    minimums, maximums, stddevs = zip(*summary)
    scales = [
        1.0 if minimum == maximum else stddev
        for minimum, maximum, stddev in zip(minimums, maximums, stddevs)
    ]
    has_points = None not in minimums
    centroids = (
        np.clip(_fit_centroids(points, scales, n_segments), minimums, maximums).tolist()
        if has_points
        else []
    )
    return _assign_clusters(points, sorted(centroids), scales)


def _assign_clusters(
    points: DataFrame, centroids: list[list[float]], scales: list[float]
) -> DataFrame:
    """Add the index and coordinates of each point's nearest centroid."""

    def build_candidate(centroid: Column, segment_id: Column) -> Column:
        dx, dy = (
            (col(feature) - centroid[index]) / scales[index]
            for index, feature in enumerate(_FEATURE_COLUMNS)
        )
        coordinates = [
            centroid[index].alias(f"centre_{feature}")
            for index, feature in enumerate(_FEATURE_COLUMNS)
        ]
        return struct(
            hypot(dx, dy).alias("distance"), segment_id.alias("segment"), *coordinates
        )

    nearest = array_min(
        transform(lit(centroids).cast("array<array<double>>"), build_candidate)
    )
    return (
        points.withColumn("nearest", nearest)
        .select(*points.columns, "nearest.*")
        .drop("distance")
    )


def _fit_centroids(
    points: DataFrame, scales: list[float], n_segments: int
) -> np.ndarray:
    """Fit k-means and return the centroids in unscaled units.

    Points are pre-aggregated on a fine grid, so the cost per iteration is independent of the number of listings.
    """
    scaled = [col(feature) / scale for feature, scale in zip(_FEATURE_COLUMNS, scales)]
    cells = (
        points.groupBy(
            array(*[floor(value * _CELLS_PER_STDDEV) for value in scaled]).alias("cell")
        )
        .agg(
            array(*[F.round(avg(value), 6) for value in scaled]).alias("mean"),
            count("*").alias("weight"),
        )
        .repartition(_CELL_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector(col("mean")))
    )
    model = KMeans(
        k=n_segments, seed=_SEED, weightCol="weight", tol=0.01, solver="row"
    ).fit(cells)
    return np.round(np.array(model.clusterCenters()) * scales, 9)
