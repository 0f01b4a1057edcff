"""K-means clustering of campaigns by conversion rate, ROI and engagement.

K-means scans its input many times, so points are deduplicated and weighted by their counts.
Each fact row is then assigned to its nearest centroid.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.functions.measures import is_finite
from promolake.session import checkpoint_reliably, map_concurrently
from promolake.sources import inputs

PROFILE_MEASURES = ("conversion_rate", "roi", "engagement_score")

# Iterate until no centroid moves more than `tol` standard deviations, with effectively no iteration limit.
_CONVERGENCE_SETTINGS = {"tol": 0.005, "maxIter": 2**31 - 1}

# A single run can converge to a poor local optimum, so try several initialisations and keep the best.
_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")


def cluster_by_performance(facts: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return the facts with finite measures and their `cluster_no`, numbered by descending cluster size."""
    is_valid = reduce(
        operator.and_, (is_finite(F.col(name)) for name in PROFILE_MEASURES)
    )
    points = facts.filter(is_valid).select("campaign_id", *PROFILE_MEASURES)
    features = _standardise_measures(points)
    centroids = _fit_centroids(_weighted_points(points, features), n_clusters)

    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum(
            (feature - coordinate) * (feature - coordinate)
            for feature, coordinate in zip(features, centroid)
        )

    distances = F.array(*map(squared_distance, centroids))
    nearest_index = F.array_position(distances, F.array_min(distances))
    cluster_sizes = points.groupBy(nearest_index).count().collect()
    indices_by_size = [
        index for index, _ in sorted(cluster_sizes, key=lambda row: (-row[1], row[0]))
    ]
    cluster_no = F.array_position(
        F.lit(indices_by_size).cast("array<bigint>"), nearest_index
    )
    return points.withColumn("cluster_no", cluster_no.cast("int"))


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into five performance profiles."""
    return cluster_by_performance(inputs.FACTS.read(spark, data_dir))


def _standardise_measures(points: DataFrame) -> list[Column]:
    """Scale each measure to mean 0 and standard deviation 1. Constant measures become 0."""
    stats = points.agg(
        *[
            F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in PROFILE_MEASURES
        ]
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if stddev and math.isfinite(stddev)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(PROFILE_MEASURES, stats)
    ]


def _weighted_points(points: DataFrame, features: Sequence[Column]) -> DataFrame:
    counts = points.groupBy(*PROFILE_MEASURES).agg(F.count("*").alias("weight"))
    return checkpoint_reliably(
        counts.select(array_to_vector(F.array(*features)).alias("features"), "weight")
    )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    sample = points.take(n_clusters + 1)
    if len(sample) <= n_clusters:
        return sorted(point.features.toArray().tolist() for point in sample) or [
            [0.0] * len(PROFILE_MEASURES)
        ]

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=n_clusters,
            weightCol="weight",
            initMode=_INIT_MODES[seed],
            seed=seed,
            **_CONVERGENCE_SETTINGS
        ).fit(points)

    models = map_concurrently(points.sparkSession, fit, range(len(_INIT_MODES)))
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
