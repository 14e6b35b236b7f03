"""Cluster machines into usage profiles so that similar machines can be compared."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    hypot,
    lit,
    stddev_pop,
    when,
)

from pithead.functions.measures import utilization
from pithead.functions.statistics import clamp, has_multiple_values
from pithead.operators.frames import cached
from pithead.schemas import MACHINE_KEY
from pithead.storage import materialize

FEATURES = ["utilization", "mean_fuel"]

# Cap feature values so that squaring an invalid fuel value cannot overflow.
MAX_FEATURE_VALUE = 1e100

# Stop k-means restarts early once a run has no empty clusters and at most this fraction of unexplained variance.
TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.3
MAX_STARTS = 8


def cluster_usage_profiles(readings: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Assign a k-means `cluster_id` to each machine with fuel data, using standardized utilization and mean fuel.

    Clusters are numbered in ascending order of utilization.
    """
    machines = readings.groupBy(*MACHINE_KEY).agg(
        utilization().alias("utilization"), avg("fuel_consumption").alias("mean_fuel")
    )
    machines = materialize(
        machines.filter(col("mean_fuel").isNotNull()), "machine-usage"
    )
    point, total_variance = _standardize_features(machines)
    # Deduplicate into weighted points so initialization finds distinct centroids even if most machines are identical.
    points = (
        machines.groupBy(point.alias("point"))
        .count()
        .withColumn("features", array_to_vector(col("point")))
    )
    with cached(points):
        centroids = sorted(
            map(tuple, _fit_centroids(points, num_clusters, total_variance))
        )
    distances = array(
        *[
            hypot(point[0] - float(x), point[1] - float(y))
            for x, y in centroids or [(0, 0)]
        ]
    )
    return machines.withColumn(
        "cluster_id", array_position(distances, array_min(distances)).cast("int") - 1
    )


def _standardize_features(machines: DataFrame) -> tuple[Column, int]:
    """Return an array of feature z-scores (0 for constant features) and their total sum of squares."""
    features = [
        clamp(col(name), -MAX_FEATURE_VALUE, MAX_FEATURE_VALUE) for name in FEATURES
    ]
    count, *moments = machines.agg(
        F.count("*"),
        *[
            array(avg(feature), when(has_multiple_values(feature), stddev_pop(feature)))
            for feature in features
        ]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]
    return array(*scaled), sum(count for _, stddev in moments if stddev)


def _fit_centroids(
    points: DataFrame, num_clusters: int, total_variance: float
) -> list[Sequence[float]]:
    first_points = points.select("point").take(num_clusters + 1)
    if len(first_points) <= num_clusters:
        return [row.point for row in first_points]
    candidates = []
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=num_clusters, weightCol="count", maxIter=200, tol=1e-3, seed=seed
        ).fit(points)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        unexplained_ratio = model.summary.trainingCost / total_variance
        candidates.append(
            (num_empty_clusters, unexplained_ratio, seed, model.clusterCenters())
        )
        if (
            not num_empty_clusters
            and unexplained_ratio <= TARGET_UNEXPLAINED_VARIANCE_RATIO
        ):
            break
    return min(candidates)[-1]
