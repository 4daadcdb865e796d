"""Usage segmentation: cluster users by query volume, frequency, recency and search share."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.times import DAY, elapsed
from seatkeeper.settings import Service

NUM_SEGMENTS = 5

# Features are stored as fixed-point integers, with this many units per standard deviation.
_FIXED_POINT_SCALE = 1_000_000

# k-means has converged when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 50


def usage_profiles(queries: DataFrame, service: Service, as_of: datetime) -> DataFrame:
    """Return each user's query count, active days, days since the last query and search share."""
    is_search = F.col("method_name").contains(service.search_method).alias("is_search")
    return (
        queries.select("insert_id", "user_email", "log_time", is_search)
        .distinct()
        .groupBy("user_email")
        .agg(
            F.count("*").alias("query_count"),
            F.count_distinct(F.to_date("log_time")).alias("active_days"),
            elapsed(F.max("log_time"), F.lit(as_of), DAY)
            .cast("int")
            .alias("idle_days"),
            (F.count_if("is_search") / F.count("*")).alias("search_share"),
        )
    )


def with_segments(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a k-means ``segment`` column, numbered from the lightest usage to the heaviest.

    Initial centroids are sampled by hashing the user, and features are summed as integers, so the
    result does not depend on partitioning.
    """
    profiles = session.checkpoint(profiles)
    features = _standardise_features(profiles)
    if not features:
        return profiles.withColumn("segment", F.lit(0))
    points = session.checkpoint(profiles.withColumn("point", F.array(*features)))
    centroids = _init_centroids(points, num_segments)
    feature_means = (
        F.sum(F.col("point")[i]) / F.count("*") for i in range(len(features))
    )
    cluster_mean = F.array(*feature_means)
    for _ in range(_MAX_ITERATIONS):
        new_centroids = sorted(
            row[1]
            for row in points.groupBy(_nearest_centroid(centroids))
            .agg(cluster_mean)
            .collect()
        )
        max_shift = max(
            min(math.dist(new, old) for old in centroids) for new in new_centroids
        )
        centroids = new_centroids
        if max_shift <= _TOLERANCE * _FIXED_POINT_SCALE:
            break
    return points.select(
        *profiles.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardise_features(profiles: DataFrame) -> list[Column]:
    """Return fixed-point z-scores for the four features, dropping any that are constant."""
    raw_features = [
        *map(F.log1p, ("query_count", "active_days", "idle_days")),
        F.col("search_share"),
    ]
    moments = profiles.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in raw_features)
    ).first()
    return [
        F.floor((feature - round(mean, 9)) / round(stddev, 9) * _FIXED_POINT_SCALE)
        for feature, (mean, stddev) in zip(raw_features, moments)
        if stddev is not None and stddev > 1e-9
    ]


def _init_centroids(points: DataFrame, num_centroids: int) -> list[list[float]]:
    """Sample centroids by k-means++, weighting points by squared distance to the nearest one."""
    centroids = []
    for i in range(num_centroids):
        uniform = (F.hash("user_email", F.lit(i)) + 2.0**31 + 0.5) / 2.0**32
        weight = F.array_min(_squared_distances(centroids)) if centroids else F.lit(1.0)
        sampling_key = F.struct(-F.log(uniform) / weight, "point")
        sampled_point = (
            points.filter(weight > 0).agg(F.min(sampling_key)["point"]).first()[0]
        )
        if sampled_point is None:
            break
        centroids.append(list(map(float, sampled_point)))
    return centroids


def _squared_distances(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("point", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(F.lit(centroids), squared_distance)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
