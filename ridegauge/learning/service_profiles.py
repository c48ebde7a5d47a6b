"""K-means clustering of routes by their daily service profile."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ridegauge.operators.joins import lookup_join
from ridegauge.session import run_concurrently
from ridegauge.storage.scratch import materialize

DEFAULT_NUM_CLUSTERS = 4
HOURS = range(24)

# K-means can converge to a poor local optimum, so keep the best of several restarts.
NUM_RESTARTS = 8
PROFILES_PER_TASK = 20_000


def build_daily_profiles(hourly_trips: DataFrame) -> DataFrame:
    """Return each route's total ``trip_starts`` and its ``profile``, the fraction starting in each of the 24 hours."""
    shares_sql = ", ".join(
        f"sum(if(hour_of_day % 24 = {hour}, trips_per_hour, 0)) / sum(trips_per_hour)"
        for hour in HOURS
    )
    return (
        hourly_trips.filter("route_id IS NOT NULL AND hour_of_day >= 0")
        .groupBy("route_id")
        .agg(
            F.sum("trips_per_hour").alias("trip_starts"),
            expr(f"array({shares_sql}) AS profile"),
        )
    )


def cluster_routes(hourly_trips: DataFrame, k: int = DEFAULT_NUM_CLUSTERS) -> DataFrame:
    """Return each route's ``cluster`` and the Euclidean ``distance`` from its profile to the cluster mean."""
    if k < 1:
        raise ValueError(f"there must be at least one cluster, not {k}")
    profiles = materialize(build_daily_profiles(hourly_trips), "profiles")
    centroids = sorted(_fit_centroids(profiles, k)) or [[0.0]]
    centroids_sql = ", ".join(
        f"array({', '.join(f'{share!r}D' for share in centroid)})"
        for centroid in centroids
    )
    distances = expr(
        f"transform(array({centroids_sql}), centre -> {_euclidean_distance_sql('centre')})"
    )
    assignments = profiles.withColumn("distances", distances).withColumn(
        "cluster", expr("int(array_position(distances, array_min(distances))) - 1")
    )
    mean_profile = expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in HOURS)}) AS mean"
    )
    return lookup_join(
        assignments,
        assignments.groupBy("cluster").agg(mean_profile),
        ["cluster"],
        ["route_id"],
    ).selectExpr(
        "route_id",
        "trip_starts",
        "cluster",
        f"{_euclidean_distance_sql('mean')} AS distance",
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    distinct_profiles = profiles.groupBy("profile").count()
    num_distinct = distinct_profiles.count()
    if num_distinct <= k or k == 1:
        return [row.profile for row in distinct_profiles.take(k)]

    # Seeded sampling is only reproducible with deterministic partitioning and row order.
    partitioned = distinct_profiles.repartition(
        math.ceil(num_distinct / PROFILES_PER_TASK), "profile"
    ).sortWithinPartitions("profile")
    points = partitioned.select(
        array_to_vector("profile").alias("features"), "count"
    ).persist()
    estimators = (
        KMeans(k=k, weightCol="count", seed=seed, maxIter=100)
        for seed in range(NUM_RESTARTS)
    )
    try:
        best_model = min(
            run_concurrently(
                profiles.sparkSession,
                *(partial(kmeans.fit, points) for kmeans in estimators),
            ),
            key=_model_selection_key,
        )
    finally:
        points.unpersist()
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )


def _euclidean_distance_sql(other: str) -> str:
    return f"sqrt(aggregate(zip_with(profile, {other}, (a, b) -> pow(a - b, 2)), 0D, (total, part) -> total + part))"
