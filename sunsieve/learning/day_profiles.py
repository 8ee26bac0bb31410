"""Cluster daily power profiles to distinguish clear, cloudy and curtailed station days."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunsieve.functions.literals import double
from sunsieve.functions.times import HOUR, floor_to, utc_date
from sunsieve.history.grid import POWER
from sunsieve.workspace import checkpoint_dataframe

HOURS = 24
# Distances below this are floating-point noise caused by summation order.
_DISTANCE_TOLERANCE = 1e-9
_INITIAL_ITERATIONS = 5
Centroids = list[list[float]]


def day_profiles(grid: DataFrame) -> DataFrame:
    """Return 24 hourly means per complete station day, normalised by the station's peak hour."""
    hourly = (
        grid.dropna(subset=POWER)
        .groupBy("station_id", floor_to("grid_time", HOUR).alias("hour"))
        .agg(F.avg(POWER).alias("power"))
        .withColumn("best", F.max("power").over(Window.partitionBy("station_id")))
    )
    return (
        hourly.filter("best > 0")
        .groupBy("station_id", utc_date("hour").alias("profile_date"))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hour, power / best AS share))).share AS shape"
            )
        )
        .filter(F.size("shape") == HOURS)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0, unsettled: float = 0.005
) -> DataFrame:
    """Assign profiles to non-empty k-means clusters, numbered by ascending mean output.

    MLlib provides the initial centroids, which are refined until at most the fraction ``unsettled``
    of profiles would be reassigned. An empty cluster is reseeded with the worst-fitting profile.
    """
    profiles = checkpoint_dataframe(profiles)
    centroids: Centroids = [[0.0] * HOURS]
    # MLlib cannot fit fewer than two distinct points.
    if profiles.select("shape").distinct().limit(2).count() == 2:
        vectors = profiles.select(array_to_vector(F.col("shape")).alias("features"))
        model = KMeans(k=num_clusters, seed=seed, maxIter=_INITIAL_ITERATIONS).fit(
            vectors
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    centroids, means = _refine_centroids(profiles, centroids, num_clusters, unsettled)
    cluster_order = F.lit(sorted(means, key=lambda index: sum(means[index])) or [0])
    cluster_mean_expr = f"{_centroids_literal([means.get(i, centroid) for i, centroid in enumerate(centroids)])}[own]"
    return profiles.withColumn("own", _nearest_centroid(centroids)["number"]).select(
        "station_id",
        "profile_date",
        F.expr(
            f"aggregate(shape, 0D, (total, share) -> total + share) / {HOURS} AS daily_mean"
        ),
        (F.array_position(cluster_order, F.col("own")) - 1)
        .cast("int")
        .alias("cluster_id"),
        F.expr(f"sqrt({_squared_distance(cluster_mean_expr)}) AS centre_distance"),
    )


def _refine_centroids(
    profiles: DataFrame, centroids: Centroids, num_clusters: int, unsettled: float
) -> tuple[Centroids, dict[int, list[float]]]:
    """Run Lloyd's algorithm to convergence and return the centroids and each cluster's mean.

    Each iteration assigns profiles to the latest means and counts how many change cluster.
    """
    hourly_avg_exprs = ", ".join(f"avg(shape[{hour}])" for hour in range(HOURS))
    prev_centroids, means = centroids, {}
    while True:
        clusters = sorted(
            profiles.withColumns(
                {
                    "nearest": _nearest_centroid(centroids),
                    "was": _nearest_centroid(prev_centroids),
                }
            )
            .groupBy("nearest.number")
            .agg(
                F.expr(f"array({hourly_avg_exprs}) AS mean"),
                F.expr("max(struct(nearest.squared, shape)) AS worst"),
                F.expr(
                    f"count_if(nearest.number <> was.number) - count(*) * {unsettled}D excess"
                ),
            )
            .collect()
        )
        if not clusters:
            return centroids, {}
        farthest = max(cluster.worst for cluster in clusters)
        needs_reseed = (
            len(clusters) < num_clusters
            and math.sqrt(farthest.squared) > _DISTANCE_TOLERANCE
        )
        if (
            len(means) == len(centroids)
            and not needs_reseed
            and sum(c.excess for c in clusters) <= 0
        ):
            return prev_centroids, means
        prev_centroids = centroids
        means = {cluster.number: cluster.mean for cluster in clusters}
        centroids = (
            [*means.values(), farthest.shape] if needs_reseed else list(means.values())
        )


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the ``squared`` distance and index (``number``) of the centroid nearest ``shape``."""
    return F.expr(
        f"""array_min(transform({_centroids_literal(centroids)},
        (centre, i) -> named_struct('squared', {_squared_distance("centre")}, 'number', i)))"""
    )


def _squared_distance(centroid: str) -> str:
    return f"aggregate(zip_with(shape, {centroid}, (a, b) -> pow(a - b, 2)), 0D, (s, x) -> s + x)"


def _centroids_literal(centroids: Centroids) -> str:
    points = ", ".join(
        f"array({', '.join(map(double, centroid))})" for centroid in centroids
    )
    return f"array({points})"
