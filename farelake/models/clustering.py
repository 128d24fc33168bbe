"""Cluster zones by their hourly pickup distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import HOURS_PER_DAY
from farelake.session import truncate_lineage, run_concurrently

NUM_CLUSTERS = 4
MIN_ZONE_TRIPS = 24
NUM_RESTARTS = 4

_MAX_ITERATIONS = 300


def build_hourly_profiles(
    silver: DataFrame, min_trips: int = MIN_ZONE_TRIPS
) -> DataFrame:
    """Return the peak hour and 24 hourly shares (``profile``) of zones with at least ``min_trips``."""
    hourly_counts = (
        F.sum(F.when(F.col("pickup_hour") == hour, F.col("count")).otherwise(0))
        for hour in range(HOURS_PER_DAY)
    )
    return (
        silver.groupBy("pulocationid", "pickup_hour")
        .count()
        .groupBy("pulocationid")
        .agg(
            F.sum("count").alias("total_trips"), F.array(*hourly_counts).alias("counts")
        )
        .where(F.col("total_trips") >= min_trips)
        .select(
            "pulocationid",
            "total_trips",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("total_trips")).alias(
                "profile"
            ),
        )
    )


def cluster_zones_by_hour_profile(
    silver: DataFrame,
    clusters: int = NUM_CLUSTERS,
    min_trips: int = MIN_ZONE_TRIPS,
    seed: int = 0,
) -> DataFrame:
    """Return each zone's k-means cluster and its profile's Euclidean distance to the centroid."""
    profiles_df = truncate_lineage(
        build_hourly_profiles(silver, min_trips)
        .withColumn("features", array_to_vector("profile"))
        .sortWithinPartitions("pulocationid")
    )
    clusters = min(clusters, profiles_df.select("profile").distinct().count())
    if clusters > 1:
        clustered_df = _fit_best_model(profiles_df, clusters, seed).transform(
            profiles_df
        )
    else:
        clustered_df = profiles_df.withColumn("cluster_id", F.lit(0))
    cluster_window = Window.partitionBy("cluster_id")
    centroid = F.array(
        *(F.avg(F.col("profile")[h]).over(cluster_window) for h in range(HOURS_PER_DAY))
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    return clustered_df.withColumn("centre", centroid).select(
        "pulocationid",
        "total_trips",
        "peak_hour",
        "cluster_id",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _fit_best_model(profiles_df: DataFrame, clusters: int, seed: int) -> KMeansModel:
    """Run k-means restarts to convergence and select by fewest empty clusters, then lowest cost."""
    estimators = (
        KMeans(
            k=clusters,
            seed=run_seed,
            tol=0.0,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        )
        for run_seed in range(seed, seed + NUM_RESTARTS)
    )
    models = run_concurrently(
        profiles_df.sparkSession, [partial(e.fit, profiles_df) for e in estimators]
    )
    return min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
