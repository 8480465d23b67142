"""Clustering of tenants by the time of day at which they create tasks."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom.functions.values import map_value
from taskloom.scratch import cached, materialize

_TENANTS_PER_TASK = 100_000
_MAX_SEEDS = 25


def hourly_profiles(tasks: DataFrame, min_tasks: int) -> DataFrame:
    """Return `n_tasks` and `profile` for each tenant with at least `min_tasks` tasks.

    `profile` holds the fraction of the tenant's tasks created in each of the 24 UTC hours.
    """
    hourly = tasks.groupBy("tenant", F.hour("created_at").alias("hour")).count()
    counts = [
        F.sum(F.when(F.col("hour") == h, F.col("count")).otherwise(0))
        for h in range(24)
    ]
    profile = F.array(*(count / F.sum("count") for count in counts))
    n_tasks = F.sum("count").alias("n_tasks")
    profiles = hourly.groupBy("tenant").agg(n_tasks, profile.alias("profile"))
    return profiles.where(F.col("n_tasks") >= min_tasks)


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Return each tenant's k-means `cluster_no` and its `distance` from the centroid.

    Clusters are numbered in order of their alphabetically first tenant. Fewer than `n_clusters`
    are returned only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    n_tenants, n_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    if n_distinct < 2:
        return profiles.select(
            "tenant",
            "n_tasks",
            F.lit(0).alias("cluster_no"),
            F.lit(0.0).alias("distance"),
        )

    # Initial centroids are sampled per partition, so partition and sort for reproducibility.
    points = (
        profiles.repartition(n_tenants // _TENANTS_PER_TASK + 1, "tenant")
        .sortWithinPartitions("tenant")
        .withColumn("features", array_to_vector(F.col("profile")))
    )
    with cached(points):
        model = _fit_kmeans(points, min(n_clusters, n_distinct))
        assignments = model.transform(points)
        first_tenants = (
            assignments.groupBy("prediction")
            .agg(F.min("tenant").alias("first"))
            .collect()
        )
    sorted_clusters = sorted(first_tenants, key=lambda cluster: cluster["first"])
    cluster_numbers = {
        cluster["prediction"]: number for number, cluster in enumerate(sorted_clusters)
    }

    centroid = F.get(F.array(*map(F.lit, model.clusterCenters())), F.col("prediction"))
    squared_diffs = F.zip_with("profile", centroid, lambda x, mean: (x - mean) ** 2)
    return assignments.select(
        "tenant",
        "n_tasks",
        map_value(F.col("prediction"), cluster_numbers).alias("cluster_no"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with a new seed until no cluster is empty."""
    for seed in range(_MAX_SEEDS):
        model = KMeans(k=k, seed=seed, initSteps=k, maxIter=500, tol=1e-9).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means left a cluster empty from each of {_MAX_SEEDS} seeds")
