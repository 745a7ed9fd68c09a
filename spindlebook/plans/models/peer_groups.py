"""Cluster machines across all enterprises into peer groups by their shares of cutting, waiting and setup time."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlebook.functions.clock import HOUR_S
from spindlebook.plans.report.cycles import get_intraday_setups
from spindlebook.sources.tables import Tables
from spindlebook.storage import materialize

SHARE_SOURCE_COLUMNS = {
    "active_share": "active_s",
    "wait_share": "wait_s",
    "setup_share": "setup_s",
}
# Longer setups are downtime and are not representative of how the machine operates.
MAX_SETUP_S = HOUR_S
SEEDS = range(10)


def build_machine_profiles(tables: Tables) -> DataFrame:
    """Compute each machine's shares of cutting, waiting and setup time, which sum to 1."""
    valid_setups = get_intraday_setups(
        tables, also=list(SHARE_SOURCE_COLUMNS.values())
    ).where(
        (F.col("active_s") > 0)
        & F.col("wait_s").isNotNull()
        & F.col("setup_s").between(0, MAX_SETUP_S)
    )
    total_s = sum(F.sum(duration) for duration in SHARE_SOURCE_COLUMNS.values())
    shares = [
        (F.sum(duration) / total_s).alias(share)
        for share, duration in SHARE_SOURCE_COLUMNS.items()
    ]
    return valid_setups.groupBy("ent_id", "mkey").agg(*shares)


def assign_peer_groups(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add `cluster_id` using k-means, with `n_clusters` capped at the number of distinct profiles."""
    profiles = materialize(profiles)
    points = (
        profiles.groupBy(*SHARE_SOURCE_COLUMNS)
        .count()
        .select(
            array_to_vector(F.array(*SHARE_SOURCE_COLUMNS)).alias("features"), "count"
        )
    )
    n_clusters = min(n_clusters, points.count())
    if n_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    return profiles.withColumn(
        "cluster_id", _nearest_cluster_id(_fit_centroids(points, n_clusters))
    )


def _fit_centroids(points: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit k-means centroids, retrying with random initialization if a cluster is empty (mostly on small inputs)."""
    for seed in SEEDS:
        init_mode = "k-means||" if seed == SEEDS[0] else "random"
        model = KMeans(
            k=n_clusters, weightCol="count", initMode=init_mode, maxIter=100, seed=seed
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            break
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def _nearest_cluster_id(centroids: list[list[float]]) -> Column:
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        squared_distance = sum(
            (F.col(share) - coord) ** 2
            for share, coord in zip(SHARE_SOURCE_COLUMNS, centroid, strict=True)
        )
        candidates.append(
            F.struct(
                squared_distance.alias("distance"),
                F.lit(cluster_id).alias("cluster_id"),
            )
        )
    return F.least(*candidates)["cluster_id"]


def machine_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's time shares and its cluster, one of four numbered by ascending cutting share."""
    return assign_peer_groups(build_machine_profiles(Tables.read(spark, data_dir)))
