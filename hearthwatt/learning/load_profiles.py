"""Clustering of homes by hourly load profile, as a basis for tariff recommendations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatt.functions.clock import hour_of_day
from hearthwatt.functions.measures import is_positive
from hearthwatt.jobs import job
from hearthwatt.learning.models import SEED
from hearthwatt.model import READINGS
from hearthwatt.plans.points import get_latest_points
from hearthwatt.sources.inputs import read_table
from hearthwatt.sources.scratch import materialize_checkpoint
from hearthwatt.sources.table import Table
from hearthwatt.sources.warehouse import Warehouse

NUM_CLUSTERS = 4
MIN_POINTS = 24
HOURS = range(24)

MEAN_PROFILES = Table(
    "mean_profiles",
    "cluster_no int, homes bigint, mean_profile array<double>",
    ("cluster_no",),
)


def build_hourly_profiles(readings_df: DataFrame) -> DataFrame:
    """Build each home's ``profile``: the share of its consumption in each of the 24 UTC hours."""
    shares_sql = ", ".join(f"sum(IF(hour = {hour}, e, 0)) / sum(e)" for hour in HOURS)
    return (
        get_latest_points(readings_df)
        .filter(is_positive("e"))
        .withColumn("hour", hour_of_day("tm"))
        .groupBy("hogar")
        .agg(
            F.count("*").alias("points"),
            F.expr(f"array({shares_sql})").alias("profile"),
        )
        .filter(F.col("points") >= MIN_POINTS)
    )


def with_cluster(
    profiles_df: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Add ``cluster_no`` using k-means. Falls back to 0 without the two distinct profiles that k-means requires."""
    if not profiles_df.agg(F.min("profile") < F.max("profile")).first()[0]:
        return profiles_df.withColumn("cluster_no", F.lit(0))
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=1e-4, predictionCol="cluster_no"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def mean_profiles(clustered_df: DataFrame) -> DataFrame:
    """Compute the home count and mean profile for each cluster."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    mean_profile = F.expr(f"array({means_sql})").alias("mean_profile")
    return clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("homes"), mean_profile
    )


@job
def load_profile_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster homes into four segments by hourly load profile, and store each cluster's mean profile."""
    clustered_df = with_cluster(
        materialize_checkpoint(
            build_hourly_profiles(read_table(spark, source, READINGS))
        )
    )
    warehouse = Warehouse(spark, target)
    with warehouse.transaction() as tx:
        tx.replace(MEAN_PROFILES, mean_profiles(clustered_df))
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - mean_profile[{hour}], 2)" for hour in HOURS
    )
    centroids_df = F.broadcast(warehouse.read(MEAN_PROFILES))
    distance = F.sqrt(F.expr(squared_distance_sql)).alias("distance")
    return clustered_df.join(centroids_df, "cluster_no").select(
        "hogar", "points", "cluster_no", distance
    )
