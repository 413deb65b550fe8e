"""Clustering of airports by their departure delay distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from offblock.functions.delays import ON_TIME_LIMIT_MIN
from offblock.schemas import Table
from offblock.scratch import materialize_measuring
from offblock.sources.warehouse import Warehouse

SEVERE_AFTER_MIN = 60
SHARES = ("early_share", "slight_share", "late_share", "severe_share")

_PROFILE = dict.fromkeys(SHARES, "double")
AIRPORT_CLUSTERS = Table(
    "airport_clusters",
    {"airport": "string", **_PROFILE, "cluster_no": "int"},
    key=("airport",),
)
CLUSTER_PROFILES = Table(
    "cluster_profiles",
    {"cluster_no": "int", **_PROFILE, "airports": "bigint"},
    key=("cluster_no",),
)


def delay_profiles(facts: DataFrame, min_legs: int = 30) -> DataFrame:
    """Return each airport's share of non-null delays per bucket: early, slight, late, severe."""
    delay = col("dep_delay_min")
    buckets = (
        delay < 0,
        delay.between(0, ON_TIME_LIMIT_MIN),
        delay.between(ON_TIME_LIMIT_MIN + 1, SEVERE_AFTER_MIN),
        delay > SEVERE_AFTER_MIN,
    )
    shares = (
        avg(bucket.cast("int")).alias(name)
        for name, bucket in zip(SHARES, buckets, strict=True)
    )
    return (
        facts.groupBy(col("origin").alias("airport"))
        .agg(count(delay).alias("legs"), *shares)
        .where(col("legs") >= min_legs)
        .drop("legs")
    )


def store_clusters(
    warehouse: Warehouse, facts: DataFrame, num_clusters: int = 4, seed: int = 0
) -> None:
    """Cluster airport delay profiles with k-means and publish the assignments and mean profiles."""
    profile = array(*SHARES)
    profiles, has_distinct_profiles = materialize_measuring(
        delay_profiles(facts), "profiles", F.min(profile) != F.max(profile)
    )
    if has_distinct_profiles:
        features_df = profiles.withColumn("features", array_to_vector(profile))
        model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(
            features_df
        )
        assignments = model.transform(features_df)
    else:
        assignments = profiles.withColumn("cluster_no", lit(0))

    draft = warehouse.draft()
    draft.replace(AIRPORT_CLUSTERS, assignments)
    groups = draft.read(AIRPORT_CLUSTERS).groupBy("cluster_no")
    means = (avg(name).alias(name) for name in SHARES)
    draft.replace(CLUSTER_PROFILES, groups.agg(*means, count("*").alias("airports")))
    draft.publish()
