"""Cluster buildings by their mean-centered daily electricity load profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    isnotnull,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from meterspark.functions.timestamps import HOURS_PER_DAY
from meterspark.operators.meters import join_building_metadata, is_meter_type
from meterspark.plans.weather.preparation import add_hour_offset
from meterspark.sources.storage import materialize

CLUSTER_COUNT = 5
# Safety limit in case k-means does not converge; reaching it raises an error.
MAX_ITERATIONS = 10_000
HOURS = range(HOURS_PER_DAY)


def compute_daily_profiles(
    readings: DataFrame, buildings: DataFrame, offsets: DataFrame
) -> DataFrame:
    """Compute each building's mean log electricity use by local hour, centered on the 24-hour mean.

    Only buildings with a positive reading in every hour and a known site offset are included. Each
    building has a single offset, so readings are averaged by raw timestamp hour and the 24 means
    are then shifted to local time.
    """
    is_positive_electricity = is_meter_type(readings, "electricity") & (
        col("meter_reading") > 0
    )
    hourly_means = (
        readings.filter(is_positive_electricity & isnotnull("ts"))
        .groupBy("building_id", F.hour("ts").alias("hour"))
        .agg(avg(log1p("meter_reading")).alias("level"))
    )
    load_curves = (
        hourly_means.groupBy("building_id")
        .agg(
            sort_array(collect_list(struct("hour", "level"))).alias("hours"),
            avg("level").alias("mean_level"),
        )
        .filter(size("hours") == HOURS_PER_DAY)
    )
    curves_with_offsets = add_hour_offset(
        join_building_metadata(load_curves, buildings, "site_id"),
        offsets,
        spread_by="building_id",
    )

    def get_centered_level(local_hour: Column) -> Column:
        raw_hour = pmod(local_hour + col("hour_offset"), lit(HOURS_PER_DAY))
        return col("hours")[raw_hour]["level"] - col("mean_level")

    profile = transform(lit(list(HOURS)), get_centered_level)
    return curves_with_offsets.filter(isnotnull("hour_offset")).select(
        "building_id", profile.alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = CLUSTER_COUNT,
    seed: int = 0,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each profile's k-means ``cluster_id`` and ``squared_distance`` to the centroid."""
    profiles = materialize(profiles)
    # Spark's k-means fails on fewer than two distinct points.
    if profiles.select("profile").distinct().limit(2).count() < 2:
        clustered_df = profiles.withColumn("cluster_id", lit(0))
    else:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(
            predictionCol="cluster_id",
            k=num_clusters,
            maxIter=max_iterations,
            seed=seed,
        )
        model = kmeans.fit(features_df)
        if model.summary.numIter >= max_iterations:
            raise RuntimeError(
                f"The clusters have not settled after {max_iterations} iterations."
            )
        clustered_df = model.transform(features_df).drop("features")
    centroid = array(*[avg(col("profile")[hour]) for hour in HOURS])
    centroids_df = clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: one centroid per cluster.
    return clustered_df.join(broadcast(centroids_df), "cluster_id").select(
        *clustered_df.columns, squared_distance.alias("squared_distance")
    )
