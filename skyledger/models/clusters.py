"""Cluster airports by traffic volume and departure performance."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.outcomes import is_cancelled, is_on_time, is_late_departure
from skyledger.scratch import materialize

FEATURE_COLUMNS = (
    "log_flight_count",
    "on_time_share",
    "cancelled_share",
    "late_departure_share",
)

_MAX_STARTS = 50


def airport_profiles(curated: DataFrame, min_flights: int) -> DataFrame:
    """Return the flight count and outcome shares of each origin with at least ``min_flights``."""
    flight_count = F.count("*")
    return (
        curated.groupBy("origin_airport")
        .agg(
            flight_count.alias("flight_count"),
            (F.count_if(is_on_time()) / flight_count).alias("on_time_share"),
            (F.count_if(is_cancelled()) / flight_count).alias("cancelled_share"),
            (F.count_if(is_late_departure()) / flight_count).alias(
                "late_departure_share"
            ),
        )
        .filter(F.col("flight_count") >= min_flights)
    )


def cluster_airports(
    curated: DataFrame, n_clusters: int = 5, min_flights: int = 20, seed: int = 0
) -> DataFrame:
    """Return airport profiles with a ``cluster`` id from k-means on their standardized features.

    No cluster is empty, provided there are at least ``n_clusters`` distinct profiles.
    """
    profiles = materialize(airport_profiles(curated, min_flights), "airport-profiles")
    features = profiles.withColumn("log_flight_count", F.log("flight_count"))
    n_clusters = min(n_clusters, features.select(*FEATURE_COLUMNS).distinct().count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    scaling_pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="traits"),
            StandardScaler(inputCol="traits", outputCol="features", withMean=True),
        ]
    )
    scaled = scaling_pipeline.fit(features).transform(features)
    # K-means occasionally converges with an empty cluster, so retry with a different seed.
    for run_seed in range(seed, seed + _MAX_STARTS):
        kmeans = KMeans(
            k=n_clusters, seed=run_seed, maxIter=200, tol=1e-9, predictionCol="cluster"
        )
        clustered = (
            kmeans.fit(scaled).transform(scaled).select(*profiles.columns, "cluster")
        )
        if clustered.select("cluster").distinct().count() == n_clusters:
            return clustered
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
