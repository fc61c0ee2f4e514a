"""Cluster hosts by traffic behaviour to separate servers, clients and outliers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, log1p, sqrt

from packetloom.models.common import repartition_for_training
from packetloom.storage.scratch import store

BEHAVIOUR_FEATURES = (
    "packets_sent",
    "bytes_sent",
    "packets_received",
    "bytes_received",
    "peers",
)


def cluster_hosts(
    profiles: DataFrame, num_clusters: int = 5, starts: int = 3
) -> DataFrame:
    """Run k-means on log-scaled ``BEHAVIOUR_FEATURES``, keeping the lowest-cost model of ``starts`` seeded runs.

    Returns each ``host`` with its ``cluster`` and its ``distance`` from the cluster centroid.
    """
    points = store(
        profiles.select("host", array(*map(log1p, BEHAVIOUR_FEATURES)).alias("point"))
    ).rows
    assignments = points.withColumn("cluster", lit(0))
    # Spark's k-means fails with fewer than two distinct points.
    if points.agg(F.min("point") != F.max("point")).first()[0]:
        vector = array_to_vector(col("point"))
        training_df = (
            repartition_for_training(points, "host")
            .select(vector.alias("features"))
            .persist()
        )
        k_means = KMeans(k=num_clusters, tol=0.01, predictionCol="cluster")
        models = [
            k_means.fit(training_df, {k_means.seed: seed}) for seed in range(starts)
        ]
        training_df.unpersist()
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(points.withColumn("features", vector))

    coordinates = [col("point")[axis] for axis in range(len(BEHAVIOUR_FEATURES))]
    centroids = assignments.groupBy("cluster").agg(
        array(*map(avg, coordinates)).alias("mean")
    )
    distance = sqrt(
        sum((value - col("mean")[axis]) ** 2 for axis, value in enumerate(coordinates))
    )
    # Safe to broadcast: there is only one centroid per cluster.
    return assignments.join(broadcast(centroids), "cluster").select(
        "host", "cluster", distance.alias("distance")
    )
