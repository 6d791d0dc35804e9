"""Cluster machines by weekly uptime pattern, such as office hours, evenings or always on."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sequence,
    sort_array,
    transform,
    xxhash64,
    zip_with,
)

from upledger.functions.clock import HOURS_PER_WEEK
from upledger.operators import timeline
from upledger.sources.scratch import materialize, write_table

MAX_ITERATIONS = 1000


def weekly_patterns(
    feed: DataFrame, machines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each machine's uptime per local hour of the week, relative to its ``peak_hour``."""
    idle_hours = array_except(sequence(lit(0), lit(HOURS_PER_WEEK - 1)), "hours")
    hourly = sort_array(arrays_zip(concat("hours", idle_hours), "seconds"))
    pattern = transform(hourly["seconds"], lambda x: coalesce(x, lit(0)) / col("peak"))
    return (
        timeline.uptime_by_week_hour(feed, machines, sites)
        .groupBy("machine_id")
        .agg(
            collect_list("week_hour").alias("hours"),
            collect_list("up_seconds").alias("seconds"),
            F.max("up_seconds").alias("peak"),
        )
        .select("machine_id", pattern.alias("pattern"))
        .withColumn("peak_hour", (array_position("pattern", 1.0) - 1).cast("int"))
    )


def cluster_patterns(
    patterns: DataFrame, clusters_path: str, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each machine's K-means ``cluster`` and its squared ``distance`` to the centroid.

    Also writes each cluster's size and mean pattern to ``clusters_path``.
    """
    points = materialize(patterns).withColumn("features", array_to_vector("pattern"))
    assignments = _assign_clusters(points, num_clusters, seed)
    summary = assignments.groupBy("cluster").agg(
        count("*").alias("machines"),
        vector_to_array(Summarizer.mean(col("features"))).alias("mean_pattern"),
    )
    squared_diffs = zip_with(
        "pattern", "mean_pattern", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    return assignments.join(write_table(summary, clusters_path), "cluster").select(
        "machine_id", "peak_hour", "cluster", distance.alias("distance")
    )


def _assign_clusters(points: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign K-means clusters, falling back to cluster 0 with fewer than two distinct points."""
    pattern_hash = xxhash64("pattern")
    if not points.agg(F.min(pattern_hash) < F.max(pattern_hash)).first()[0]:
        return points.withColumn("cluster", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=1e-3,
        predictionCol="cluster",
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(f"the clusters did not converge in {MAX_ITERATIONS} steps")
    return model.transform(points)
