"""Segment visitors by activity level and browsing breadth."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    lit,
    log,
    log1p,
)

from clicksieve.parallel import run_concurrently
from clicksieve.scratch import materialize
from clicksieve.sources.inputs import read_input


def assign_segments(
    views: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Cluster visitors by their log-scaled view, session and department counts.

    k-means is fitted on the distinct feature vectors, weighted by visitor count, which keeps the
    training set small regardless of the number of visitors. The best model across restarts is
    used. Segments are numbered from 0 in ascending order of views.
    """
    visitor_stats = views.groupBy("visitor_id").agg(
        count("*").alias("views"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("department_name").alias("departments"),
    )
    visitors = materialize(visitor_stats, "visitors")
    features = array_to_vector(
        array(log("views"), log("sessions"), log1p("departments"))
    )
    point_counts = visitors.groupBy("views", "sessions", "departments").count()
    points = materialize(point_counts.withColumn("features", features), "points")
    if points.count() < 2:
        return visitors.withColumn("segment", lit(0))

    def fit_kmeans(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        model = KMeans(
            k=num_segments, weightCol="count", maxIter=100, tol=0.0, seed=seed
        ).fit(points)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return (num_empty_clusters, model.summary.trainingCost), model

    results = run_concurrently(
        views.sparkSession, *(partial(fit_kmeans, seed) for seed in range(num_restarts))
    )
    _, best_model = min(results, key=lambda result: result[0])

    centroids = best_model.clusterCenters()
    clusters_by_views = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = (array_position(lit(clusters_by_views), col("prediction")) - 1).cast(
        "int"
    )
    predictions = best_model.transform(visitors.withColumn("features", features))
    return predictions.select(*visitors.columns, segment.alias("segment"))


def segment_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the visitors in the production clicks into five segments."""
    return assign_segments(read_input(spark, sf_dir, "prod_clicks"))
