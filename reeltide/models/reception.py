"""Clustering of films by reception, based on their eight release features."""

from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    sqrt,
    struct,
)

from reeltide.films.features import FEATURES
from reeltide.functions.numbers import safe_stddev_pop
from reeltide.sources.scratch import materialize


def cluster_reception(
    features: DataFrame, num_clusters: int = 5, max_attempts: int = 20
) -> DataFrame:
    """Run k-means on titles with no missing features, adding ``cluster_id`` and ``distance``.

    Features are standardized first. Clusters are numbered by ascending rating, and ``distance`` is
    the Euclidean distance to the centroid. A fit that leaves a cluster empty is retried with a new
    seed; ``ArithmeticError`` is raised after ``max_attempts`` such fits.
    """
    films = materialize(features.select("movie_title", *FEATURES).dropna())
    moments = [struct(avg(name), safe_stddev_pop(col(name))) for name in FEATURES]
    feature_stats = films.select(*moments).first()

    def standardize(get_feature: Callable[[str], Column]) -> list[Column]:
        return [
            (get_feature(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, feature_stats, strict=True)
        ]

    point = standardize(col)
    assigned = _assign_clusters(
        films.withColumn("point", array(*point)), num_clusters, max_attempts
    )
    centroids = assigned.groupBy("prediction").agg(*_feature_averages()).collect()
    centroids.sort(
        key=lambda centroid: (centroid["rating_total"], centroid["prediction"])
    )

    def get_centroid_values(name: str) -> Column:
        return lit([centroid[name] for centroid in centroids])

    cluster_id = (
        array_position(get_centroid_values("prediction"), col("prediction")).cast("int")
        - 1
    )
    assigned_centroid = standardize(
        lambda name: get(get_centroid_values(name), "cluster_id")
    )
    distance = sqrt(
        sum(F.pow(a - b, 2) for a, b in zip(point, assigned_centroid, strict=True))
    )
    return assigned.withColumn("cluster_id", cluster_id).select(
        *films.columns, "cluster_id", distance.alias("distance")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the film count and feature averages for each cluster."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("films"), *_feature_averages()
    )


def _assign_clusters(
    films: DataFrame, num_clusters: int, max_attempts: int
) -> DataFrame:
    """Add each film's cluster as ``prediction``.

    Caps k at the number of distinct points, because Spark fails with fewer points than clusters.
    """
    num_clusters = len(films.select("point").distinct().take(num_clusters))
    if num_clusters < 2:
        return films.withColumn("prediction", lit(0))
    points = films.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(k=num_clusters, initSteps=num_clusters - 1, maxIter=100, tol=0.01)
    for seed in range(max_attempts):
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise ArithmeticError(
        f"k-means left one of {num_clusters} clusters empty in {max_attempts} attempts"
    )


def _feature_averages() -> list[Column]:
    return [avg(name).alias(name) for name in FEATURES]
