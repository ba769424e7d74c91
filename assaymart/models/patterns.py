"""Unsupervised analysis of blood counts: clustering, outlier detection and nearest-neighbour search."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    covar_samp,
    lit,
    log,
    sqrt,
    stddev_pop,
)

from assaymart.clinical.populations import blood_counts
from assaymart.mart.results import Results
from assaymart.operators.neighbours import nearest_neighbours
from assaymart.sources.scratch import materialize

# Blood count features, none of which can be derived from the others.
PROFILE = ("wbc", "hgb", "mcv", "mchc", "plt")
# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_LIMIT = 20.515
# A standard deviation or variance below this is treated as zero, allowing for floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def look_alikes(results: Results, k: int = 5) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each complete blood count among those of other patients."""
    points = _standardise_profiles(_log_profiles(results, "patient_pseudo_id"))
    points = points.selectExpr("case_id AS id", "patient_pseudo_id AS owner", "vector")
    return nearest_neighbours(points, len(PROFILE), k).withColumnRenamed(
        "id", "case_id"
    )


def clusters(results: Results, k: int = 5) -> DataFrame:
    """Return each complete blood count's k-means cluster and its distance from the cluster centroid."""
    points = _standardise_profiles(_log_profiles(results))
    if points.count() < 2:
        return points.select(
            "case_id", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )
    points = points.withColumn("features", array_to_vector("vector"))
    model = KMeans(predictionCol="cluster_id", k=k, maxIter=100, tol=2e-3, seed=0).fit(
        points
    )
    clustered = model.transform(points)
    centroids = clustered.groupBy("cluster_id").agg(
        array(*(avg(col("vector")[axis]) for axis in range(len(PROFILE)))).alias(
            "centre"
        )
    )
    distance = sqrt(
        sum(
            (col("vector")[axis] - col("centre")[axis]) ** 2
            for axis in range(len(PROFILE))
        )
    )
    # Safe to broadcast: there are at most k centroids.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "case_id", "cluster_id", distance.alias("distance")
    )


def outliers(results: Results) -> DataFrame:
    """Score complete blood counts by squared Mahalanobis distance from the mean; null if the covariance is singular."""
    profiles = _log_profiles(results)
    means, covariance = profiles.agg(
        array(*map(avg, PROFILE)),
        array(*(array(*(covar_samp(a, b) for b in PROFILE)) for a in PROFILE)),
    ).collect()[0]
    whitening = _whitening_matrix(np.array(covariance, dtype=float))
    score = lit(None).cast("double")
    if whitening is not None:
        centred = [col(name) - mean for name, mean in zip(PROFILE, means)]
        score = sum(
            sum(value * weight for value, weight in zip(centred, row)) ** 2
            for row in whitening.tolist()
        )
    return profiles.select("case_id", score.alias("score")).withColumn(
        "is_outlier", col("score") > OUTLIER_LIMIT
    )


def _log_profiles(results: Results, *header_cols: str) -> DataFrame:
    """Log-transform the profile features, keeping blood counts with all features positive and no null header columns."""
    log_cols = (log(name).alias(name) for name in PROFILE)
    return materialize(
        blood_counts(results, header_cols).select("case_id", *header_cols, *log_cols)
    ).dropna()


def _standardise_profiles(profiles: DataFrame) -> DataFrame:
    means, stddevs = profiles.agg(
        array(*map(avg, PROFILE)), array(*map(stddev_pop, PROFILE))
    ).collect()[0]
    z_scores = [
        (col(name) - mean) / sd if sd and sd > _ROUNDING_TOLERANCE else lit(0.0)
        for name, mean, sd in zip(PROFILE, means, stddevs)
    ]
    return profiles.withColumn("vector", array(*z_scores)).drop(*PROFILE)


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return the matrix that decorrelates centred vectors to unit variance, or None if there is no such matrix."""
    stddevs = np.sqrt(np.diag(covariance))
    if not (stddevs > _ROUNDING_TOLERANCE).all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues[0] < _ROUNDING_TOLERANCE:
        return None
    return (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
