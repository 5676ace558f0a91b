"""Unsupervised clustering and anomaly scoring of IP addresses."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.catalog import job
from clickwarden.operators.features import (
    FEATURES,
    address_features,
    events_to_activity,
)
from clickwarden.session import get_job_folder, materialize
from clickwarden.sources.captures import read_table
from clickwarden.sources.tables import write_report

NUM_CLUSTERS = 6

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_CLUSTER_SEEDS = (1, 2, 3)
_MIN_STDDEV = 1e-12

# Keeps the covariance matrix invertible when features are constant or collinear.
COVARIANCE_RIDGE = 1e-6
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        address_features(events_to_activity(read_table(spark, data_dir, "site_events")))
    )


def _centre_features(features: DataFrame) -> tuple[list[Column], np.ndarray]:
    """Compute the mean-centred features and their population covariance matrix in one pass."""
    num_features = len(FEATURES)
    index_pairs = list(combinations_with_replacement(range(num_features), 2))
    moments = [F.avg(name) for name in FEATURES]
    moments += [F.covar_pop(FEATURES[i], FEATURES[j]) for i, j in index_pairs]
    values = features.agg(*(F.zeroifnull(moment) for moment in moments)).first()
    covariance = np.zeros((num_features, num_features))
    for (i, j), value in zip(index_pairs, values[num_features:]):
        covariance[i, j] = covariance[j, i] = value
    return [F.col(name) - mean for name, mean in zip(FEATURES, values)], covariance


def with_cluster(features: DataFrame) -> DataFrame:
    """Add ``cluster_no`` by running k-means on the standardised features."""
    centred, covariance = _centre_features(features)
    stddevs = np.sqrt(covariance.diagonal()).tolist()
    scaled_cols = [
        value / sd for value, sd in zip(centred, stddevs) if sd > _MIN_STDDEV
    ]
    if not scaled_cols:
        return features.withColumn("cluster_no", F.lit(0))
    points = features.withColumn("point", array_to_vector(F.array(*scaled_cols)))
    k_means = KMeans(
        k=NUM_CLUSTERS, tol=0.01, featuresCol="point", predictionCol="cluster_no"
    )
    models = [k_means.fit(points, {k_means.seed: seed}) for seed in _CLUSTER_SEEDS]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("point")
    )


def with_anomaly_score(features: DataFrame) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance from the mean feature vector.

    The score is computed as a sum of squares of whitened features, so it is never negative.
    """
    centred, covariance = _centre_features(features)
    regularised_cov = covariance + COVARIANCE_RIDGE * np.eye(len(FEATURES))
    whitening = np.linalg.inv(np.linalg.cholesky(regularised_cov)).tolist()
    whitened = (
        sum(value * weight for value, weight in zip(centred, row)) for row in whitening
    )
    return features.withColumn("score", sum(F.pow(value, 2) for value in whitened))


@job
def behaviour_clusters(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Cluster IPs by behaviour so that analysts can label a whole cluster at once.

    Writes each cluster's size and mean features to ``reports/clusters``.
    """
    clustered = with_cluster(_read_features(spark, data_dir))
    cluster_stats = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("ips"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    report = [row.asDict() for row in sorted(cluster_stats.collect())]
    write_report(spark, get_job_folder(spark, out), "clusters", report)
    return clustered.select("ip", "events", "cluster_no")


@job
def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each IP by its distance from the overall feature distribution and flag outliers."""
    scored = with_anomaly_score(_read_features(spark, data_dir))
    return scored.select(
        "ip", "events", "score", (F.col("score") > ANOMALY_THRESHOLD).alias("unusual")
    )
