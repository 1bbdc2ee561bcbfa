"""Clustering of short phone motion windows to identify exercise types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, least, lit

from gaitkeeper.feeds import PHONE
from gaitkeeper.operators.sessions import WINDOW_MS, group_by_motion_window
from gaitkeeper.sources.scratch import materialize
from gaitkeeper.sources.tables import Table

NUM_CLUSTERS = 4
MOTION_CLUSTERS = "motion_clusters"
CLUSTER_CENTRES = "motion_cluster_centres"
FEATURE_COLUMNS = [f"abs_{axis}" for axis in PHONE.channels]
RESTARTS = 5
# Cap features so that squared distances cannot overflow. This is far above any real sensor value.
_MAX_COORDINATE = 1e100


def cluster_motion(
    phones_df: DataFrame,
    centres_table: Table,
    k: int = NUM_CLUSTERS,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Assign each user's windows to a k-means `cluster` by their mean absolute x, y and z.

    Overwrites `centres_table` with each cluster's centre and window count.
    """
    feature_aggs = [
        avg(F.abs(axis)).alias(name)
        for axis, name in zip(PHONE.channels, FEATURE_COLUMNS)
    ]
    windows_df = materialize(
        group_by_motion_window(phones_df, window_ms).agg(*feature_aggs)
    )
    if windows_df.isEmpty():
        clustered_df = windows_df.withColumn("cluster", lit(0))
    else:
        capped_features = {
            f"_{name}": least(name, lit(_MAX_COORDINATE)) for name in FEATURE_COLUMNS
        }
        assembler = VectorAssembler(
            inputCols=list(capped_features), outputCol="features"
        )
        features_df = assembler.transform(windows_df.withColumns(capped_features))
        clustered_df = (
            _fit(features_df, k)
            .transform(features_df)
            .select(*windows_df.columns, "cluster")
        )
    centres_table.replace(
        clustered_df.groupBy("cluster").agg(
            *(avg(name).alias(name) for name in FEATURE_COLUMNS),
            count("*").alias("windows"),
        )
    )
    return clustered_df


def _fit(features_df: DataFrame, k: int) -> KMeansModel:
    kmeans = KMeans(k=k, seed=0, maxIter=100, tol=5e-4, predictionCol="cluster")
    model = kmeans.fit(features_df)
    if _count_nonempty_clusters(model) == k:
        return model

    # With many duplicate points, initialization can pick too few centres. Deduplicate to avoid this.
    distinct_df = materialize(features_df.groupBy("features").count())
    max_clusters = min(k, distinct_df.count())
    for seed in range(RESTARTS):
        if _count_nonempty_clusters(model) == max_clusters:
            break
        model = kmeans.setParams(initMode="random", weightCol="count", seed=seed).fit(
            distinct_df
        )
    return model


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
