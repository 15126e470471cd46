"""Behavioural segmentation of viewers by activity, interaction and device."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.predicates import is_action, all_not_null
from reeltally.sources.workspace import materialize

FEATURES = ("activity", "interaction_share", "tv_share", "mobile_share")
_MAX_FIT_ATTEMPTS = 5


def build_viewer_features(events: DataFrame) -> DataFrame:
    """Compute each user's log event count and their shares of interaction, TV and mobile events."""

    def event_share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    return (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("activity"),
            event_share(is_action("like", "comment", "rate", "add_to_watchlist")).alias(
                "interaction_share"
            ),
            event_share(F.col("device") == "smart_tv").alias("tv_share"),
            event_share(F.col("device") == "mobile").alias("mobile_share"),
        )
    )


def segment_viewers(events: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's features and ``segment``, assigned by k-means on features scaled to unit variance."""
    users = materialize(build_viewer_features(events))
    num_distinct, *stddevs = users.agg(
        F.count_distinct(*FEATURES), *map(F.stddev_pop, FEATURES)
    ).first()
    if num_distinct < 2:
        return users.withColumn("segment", F.lit(0))
    scaled = [
        F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(FEATURES, stddevs)
    ]
    features_df = users.withColumn("features", array_to_vector(F.array(*scaled)))
    return (
        _fit_kmeans(features_df, min(num_segments, num_distinct))
        .transform(features_df)
        .drop("features")
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01, predictionCol="segment")
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).setInitSteps(2 + seed).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
