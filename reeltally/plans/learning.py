"""Machine learning queries. Predictive models hold out all data on or after a cutoff date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_midnight
from reeltally.models import (
    churn,
    embeddings,
    forecast,
    outliers,
    ratings,
    recommend,
    segments,
)
from reeltally.sources import tables

RATING_CUTOFF = dt.date(2025, 6, 1)
EVENT_CUTOFF = dt.date(2025, 6, 24)

_OFFSET_PASSES = "".join(f""",
    movies_{n} AS MATERIALIZED (
        SELECT movie_id, sum(rating - mean - shift) / (count(*) + 5) AS shift
        FROM kept JOIN users_{n - 1} USING (user_id) GROUP BY 1
    ),
    users_{n} AS MATERIALIZED (
        SELECT user_id, sum(rating - mean - shift) / (count(*) + 5) AS shift
        FROM kept JOIN movies_{n} USING (movie_id) GROUP BY 1
    )""" for n in range(1, 11))
DEBIASED_MOVIE_RATINGS_SQL = f"""
    WITH kept AS MATERIALIZED (
        SELECT *, avg(rating) OVER () AS mean FROM (
            FROM movie_ratings
            WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5
            QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1
        )
    ),
    users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM kept){_OFFSET_PASSES}
    SELECT movie_id, count(*) AS ratings, avg(rating) AS raw_rating, any_value(mean + shift) AS adjusted_rating
    FROM kept JOIN movies_10 USING (movie_id) GROUP BY 1
"""


def debiased_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust movie ratings for user bias, shrinking sparsely rated movies toward the global mean."""
    return ratings.debiased_movie_ratings(tables.ratings(spark, data_dir))


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: dt.date = RATING_CUTOFF
) -> DataFrame:
    """Train on ratings before the cutoff and return predicted and actual ratings for the holdout set."""
    return ratings.predict_ratings(tables.ratings(spark, data_dir), cutoff)


def recommend_movies(
    spark: SparkSession, data_dir: str, cutoff: dt.date = EVENT_CUTOFF
) -> DataFrame:
    """Recommend 10 unplayed movies per viewer, based on plays before the cutoff."""
    return recommend.recommend_movies(
        tables.events(spark, data_dir).filter(F.col("timestamp") < utc_midnight(cutoff))
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: dt.date = EVENT_CUTOFF
) -> DataFrame:
    """Predict the probability that each recently active viewer is inactive for the next week."""
    return churn.predict_churn(
        tables.events(spark, data_dir), tables.accounts(spark, data_dir), cutoff
    )


def forecast_daily_views(
    spark: SparkSession, data_dir: str, cutoff: dt.date = EVENT_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily views per country for the next week."""
    return forecast.forecast_daily_views(tables.events(spark, data_dir), cutoff)


def viewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into five segments by activity, interactions and device usage."""
    return segments.segment_viewers(tables.events(spark, data_dir))


def movie_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train movie embeddings on play sequences for similarity search."""
    return embeddings.train_movie_embeddings(tables.events(spark, data_dir))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each account from its event rate, devices, countries and ratings."""
    return outliers.detect_anomalous_accounts(tables.events(spark, data_dir))
