"""Baseline rating model: the global mean plus a movie bias and a user bias.

Each bias is shrunk towards 0, equivalent to adding a few pseudo-ratings with zero residual. See the baseline
estimates in Koren, "Factor in the Neighbors" (2010).
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.analytics.ratings import latest_ratings
from reeltally.functions.clock import utc_midnight
from reeltally.operators.joins import null_safe_join, repeated_join
from reeltally.schema import RATING_RANGE, VIEWING_KEY
from reeltally.sources.workspace import materialize

_PASSES_PER_CHECKPOINT = 3


class BiasModel(NamedTuple):
    """The fitted model: the global mean and the ``movie_offset`` and ``user_offset`` bias tables."""

    mean: float
    movies: DataFrame
    users: DataFrame


def fit_bias_model(ratings: DataFrame, passes: int, shrinkage: float) -> BiasModel:
    """Fit biases by alternating least squares. Each pass updates movies with users fixed, then the reverse."""
    mean = ratings.agg(F.avg("rating")).first()[0] or sum(RATING_RANGE) / 2

    def bias(fixed_bias: Column, col_name: str) -> Column:
        return (
            F.sum(F.col("rating") - mean - fixed_bias) / (F.count("*") + shrinkage)
        ).alias(col_name)

    user_bias = bias(F.col("movie_offset"), "user_offset")
    movie_bias = bias(F.col("user_offset"), "movie_offset")
    movies = ratings.groupBy("movie_id").agg(bias(F.lit(0), "movie_offset"))
    with repeated_join(ratings, "movie_id") as join_movies, repeated_join(
        ratings, "user_id"
    ) as join_users:
        for pass_number in range(2, passes + 1):
            users = join_movies(movies).groupBy("user_id").agg(user_bias)
            movies = join_users(users).groupBy("movie_id").agg(movie_bias)
            if pass_number % _PASSES_PER_CHECKPOINT == 1 or pass_number == passes:
                movies = materialize(movies)
    return BiasModel(
        mean,
        movies,
        null_safe_join(ratings, movies, ["movie_id"]).groupBy("user_id").agg(user_bias),
    )


def debiased_movie_ratings(
    ratings: DataFrame, passes: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Return each movie's mean rating, both raw and adjusted for user bias and small sample size."""
    latest_df = materialize(latest_ratings(ratings).drop("rated_at"))
    model = fit_bias_model(latest_df, passes, shrinkage)
    raw = latest_df.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.avg("rating").alias("raw_rating")
    )
    adjusted = model.movies.select(
        "movie_id", (model.mean + F.col("movie_offset")).alias("adjusted_rating")
    )
    return raw.join(adjusted, "movie_id")


def predict_ratings(
    ratings: DataFrame, cutoff: dt.date, passes: int = 2, shrinkage: float = 3
) -> DataFrame:
    """Train on ratings before ``cutoff`` and return actual and predicted ratings from ``cutoff`` onwards.

    Users and movies with no training ratings get a bias of 0.
    """
    latest_df = materialize(latest_ratings(ratings))
    is_train = F.col("rated_at") < utc_midnight(cutoff)
    model = fit_bias_model(latest_df.filter(is_train), passes, shrinkage)
    min_rating, max_rating = RATING_RANGE
    estimate = model.mean + F.col("movie_offset") + F.col("user_offset")
    held_out = null_safe_join(
        latest_df.filter(~is_train), model.movies, ["movie_id"], "left"
    )
    held_out = null_safe_join(held_out, model.users, ["user_id"], "left").fillna(
        0.0, ["movie_offset", "user_offset"]
    )
    predicted = F.least(F.greatest(estimate, F.lit(min_rating)), F.lit(max_rating))
    return held_out.select(*VIEWING_KEY, "rating", predicted.alias("predicted_rating"))
