"""Approximate aggregations using mergeable, bounded-size sketches, for metrics too expensive to compute exactly."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_day, week_start
from reeltally.functions.generators import explode_with_total
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.ranking import top_n
from reeltally.schema import VIEWING_KEY
from reeltally.sources.workspace import materialize

# 2 ** 14 registers or hashes per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _user_sketch_key() -> Column:
    """Hash ``user_id`` to a long, because sketches ignore empty strings."""
    return F.xxhash64("user_id")


def unique_viewers(events: DataFrame) -> DataFrame:
    """Return each movie's exact view count and a HyperLogLog estimate of its distinct users."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(_user_sketch_key(), _SKETCH_BITS))
    by_movie = events.filter(all_not_null(*VIEWING_KEY)).groupBy("movie_id")
    return by_movie.agg(
        F.count("*").alias("total_views"), estimate.alias("unique_viewers")
    )


def daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of users per UTC day and country, at most about 16 KB each."""
    grouped = events.filter(all_not_null("user_id", "timestamp")).groupBy(
        utc_day().alias("event_date"), "country"
    )
    return grouped.agg(
        F.hll_sketch_agg(_user_sketch_key(), _SKETCH_BITS).alias("audience")
    )


def weekly_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate weekly distinct users, per country and overall (null country)."""
    return (
        sketches.withColumn("country", explode_with_total("country"))
        .groupBy(week_start("event_date").alias("week_start"), "country")
        .agg(
            F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"),
        )
    )


def duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of reported watch time per action and device, within 0.05% rank error."""
    estimates = F.percentile_approx(
        "duration_seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(all_not_null("duration_seconds"))
        .groupBy("action", "device")
        .agg(
            F.count("*").alias("event_count"),
            *[estimates[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def heavy_hitter_movies(events: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find movies with at least ``1 / inverse_support`` of all events, without keeping a counter for every movie.

    A Misra-Gries summary yields at most ``2 * inverse_support`` candidates, with no false negatives. A second
    pass counts each candidate exactly and groups all other movies together.
    """
    movies = events.select("movie_id").filter(all_not_null("movie_id"))
    candidates = movies.freqItems(["movie_id"], 1 / (2 * inverse_support)).first()[0]
    candidate_id = F.when(F.col("movie_id").isin(candidates), F.col("movie_id"))
    return (
        movies.groupBy(candidate_id.alias("movie_id"))
        .agg(F.count("*").alias("estimated_events"))
        .withColumn(
            "total_events", F.sum("estimated_events").over(Window.partitionBy())
        )
        .filter(
            all_not_null("movie_id")
            & (F.col("estimated_events") * inverse_support >= F.col("total_events"))
        )
    )


def audience_overlap(events: DataFrame, n: int = 50) -> DataFrame:
    """Estimate audience union and intersection for each pair of the ``n`` most played movies with theta sketches."""
    plays = events.filter(is_action("play") & all_not_null(*VIEWING_KEY))
    top_movies = top_n(
        plays.groupBy("movie_id").count(), n, [F.desc("count"), "movie_id"]
    )
    sketches = materialize(
        plays.join(F.broadcast(top_movies), "movie_id")
        .groupBy("place", "movie_id")
        .agg(F.theta_sketch_agg(_user_sketch_key(), _SKETCH_BITS).alias("audience"))
    )
    higher_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    union_size = F.theta_sketch_estimate(
        F.theta_union("audience", "other_audience", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("audience", "other_audience")
    )
    return (
        sketches.filter(F.col("place") > 1)
        .withColumn("place", higher_ranks)
        .join(sketches.toDF("place", "other", "other_audience"), "place")
        .select(
            F.least("movie_id", "other").alias("movie_id"),
            F.greatest("movie_id", "other").alias("other_movie_id"),
            union_size.alias("combined_viewers"),
            F.least(intersection_size, union_size).alias("shared_viewers"),
        )
    )
