"""Viewing metrics joined to the movie catalog. Events are always aggregated before the join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import week_start
from reeltally.functions.measures import cell_measures, cell_rating, total
from reeltally.functions.predicates import is_action, all_not_null, in_domain
from reeltally.operators.joins import null_safe_join
from reeltally.schema import VIEWING_KEY


def primary_genre() -> Column:
    """Return a catalog row's first genre in lowercase, or null if it has none."""
    return F.lower(F.get("genres", 0))


def genre_metrics(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute weekly metrics by genre. A movie counts in full under each of its genres, or null if it has none."""
    sums = [total("total_views"), total("total_duration"), total("watchlist_count")]
    weekly_metrics = (
        cells.filter(all_not_null("event_date"))
        .groupBy(week_start("event_date").alias("week_start"), "movie_id")
        .agg(
            *sums,
            F.sum(cell_rating()).alias("rating_total"),
            F.count(cell_rating()).alias("rated_cells"),
        )
    )
    genres = F.array_distinct(
        F.transform(F.array_compact("genres"), lambda genre: F.lower(genre))
    )
    avg_rating = F.try_divide(F.sum("rating_total"), F.sum("rated_cells")).alias(
        "avg_rating"
    )
    views, duration, watchlist_adds = sums
    return (
        weekly_metrics.join(
            catalog.select("movie_id", genres.alias("genres")), "movie_id", "left"
        )
        .withColumn("genre", F.explode_outer("genres"))
        .groupBy("week_start", "genre")
        .agg(
            F.count("movie_id").alias("movies"),
            views,
            duration,
            avg_rating,
            watchlist_adds,
        )
    )


def movie_scorecard(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute audience and engagement metrics per movie, including those with no events or no catalog entry."""
    activity = (
        events.filter(all_not_null("movie_id"))
        .groupBy("movie_id")
        .agg(
            *cell_measures(),
            F.count_if(is_action("play")).alias("plays"),
            F.count_if(is_action("like")).alias("likes"),
            F.count_if(is_action("comment")).alias("comments"),
            F.count_distinct(F.when(is_action("play"), F.col("user_id"))).alias(
                "viewers"
            ),
        )
    )
    count_columns = [
        "total_views",
        "plays",
        "likes",
        "comments",
        "viewers",
        "total_duration",
        "watchlist_count",
    ]
    return (
        catalog.select("movie_id", F.lit(True).alias("in_catalog"), "title")
        .join(activity, "movie_id", "full")
        .fillna({"in_catalog": False, **dict.fromkeys(count_columns, 0)})
        .select("movie_id", "in_catalog", "title", *count_columns, "avg_rating")
    )


def completion_rates(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the viewers who reach 50% and 90% of each catalog movie, and compute mean progress.

    Events are deduplicated, and durations outside the valid range are ignored.
    """
    valid_duration = F.when(
        in_domain("duration_seconds"), F.col("duration_seconds")
    ).otherwise(0)
    viewers = (
        events.filter(all_not_null(*VIEWING_KEY))
        .distinct()
        .groupBy(*VIEWING_KEY)
        .agg(
            F.sum(valid_duration).alias("watched"),
            F.bool_or(is_action("play")).alias("played"),
        )
        .filter("played")
    )
    watched = F.col("watched")
    runtime = F.col("runtime_seconds").cast("long")
    return (
        null_safe_join(
            viewers, catalog.filter(F.col("runtime_seconds") > 0), ["movie_id"]
        )
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(watched * 2 >= runtime).alias("reached_half"),
            F.count_if(watched * 10 >= runtime * 9).alias("finished"),
            F.avg(F.least(watched / runtime, F.lit(1.0))).alias("mean_progress"),
        )
    )
