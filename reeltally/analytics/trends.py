"""Viewing trends over time, computed from the daily metrics table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.analytics.dashboard import DEFAULT_TOP_N, views_by
from reeltally.functions.clock import DAYS_PER_WEEK
from reeltally.functions.measures import total
from reeltally.functions.predicates import all_not_null
from reeltally.operators.joins import null_safe_join
from reeltally.operators.ranking import rank_globally, top_n, top_n_per_group


def daily_country_charts(metrics: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` movies per day and country, with their previous-day rank even if outside the top ``n``.

    To avoid a full sort, the previous rank is computed as one plus the number of movies that ranked higher.
    """
    group_cols = ["event_date", "country"]
    views = (
        metrics.filter(all_not_null(*group_cols, "movie_id"))
        .groupBy(*group_cols, "movie_id")
        .agg(total("total_views"))
    )
    top_movies = top_n_per_group(
        views, group_cols, n, [F.desc("total_views"), "movie_id"]
    )

    def get_previous_day_views(movie_col: str, views_col: str) -> DataFrame:
        return views.withColumn("event_date", F.date_add("event_date", 1)).toDF(
            *group_cols, movie_col, views_col
        )

    own_views = F.col("own_views")
    other_views = F.col("rival_views")
    ranks_higher = (other_views > own_views) | (
        (other_views == own_views) & (F.col("rival") < F.col("movie_id"))
    )
    join_keys = [*group_cols, "movie_id"]
    with_previous_views = top_movies.join(
        get_previous_day_views("movie_id", "own_views"), join_keys
    )
    previous_ranks = (
        null_safe_join(
            with_previous_views,
            get_previous_day_views("rival", "rival_views"),
            group_cols,
        )
        .groupBy(*join_keys)
        .agg((F.count_if(ranks_higher) + 1).cast("int").alias("previous_place"))
    )
    return top_movies.join(previous_ranks, join_keys, "left").select(
        *group_cols, "place", "movie_id", "total_views", "previous_place"
    )


def trending_movies(metrics: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` movies with the largest week-over-week gain in views, as of the latest date."""
    # Collect the date as a literal so that the filter can be pushed down to the scan.
    latest_date = F.lit(metrics.agg(F.max("event_date")).first()[0]).cast("date")
    recent = metrics.filter(
        all_not_null("movie_id")
        & (F.col("event_date") > F.date_sub(latest_date, 2 * DAYS_PER_WEEK))
    )

    def sum_views_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("total_views")).otherwise(0))

    movies = (
        recent.withColumn("age", F.datediff(latest_date, "event_date"))
        .groupBy("movie_id")
        .agg(
            sum_views_if(F.col("age") < DAYS_PER_WEEK).alias("recent_views"),
            sum_views_if(F.col("age") >= DAYS_PER_WEEK).alias("earlier_views"),
        )
        .withColumn("gain", F.col("recent_views") - F.col("earlier_views"))
        .withColumn("growth", F.try_divide("gain", "earlier_views"))
    )
    return top_n(movies, n, [F.desc("gain"), "movie_id"])


def watchlist_trend(metrics: DataFrame) -> DataFrame:
    """Compute watchlist adds per country and day, with adds per view, a rolling 7-day sum and a running total."""
    grouped = metrics.filter(all_not_null("country", "event_date")).groupBy(
        "country", "event_date"
    )
    date_window = Window.partitionBy("country").orderBy(F.unix_date("event_date"))
    return grouped.agg(
        total("watchlist_count", "watchlist_adds"), total("total_views")
    ).withColumns(
        {
            "adds_per_view": F.try_divide("watchlist_adds", "total_views"),
            "adds_7_days": F.sum("watchlist_adds").over(
                date_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
            ),
            "adds_to_date": F.sum("watchlist_adds").over(date_window),
        }
    )


def view_anomalies(
    metrics: DataFrame, baseline_days: int = DAYS_PER_WEEK, z_threshold: int = 3
) -> DataFrame:
    """Flag spikes and drops in each country's daily views by z-score against a trailing baseline.

    A date with no rows for a country counts as 0 views, so that outages are detected.
    """
    daily = metrics.filter(all_not_null("country", "event_date")).groupBy(
        "country", "event_date"
    )
    daily = daily.agg(total("total_views"))
    # Both collections have at most one entry per calendar day.
    all_dates = daily.agg(F.collect_set("event_date")).scalar()
    views_by_date = F.map_from_entries(
        F.collect_list(F.struct("event_date", "total_views"))
    )
    gap_filled = (
        daily.groupBy("country")
        .agg(views_by_date.alias("series"))
        .withColumn("calendar", all_dates)
        .withColumn("event_date", F.explode("calendar"))
        .withColumn(
            "total_views",
            F.coalesce(F.try_element_at("series", "event_date"), F.lit(0)),
        )
    )

    # Integer arithmetic avoids rounding errors for zero-variance baselines and values exactly at the threshold.
    n = baseline_days
    views = F.col("total_views").cast("decimal(19,0)")
    baseline_window = (
        Window.partitionBy("country").orderBy("event_date").rowsBetween(-n, -1)
    )
    baseline_aggs = {
        "known": F.count("*"),
        "sum": F.sum(views),
        "squares": F.sum(views * views),
    }
    scaled_residual = n * views - F.col("sum")
    scaled_variance = n * F.col("squares") - F.col("sum") * F.col("sum")
    stddev = F.sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return (
        gap_filled.withColumns(
            {
                name: aggregate.over(baseline_window)
                for name, aggregate in baseline_aggs.items()
            }
        )
        .filter(F.col("known") == n)
        .select(
            "country",
            "event_date",
            "total_views",
            (F.col("sum").cast("double") / n).alias("baseline_mean"),
            stddev.alias("baseline_sd"),
            F.try_divide(scaled_residual.cast("double") / n, stddev).alias("z_score"),
            (
                scaled_residual * scaled_residual * (n - 1)
                > scaled_variance * (n * z_threshold**2)
            ).alias("is_anomaly"),
        )
    )


def view_concentration(metrics: DataFrame) -> DataFrame:
    """Rank all movies by views and compute their cumulative share of total views."""
    movie_views = views_by(metrics, "movie_id")
    ranked = rank_globally(
        movie_views, [F.desc("total_views"), "movie_id"], running_views="total_views"
    )
    grand_total = (
        metrics.filter(all_not_null("movie_id")).agg(F.sum("total_views")).scalar()
    )
    return ranked.withColumn(
        "running_share", F.try_divide("running_views", grand_total)
    )
