"""Queries for viewing trends over time and the distribution of views across the catalog."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import catalog, trends
from reeltally.plans.sql_parts import MEAN_RATING, total
from reeltally.sources import tables
from reeltally.sources.workspace import new_folder

DAILY_COUNTRY_CHARTS_SQL = f"""
    WITH charts AS (
        SELECT *, row_number() OVER (
            PARTITION BY event_date, country ORDER BY total_views DESC, movie_id
        )::INTEGER AS place
        FROM (
            SELECT event_date, country, movie_id, {total("total_views")} AS total_views FROM stored_metrics
            WHERE event_date IS NOT NULL AND country IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2, 3
        )
    )
    SELECT a.event_date, a.country, a.place, a.movie_id, a.total_views, b.place AS previous_place
    FROM charts a
    LEFT JOIN charts b ON b.event_date + 1 = a.event_date AND b.country = a.country AND b.movie_id = a.movie_id
    WHERE a.place <= 10
"""


def daily_country_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten movies per country, with each movie's rank on the previous day."""
    return trends.daily_country_charts(tables.cells(spark, data_dir))


TRENDING_MOVIES_SQL = f"""
    WITH aged AS (SELECT *, max(event_date) OVER () - event_date AS age FROM stored_metrics),
    movies AS (
        SELECT movie_id, {total("if(age < 7, total_views, 0)")} AS recent_views,
            {total("if(age >= 7, total_views, 0)")} AS earlier_views, recent_views - earlier_views AS gain
        FROM aged WHERE age < 14 AND movie_id IS NOT NULL GROUP BY 1
    )
    SELECT row_number() OVER (ORDER BY gain DESC, movie_id)::INTEGER AS place, *,
        gain / nullif(earlier_views, 0) AS growth
    FROM movies QUALIFY place <= 100
"""


def trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 movies with the largest week-over-week gain in views for the latest week."""
    return trends.trending_movies(tables.cells(spark, data_dir))


WATCHLIST_TREND_SQL = f"""
    WITH days AS (
        SELECT country, event_date, {total("watchlist_count")} AS watchlist_adds,
            {total("total_views")} AS total_views
        FROM stored_metrics WHERE country IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
    )
    SELECT a.*, a.watchlist_adds / nullif(a.total_views, 0) AS adds_per_view,
        {total("if(a.event_date - b.event_date < 7, b.watchlist_adds, 0)")} AS adds_7_days,
        {total("b.watchlist_adds")} AS adds_to_date
    FROM days a JOIN days b ON a.country = b.country AND b.event_date <= a.event_date GROUP BY 1, 2, 3, 4
"""


def watchlist_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, rolling 7-day and cumulative watchlist adds per country."""
    return trends.watchlist_trend(tables.cells(spark, data_dir))


VIEW_ANOMALIES_SQL = f"""
    WITH cells AS (SELECT * FROM stored_metrics WHERE country IS NOT NULL AND event_date IS NOT NULL),
    grid AS (
        SELECT country, unnest((SELECT list(DISTINCT event_date) FROM cells)) AS event_date
        FROM (SELECT DISTINCT country FROM cells)
    ),
    days AS (
        SELECT country, event_date, {total("total_views")} AS total_views
        FROM grid LEFT JOIN cells USING (country, event_date) GROUP BY 1, 2
    ),
    compared AS (
        SELECT *, avg(total_views) OVER w AS baseline_mean, stddev_samp(total_views) OVER w AS baseline_sd
        FROM days WINDOW w AS (PARTITION BY country ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER w = 7
    )
    SELECT *, (total_views - baseline_mean) / nullif(baseline_sd, 0) AS z_score,
        abs(total_views - baseline_mean) > 3 * baseline_sd AS is_anomaly
    FROM compared
"""


def view_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's daily views with the preceding week's baseline and flag spikes and drops."""
    return trends.view_anomalies(tables.cells(spark, data_dir))


VIEW_CONCENTRATION_SQL = f"""
    SELECT *, row_number() OVER w AS place, (sum(total_views) OVER w)::BIGINT AS running_views,
        sum(total_views) OVER w / nullif(sum(total_views) OVER (), 0) AS running_share
    FROM (
        SELECT movie_id, {total("total_views")} AS total_views
        FROM stored_metrics WHERE movie_id IS NOT NULL GROUP BY 1
    )
    WINDOW w AS (ORDER BY total_views DESC, movie_id)
"""


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by views, with their cumulative share of the total."""
    return trends.view_concentration(tables.cells(spark, data_dir))


GENRE_METRICS_SQL = f"""
    WITH listed AS (
        SELECT DISTINCT movie_id, lower(entry) AS genre
        FROM (SELECT movie_id, unnest(genres) AS entry FROM movie_catalog) WHERE entry IS NOT NULL
    )
    SELECT date_trunc('week', event_date)::DATE AS week_start, genre, count(DISTINCT movie_id) AS movies,
        {total("total_views")} AS total_views, {total("total_duration")} AS total_duration,
        {MEAN_RATING} AS avg_rating, {total("watchlist_count")} AS watchlist_count
    FROM stored_metrics LEFT JOIN listed USING (movie_id) WHERE event_date IS NOT NULL GROUP BY 1, 2
"""


def genre_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly views, watch time, average rating and watchlist adds per genre."""
    return catalog.genre_metrics(
        tables.cells(spark, data_dir), tables.catalog(spark, data_dir)
    )


MOVIE_SCORECARD_SQL = f"""
    SELECT coalesce(c.movie_id, e.movie_id) AS movie_id, c.movie_id IS NOT NULL AS in_catalog, title,
        count(user_id) AS total_views, count(*) FILTER (action = 'play') AS plays,
        count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'comment') AS comments,
        count(DISTINCT user_id) FILTER (action = 'play') AS viewers,
        {total("duration_seconds")} AS total_duration, count(*) FILTER (watchlist_added) AS watchlist_count,
        avg(rating) AS avg_rating
    FROM movie_catalog c FULL JOIN (FROM user_events WHERE movie_id IS NOT NULL) e ON c.movie_id = e.movie_id
    GROUP BY 1, 2, 3
"""


def movie_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movies table: audience and engagement metrics for every movie in the catalog or the events."""
    scorecard_df = catalog.movie_scorecard(
        tables.events(spark, data_dir), tables.catalog(spark, data_dir)
    )
    return tables.save(scorecard_df, new_folder(spark, "movies"))


COMPLETION_RATES_SQL = """
    WITH progress AS (
        SELECT movie_id,
            least(sum(if(duration_seconds BETWEEN 0 AND 3600, duration_seconds, 0)) / runtime_seconds, 1) AS part
        FROM (SELECT DISTINCT * FROM user_events) JOIN movie_catalog USING (movie_id)
        WHERE user_id IS NOT NULL AND runtime_seconds > 0
        GROUP BY movie_id, user_id, runtime_seconds HAVING bool_or(action = 'play')
    )
    SELECT movie_id, count(*) AS viewers, count(*) FILTER (part >= 0.5) AS reached_half,
        count(*) FILTER (part >= 0.9) AS finished, avg(part) AS mean_progress
    FROM progress GROUP BY 1
"""


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean viewing progress and completion counts per movie."""
    return catalog.completion_rates(
        tables.events(spark, data_dir), tables.catalog(spark, data_dir)
    )
