"""Audience queries: exact user counts, user profiles and sketch-based approximations."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import audience, sketches
from reeltally.plans.sql_parts import total
from reeltally.sources import tables
from reeltally.sources.workspace import new_folder

_USER_DAYS = """(
    SELECT DISTINCT user_id, timestamp::DATE AS day FROM user_events
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)"""

ACTIVE_USERS_SQL = f"""
    WITH days AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM {_USER_DAYS})
    SELECT event_date, count(*) FILTER (day = event_date) AS daily_users,
        count(*) FILTER (first_day = event_date) AS new_users,
        count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7_days,
        count(DISTINCT user_id) AS users_28_days, daily_users / users_28_days AS stickiness
    FROM (SELECT DISTINCT day AS event_date FROM days) JOIN days ON day BETWEEN event_date - 27 AND event_date
    GROUP BY 1
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts, plus new users per day."""
    return audience.active_users(tables.events(spark, data_dir))


COHORT_RETENTION_SQL = f"""
    WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', day)::DATE AS week FROM {_USER_DAYS}),
    members AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY 1),
    sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY 1)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
        count(*) AS active_users, count(*) / cohort_size AS retention
    FROM weeks JOIN members USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    return audience.cohort_retention(tables.events(spark, data_dir))


USER_PROFILES_SQL = f"""
    WITH runs AS (
        SELECT user_id, count(*) AS length FROM (
            SELECT user_id, day - row_number() OVER (PARTITION BY user_id ORDER BY day)::INTEGER AS run
            FROM {_USER_DAYS}
        ) GROUP BY user_id, run
    ),
    events AS (SELECT *, count(device) OVER (PARTITION BY user_id, device) AS device_rows FROM user_events)
    SELECT user_id, count(*) AS event_count, count(DISTINCT movie_id) FILTER (action = 'play') AS movies_played,
        {total("duration_seconds")} AS total_duration, avg(rating) AS avg_rating, min(timestamp) AS first_seen,
        max(timestamp) AS last_seen, count(DISTINCT timestamp::DATE) AS active_days,
        coalesce(max(longest), 0) AS longest_streak, first(device ORDER BY device_rows DESC, device) AS main_device,
        first(country ORDER BY timestamp DESC, country)
            FILTER (country IS NOT NULL AND timestamp IS NOT NULL) AS last_country
    FROM events LEFT JOIN (SELECT user_id, max(length) AS longest FROM runs GROUP BY 1) USING (user_id)
    WHERE user_id IS NOT NULL GROUP BY 1
"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users table with each user's activity, viewing habits and latest country."""
    return tables.save(
        audience.user_profiles(tables.events(spark, data_dir)),
        new_folder(spark, "users"),
    )


PLAN_ENGAGEMENT_SQL = f"""
    SELECT plan_name, home_country, count(DISTINCT a.user_id) AS accounts,
        count(DISTINCT e.user_id) AS active_accounts, count(*) FILTER (action = 'play') AS plays,
        {total("duration_seconds")} AS total_duration, total_duration / 3600 / accounts AS hours_per_account
    FROM user_accounts a LEFT JOIN user_events e ON a.user_id = e.user_id GROUP BY 1, 2
"""


def plan_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and watch time by subscription plan and home country, including inactive accounts."""
    return audience.plan_engagement(
        tables.accounts(spark, data_dir), tables.events(spark, data_dir)
    )


SHARED_ACCOUNT_DAYS_SQL = """
    WITH plays AS (
        SELECT DISTINCT user_id, upper(trim(country, ' ')) AS land, timestamp FROM user_events
        WHERE action = 'play' AND user_id IS NOT NULL AND timestamp IS NOT NULL AND land <> ''
    ),
    marked AS (
        SELECT *, EXISTS (
            FROM plays b WHERE b.user_id = a.user_id AND b.land <> a.land
                AND b.timestamp BETWEEN a.timestamp - INTERVAL 1 HOUR AND a.timestamp
        ) AS clash
        FROM plays a
    )
    SELECT user_id, timestamp::DATE AS event_date, count(*) FILTER (clash) AS clashing_plays,
        min(timestamp) FILTER (clash) AS first_clash, count(DISTINCT land) AS countries
    FROM marked GROUP BY 1, 2 HAVING bool_or(clash)
"""


def shared_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an account started playback in different countries within an hour."""
    return audience.shared_account_days(tables.events(spark, data_dir))


def sample_user_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return per-user totals."""
    sampled = tables.save(
        audience.sample_events_by_user(tables.events(spark, data_dir)),
        new_folder(spark, "panel"),
    )
    return audience.user_totals(sampled)


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers per movie."""
    return sketches.unique_viewers(tables.events(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one audience sketch per day and country, and estimate weekly reach from the sketches alone."""
    daily_sketches = sketches.daily_audience_sketches(tables.events(spark, data_dir))
    return sketches.weekly_reach(
        tables.save(daily_sketches, new_folder(spark, "audiences"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of reported watch time per action and device."""
    return sketches.duration_quantiles(tables.events(spark, data_dir))


def approx_heavy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find heavy hitters: movies that account for at least 0.5% of all events."""
    return sketches.heavy_hitter_movies(tables.events(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the 50 most played movies."""
    return sketches.audience_overlap(tables.events(spark, data_dir))
