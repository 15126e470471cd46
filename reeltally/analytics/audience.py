"""Audience analytics: active users, retention, profiles, plans and shared accounts.

Events are aggregated to one row per user and day or week before any window function. This limits skew: even
the most active account contributes at most one row per calendar day to a task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.clock import HOUR, MICROS, micros_between, utc_day, week_start
from reeltally.functions.measures import mean_rating, rating_weights, total
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.timeline import Timelines

_ACTIVITY_WINDOW_DAYS = {"users_7_days": 7, "users_28_days": 28}


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, new, 7-day and 28-day user counts for each day with activity.

    A user enters a trailing window on their first day or after a gap of at least the window length, and exits one
    window length after their last active day. The counts are running sums of these entries and exits.
    """
    user_days = (
        _filter_valid_events(events)
        .select("user_id", utc_day().alias("event_date"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    user_days = user_days.select(
        "event_date",
        F.datediff("event_date", F.lag("event_date").over(user_window)).alias(
            "since_last"
        ),
        F.datediff(F.lead("event_date").over(user_window), "event_date").alias(
            "until_next"
        ),
    )

    def count_gaps(gap_column: str, days: int) -> Column:
        return F.count_if(F.col(gap_column).isNull() | (F.col(gap_column) >= days))

    daily_counts = user_days.groupBy("event_date").agg(
        F.count("*").alias("daily_users"),
        F.count_if(F.col("since_last").isNull()).alias("new_users"),
        *[
            count_gaps("since_last", days).alias(f"entering_{days}")
            for days in _ACTIVITY_WINDOW_DAYS.values()
        ],
        *[
            count_gaps("until_next", days).alias(f"leaving_{days}")
            for days in _ACTIVITY_WINDOW_DAYS.values()
        ],
    )
    date_window = Window.orderBy(F.unix_date("event_date"))

    def count_trailing_users(days: int) -> Column:
        exits = F.sum(f"leaving_{days}").over(
            date_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return F.sum(f"entering_{days}").over(date_window) - F.coalesce(exits, F.lit(0))

    trailing_counts = [
        count_trailing_users(days).alias(name)
        for name, days in _ACTIVITY_WINDOW_DAYS.items()
    ]
    daily_counts = daily_counts.select(
        "event_date", "daily_users", "new_users", *trailing_counts
    )
    return daily_counts.withColumn(
        "stickiness", F.col("daily_users") / F.col("users_28_days")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by their first active week."""
    user_weeks = (
        _filter_valid_events(events)
        .select("user_id", week_start(utc_day()).alias("week"))
        .distinct()
    )
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every cohort member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohorts = cohort_activity.select(
        "cohort_week", "week_number", cohort_size.alias("cohort_size"), "active_users"
    )
    return cohorts.withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def user_profiles(events: DataFrame) -> DataFrame:
    """Return one row per user with activity metrics, longest daily streak, most used device and latest country."""
    events = events.filter(all_not_null("user_id"))
    movie_counts = (
        events.filter(is_action("play") & all_not_null("movie_id"))
        .groupBy("user_id")
        .agg(F.count_distinct("movie_id").alias("movies_played"))
    )
    activity = _aggregate_user_activity(events)
    profiles = activity.join(movie_counts, "user_id", "left").fillna(
        {"movies_played": 0}
    )
    return profiles.select(
        *activity.columns[:2], "movies_played", *activity.columns[2:]
    )


def _aggregate_user_activity(events: DataFrame) -> DataFrame:
    """Compute the profile metrics that roll up from a user's partial aggregates by day, country and device."""
    partial_aggregates = events.groupBy(
        "user_id", utc_day().alias("day"), "country", "device"
    ).agg(
        F.count("*").alias("event_count"),
        total("duration_seconds", "total_duration"),
        *rating_weights(),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    continues_streak = F.coalesce(
        F.datediff("day", F.lag("day").over(user_window)) <= 1, F.lit(False)
    )
    device_sort_key = F.when(
        all_not_null("device"), F.struct(-F.col("device_events"), "device")
    )
    country_sort_key = F.when(
        all_not_null("country", "day"), F.struct(-F.unix_micros("last_seen"), "country")
    )
    return (
        partial_aggregates.withColumn(
            "streak_start", F.when(~continues_streak, F.col("day"))
        )
        .withColumn(
            "streak", F.datediff("day", F.max("streak_start").over(user_window)) + 1
        )
        .withColumn(
            "device_events",
            F.sum("event_count").over(Window.partitionBy("user_id", "device")),
        )
        .groupBy("user_id")
        .agg(
            total("event_count"),
            total("total_duration"),
            mean_rating(weighted=True),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.size(F.collect_set("day")).cast("long").alias("active_days"),
            F.coalesce(F.max("streak"), F.lit(0)).cast("long").alias("longest_streak"),
            F.min(device_sort_key)["device"].alias("main_device"),
            F.min(country_sort_key)["country"].alias("last_country"),
        )
    )


def plan_engagement(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate activity and watch time by plan and home country, including inactive accounts."""
    activity = (
        events.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.count_if(is_action("play")).alias("plays"),
            total("duration_seconds", "total_duration"),
        )
    )
    return (
        accounts.join(activity, "user_id", "left")
        .groupBy("plan_name", "home_country")
        .agg(
            F.count("*").alias("accounts"),
            F.count("plays").alias("active_accounts"),
            total("plays"),
            total("total_duration"),
        )
        .withColumn(
            "hours_per_account", F.col("total_duration") / HOUR / F.col("accounts")
        )
    )


def shared_account_days(events: DataFrame, within_seconds: int = HOUR) -> DataFrame:
    """Find days on which an account has a play at most ``within_seconds`` after one in another country."""
    plays = events.filter(is_action("play") & all_not_null("user_id", "timestamp"))
    plays = plays.withColumn("country", F.upper(F.trim("country"))).filter(
        F.col("country") != ""
    )
    timelines = Timelines.of(plays, ["user_id"])
    # The latest play in another country is the one just before the latest change of country.
    other_country_ts = F.when(
        F.col("previous.country") != F.col("country"), F.col("previous.timestamp")
    )
    plays = timelines.running(
        timelines.steps(plays, "country"), "elsewhere_at", F.max, other_country_ts
    )
    conflict_ts = F.when(
        micros_between("elsewhere_at", "timestamp") <= within_seconds * MICROS,
        F.col("timestamp"),
    )
    return (
        plays.groupBy("user_id", utc_day().alias("event_date"))
        .agg(
            F.count(conflict_ts).alias("clashing_plays"),
            F.min(conflict_ts).alias("first_clash"),
            F.count_distinct("country").alias("countries"),
        )
        .filter(F.col("clashing_plays") > 0)
    )


def sample_events_by_user(
    events: DataFrame, fraction: float = 0.1, salt: str = "panel"
) -> DataFrame:
    """Return all events for a hash-sampled ``fraction`` of users. Selection depends only on the user id and salt."""
    num_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(salt), "user_id"), F.lit(num_buckets))
    return events.filter(all_not_null("user_id") & (bucket < fraction * num_buckets))


def user_totals(events: DataFrame) -> DataFrame:
    """Return the event count and seconds watched per user."""
    aggregations = [
        F.count("*").alias("event_count"),
        total("duration_seconds", "total_duration"),
    ]
    return events.groupBy("user_id").agg(*aggregations)


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id", "timestamp"))
