"""Sessionization. Each ``play`` starts a new session for its user and movie; stops and inactivity do not end it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_day
from reeltally.functions.measures import total
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.joins import null_safe_join
from reeltally.operators.quantiles import values_at_ranks
from reeltally.operators.timeline import Timelines
from reeltally.schema import VIEWING_KEY
from reeltally.sources.workspace import materialize


def add_session_ids(
    events: DataFrame, prior_plays: DataFrame | None = None
) -> DataFrame:
    """Add ``session_id``: the running count of plays per user and movie, up to and including the event's timestamp.

    ``prior_plays`` optionally seeds the count, per user and movie, with the number of ``plays`` preceding ``events``.
    """
    timelines = Timelines.of(events, VIEWING_KEY)
    session_start_flag = F.when(is_action("play"), 1).otherwise(0)
    if prior_plays is None:
        return timelines.running(events, "session_id", F.sum, session_start_flag)
    # Seed rows have a null timestamp, so they sort first within their key.
    seeded = events.unionByName(
        prior_plays.select(*VIEWING_KEY, F.col("plays").alias("_plays")),
        allowMissingColumns=True,
    )
    sessionized = timelines.running(
        seeded, "session_id", F.sum, F.coalesce("_plays", session_start_flag)
    )
    return sessionized.filter(~all_not_null("_plays")).drop("_plays")


def enrich_events(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` and ``session_duration`` (reported watch time) to batch or streaming events."""
    return events.withColumns(
        {"event_date": utc_day(), "session_duration": F.col("duration_seconds")}
    )


def assign_sessions(events: DataFrame) -> DataFrame:
    """Return every event with its date, session id and watch time."""
    enriched = enrich_events(add_session_ids(events))
    return enriched.select(
        *events.columns, "event_date", "session_id", "session_duration"
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, watch time, pauses and seeks. Session 0 holds events before any play."""
    return (
        _sessionize_valid_events(events)
        .groupBy(*VIEWING_KEY, "session_id")
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(is_action("pause")).alias("pauses"),
            F.count_if(is_action("seek")).alias("seeks"),
            (F.count_if(is_action("stop")) > 0).alias("stopped"),
            F.sum("duration_seconds").alias("total_duration"),
        )
    )


def daily_session_metrics(events: DataFrame) -> DataFrame:
    """Compute session and viewer counts and the mean and exact median duration, by start date and starting device."""
    group_cols = ["event_date", "device"]
    sessions = (
        _sessionize_valid_events(events)
        .filter(F.col("session_id") > 0)
        .groupBy(*VIEWING_KEY, "session_id")
        .agg(
            utc_day(F.min("timestamp")).alias("event_date"),
            F.min(F.when(is_action("play"), F.col("device"))).alias("device"),
            total("duration_seconds", "seconds"),
        )
    )
    sessions = materialize(sessions.select(*group_cols, "user_id", "seconds"))
    stats = sessions.groupBy(*group_cols).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("viewers"),
        F.avg("seconds").alias("mean_seconds"),
    )
    median_ranks = {
        "lower": lambda n: F.shiftright(n + 1, 1),
        "upper": lambda n: F.shiftright(n, 1) + 1,
    }
    medians = values_at_ranks(
        sessions.groupBy(*group_cols, "seconds").count(),
        group_cols,
        "seconds",
        median_ranks,
    )
    medians = medians.select(
        *group_cols, ((F.col("lower") + F.col("upper")) / 2).alias("median_seconds")
    )
    return null_safe_join(stats, medians, group_cols)


def _sessionize_valid_events(events: DataFrame) -> DataFrame:
    return add_session_ids(events.filter(all_not_null(*VIEWING_KEY, "timestamp")))
