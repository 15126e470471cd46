"""Queries that run the streaming jobs over stored data.

The data is replayed into a file-based topic in several batches, in arrival order. After each batch the job
restarts from its checkpoint, processes all available data, and stops.
"""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import DAY, utc_midnight, periods_since_epoch
from reeltally.lake.metrics import metrics_table
from reeltally.plans.sql_parts import (
    DECODED_EVENTS,
    EVENT_FIELDS,
    SESSION_NUMBER,
    TIMESTAMPED_EVENTS,
    daily_rollup_sql,
    total,
)
from reeltally.sources import tables
from reeltally.sources.topic import FolderTopic, replay, read_segment_stream
from reeltally.sources.workspace import new_folder
from reeltally.streaming import delivery, metrics, serving, sessions, visits
from reeltally.streaming.runner import Run

DELIVERIES = 3

Job = Callable[[DataFrame, str, Run], StreamingQuery]


def _time_quantile_bucket(df: DataFrame, time_col: str, num_buckets: int) -> Column:
    """Return each row's zero-based bucket by approximate quantile of ``time_col``. Nulls go in bucket 0."""
    quantiles = [i / num_buckets for i in range(1, num_buckets)]
    bounds = (
        df.agg(F.percentile_approx(F.unix_seconds(time_col), quantiles, 100)).first()[0]
        or []
    )
    return sum(
        (F.when(F.unix_seconds(time_col) > bound, 1).otherwise(0) for bound in bounds),
        F.lit(0),
    )


def _replay_through(job: Job, df: DataFrame, batch_key: Column) -> str:
    """Replay ``df`` in batches by ``batch_key``, run ``job`` to completion after each, and return the output path."""
    spark = df.sparkSession
    work_dir = new_folder(spark, "stream")
    for _ in replay(df, batch_key, f"{work_dir}/topic"):
        stream_df = read_segment_stream(spark, f"{work_dir}/topic", df.schema)
        job(
            stream_df, f"{work_dir}/table", Run(f"{work_dir}/checkpoint")
        ).awaitTermination()
    return f"{work_dir}/table"


def _replay_messages(job: Job, spark: SparkSession, data_dir: str) -> str:
    messages_df = tables.read_messages(spark, data_dir)
    return _replay_through(
        job, messages_df, _time_quantile_bucket(messages_df, "broker_time", DELIVERIES)
    )


STREAM_METRICS_TO_LAKE_SQL = daily_rollup_sql(TIMESTAMPED_EVENTS)


def stream_metrics_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: stream raw messages into the partitioned metrics table, including late events and the current day."""
    return metrics_table(
        spark, _replay_messages(metrics.start_metrics, spark, data_dir)
    ).read()


REFRESH_CLOSED_DAYS_SQL = f"""
    WITH events AS (
        SELECT *, broker_time::DATE AS run, date_trunc('day', timestamp) + INTERVAL 25 HOUR AS closes FROM {TIMESTAMPED_EVENTS}
    ),
    runs AS (
        SELECT run, max(max(timestamp)) OVER () AS seen_in_all,
            max(max(timestamp)) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
        FROM events GROUP BY run
    ),
    counted AS (FROM events JOIN runs USING (run) WHERE closes <= seen_in_all AND coalesce(closes > seen_before, true))
    {daily_rollup_sql("counted")}
"""


def refresh_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incrementally once per arrival day, appending the days finalized by a one-hour watermark."""
    arrival_day = periods_since_epoch("broker_time", DAY)
    path = _replay_through(
        metrics.start_closed_days, tables.read_messages(spark, data_dir), arrival_day
    )
    return metrics_table(spark, path).read()


STREAM_TAIL_TOPIC_SQL = f"""
    SELECT partition_id, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
        count(*) AS messages, last_offset - first_offset + 1 - messages AS missing_offsets,
        count(timestamp) AS timed_events
    FROM {DECODED_EVENTS} WHERE broker_time >= '2025-07-04' GROUP BY 1
"""


def stream_tail_topic(
    spark: SparkSession, data_dir: str, attach_on: dt.date = dt.date(2025, 7, 4)
) -> DataFrame:
    """Subscribe from the latest offsets at the start of ``attach_on``, skipping history, and count new messages."""
    work_dir = new_folder(spark, "stream")
    messages_df = tables.read_messages(spark, data_dir)
    topic = FolderTopic(f"{work_dir}/topic")
    run_config = Run(f"{work_dir}/checkpoint")
    is_historical = F.col("broker_time") < utc_midnight(attach_on)
    live_df = messages_df.filter(~is_historical)

    def consume_available() -> None:
        delivery.start_tail(
            topic.stream(spark, run_config.checkpoint), f"{work_dir}/table", run_config
        ).awaitTermination()

    list(replay(messages_df.filter(is_historical), F.lit(0), topic.path))
    consume_available()
    for _ in replay(
        live_df, _time_quantile_bucket(live_df, "broker_time", 2), topic.path
    ):
        consume_available()
    return delivery.consumption_table(spark, f"{work_dir}/table").read()


STREAM_DEDUPE_RETRIES_SQL = f"SELECT DISTINCT {EVENT_FIELDS} FROM {TIMESTAMPED_EVENTS}"


def stream_dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries so that each event is emitted exactly once."""
    path = _replay_messages(delivery.start_dedupe, spark, data_dir)
    return delivery.distinct_events_table(spark, path).read().drop("event_date")


STREAM_SESSIONS_SQL = f"""
    SELECT partition_id, message_offset, user_id, movie_id, action, timestamp, {SESSION_NUMBER} AS session_id
    FROM {TIMESTAMPED_EVENTS}
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign playback session IDs to streaming events, handling out-of-order arrival."""
    path = _replay_messages(sessions.start_sessions, spark, data_dir)
    return sessions.numbered_events_table(spark, path).read().drop("event_date")


STREAM_RATINGS_AFTER_PLAY_SQL = f"""
    WITH events AS (FROM {TIMESTAMPED_EVENTS} WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
    SELECT r.partition_id, r.message_offset, r.user_id, r.movie_id, r.rating, r.timestamp AS rated_at,
        if(p.timestamp >= r.timestamp - INTERVAL 6 HOUR, p.timestamp, NULL) AS played_at
    FROM (FROM events WHERE action = 'rate') r ASOF LEFT JOIN (FROM events WHERE action = 'play') p
        ON p.user_id = r.user_id AND p.movie_id = r.movie_id AND p.timestamp <= r.timestamp
"""


def stream_ratings_after_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed rating to the preceding play event to identify ratings given without watching."""
    path = _replay_messages(sessions.start_ratings_after_play, spark, data_dir)
    return sessions.matched_ratings_table(spark, path).read().drop("event_date")


STREAM_VIEWING_VISITS_SQL = f"""
    WITH gaps AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) + INTERVAL 90 MINUTE AS gap
        FROM user_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
    )
    SELECT user_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS event_count,
        count(DISTINCT movie_id) FILTER (action = 'play') AS movies_played,
        {total("duration_seconds")} AS total_duration
    FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit FROM gaps)
    GROUP BY user_id, visit
"""


def stream_viewing_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's streamed events into visits by inactivity gap, for binge-watching analysis."""
    events_df = tables.events(spark, data_dir)
    # Archived events have no arrival time, so no order is assumed: any event may land in any batch.
    path = _replay_through(
        visits.start_visits,
        events_df,
        F.pmod(F.xxhash64(*events_df.columns), F.lit(DELIVERIES)),
    )
    return visits.visits_table(spark, path).read().drop("end_date", "start_date")


STREAM_LIVE_METRICS_SQL = f"""
    SELECT timestamp::DATE AS event_date, country, count(user_id) AS total_views,
        count(DISTINCT user_id) AS viewers, {total("duration_seconds")} AS total_duration,
        count(*) FILTER (watchlist_added) AS watchlist_adds, avg(rating) AS avg_rating
    FROM {TIMESTAMPED_EVENTS} GROUP BY 1, 2
"""


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily metrics per country so that the dashboard includes the current day."""
    return serving.live_metrics_table(
        spark, _replay_messages(serving.start_live_metrics, spark, data_dir)
    ).read()


STREAM_TRENDING_WINDOWS_SQL = f"""
    WITH windows AS (
        SELECT time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
            movie_id
        FROM {TIMESTAMPED_EVENTS} WHERE action = 'play' AND movie_id IS NOT NULL
    )
    SELECT window_start,
        row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INTEGER AS place,
        movie_id, count(*) AS plays
    FROM windows GROUP BY window_start, movie_id QUALIFY place <= 10
"""


def stream_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played movies ('Trending now') over a one-hour window that slides every 15 minutes."""
    path = _replay_messages(serving.start_trending, spark, data_dir)
    return serving.trending_table(spark, path).read().drop("event_date")


STREAM_GENRE_HOURLY_SQL = f"""
    SELECT date_trunc('hour', timestamp) AS hour_start, lower(genres[1]) AS genre, count(*) AS event_count,
        count(*) FILTER (action = 'play') AS plays, {total("duration_seconds")} AS total_duration
    FROM {TIMESTAMPED_EVENTS} LEFT JOIN movie_catalog USING (movie_id) GROUP BY 1, 2
"""


def stream_genre_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream with the catalog and aggregate hourly plays and watch time per primary genre."""

    def start_job(messages_df: DataFrame, path: str, run_config: Run) -> StreamingQuery:
        return serving.start_genre_hours(
            messages_df, tables.catalog(spark, data_dir), path, run_config
        )

    return (
        serving.genre_hours_table(spark, _replay_messages(start_job, spark, data_dir))
        .read()
        .drop("event_date")
    )


STREAM_CONTINUE_WATCHING_SQL = f"""
    SELECT user_id, movie_id, action AS last_action, timestamp AS last_seen, device FROM {TIMESTAMPED_EVENTS}
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND action IN ('stop', 'pause', 'seek', 'play')
    QUALIFY action <> 'stop' AND 1 = row_number() OVER (
        PARTITION BY user_id, movie_id
        ORDER BY timestamp DESC, list_position(['stop', 'pause', 'seek', 'play'], action), device
    )
"""


def stream_continue_watching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's continue-watching list: movies whose latest playback action is not a stop."""
    path = _replay_messages(serving.start_continue_watching, spark, data_dir)
    return serving.continue_watching_table(spark, path).read().drop("user_bucket")
