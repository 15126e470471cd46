"""Playback queries: sessions, action sequences and viewing load over time."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.analytics import journeys, load, sessions
from reeltally.plans.sql_parts import KNOWN_EVENTS, SESSION_NUMBER, total
from reeltally.schema import ACTIONS
from reeltally.sources import tables

ASSIGN_SESSIONS_SQL = f"""
    SELECT *, timestamp::DATE AS event_date, {SESSION_NUMBER} AS session_id, duration_seconds AS session_duration
    FROM user_events
"""


def assign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the event date and playback session ID to every archived event."""
    return sessions.assign_sessions(tables.events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
    SELECT user_id, movie_id, session_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
        count(*) AS event_count, count(*) FILTER (action = 'pause') AS pauses,
        count(*) FILTER (action = 'seek') AS seeks, count(*) FILTER (action = 'stop') > 0 AS stopped,
        sum(duration_seconds)::BIGINT AS total_duration
    FROM (SELECT *, {SESSION_NUMBER} AS session_id FROM {KNOWN_EVENTS}) GROUP BY 1, 2, 3
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per playback session with its start and end times, watch time, and pause and seek counts."""
    return sessions.session_summary(tables.events(spark, data_dir))


DAILY_SESSION_METRICS_SQL = f"""
    WITH starts AS (
        SELECT user_id, movie_id, timestamp AS began, min(device) AS device
        FROM {KNOWN_EVENTS} WHERE action = 'play' GROUP BY 1, 2, 3
    ),
    lengths AS (
        SELECT s.*, {total("duration_seconds")} AS seconds FROM {KNOWN_EVENTS} e
        ASOF JOIN starts s ON e.user_id = s.user_id AND e.movie_id = s.movie_id AND e.timestamp >= s.began
        GROUP BY 1, 2, 3, 4
    )
    SELECT began::DATE AS event_date, device, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
        avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
    FROM lengths GROUP BY 1, 2
"""


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and mean and median session duration by day and device."""
    return sessions.daily_session_metrics(tables.events(spark, data_dir))


def _transitions_sql(column: str, condition: str) -> str:
    return f"""(
        SELECT user_id, lag({column}) OVER w AS from_{column}, {column} AS to_{column},
            (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 1e6 AS gap
        FROM (SELECT DISTINCT user_id, movie_id, timestamp, {column} FROM {KNOWN_EVENTS} WHERE {condition})
        WINDOW w AS (PARTITION BY user_id, movie_id ORDER BY timestamp, {column})
    )"""


ACTION_TRANSITIONS_SQL = f"""
    SELECT from_action, to_action, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_action) AS probability, avg(gap) AS mean_gap_seconds
    FROM {_transitions_sql("action", "action IS NOT NULL")} WHERE from_action IS NOT NULL GROUP BY 1, 2
"""


def action_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts, probabilities and mean time between consecutive player actions."""
    return journeys.action_transitions(tables.events(spark, data_dir))


DEVICE_HANDOFFS_SQL = f"""
    SELECT from_device, to_device, count(*) AS handoffs, count(DISTINCT user_id) AS viewers,
        count(*) FILTER (gap <= 3600) AS within_hour
    FROM {_transitions_sql("device", "action = 'play' AND device IS NOT NULL")} WHERE from_device <> to_device GROUP BY 1, 2
"""


def device_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device switches between a viewer's consecutive plays of the same movie, by device pair."""
    return journeys.device_handoffs(tables.events(spark, data_dir))


ACTION_MIX_SQL = f"""
    SELECT country, platform, count(*) FILTER (action = 'play') AS plays,
        count(*) FILTER (action = 'pause') AS pauses, count(*) FILTER (action = 'stop') AS stops,
        count(*) FILTER (action = 'seek') AS seeks, count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (action = 'comment') AS comments, count(*) FILTER (action = 'rate') AS rates,
        count(*) FILTER (action = 'add_to_watchlist') AS watchlist_adds,
        count(*) FILTER (action IS NULL OR action NOT IN {ACTIONS}) AS other_actions, count(*) AS event_count
    FROM user_events GROUP BY 1, 2
"""


def action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by country and platform, pivoted to one column per action."""
    return journeys.action_mix(tables.events(spark, data_dir))


def _first_action_sql(action: str, after: str | None = None) -> str:
    filter_prefix = (
        f"JOIN {after} USING (user_id, movie_id) WHERE timestamp >= {after}.reached AND"
        if after
        else "WHERE"
    )
    return f"""(
        SELECT user_id, movie_id, min(timestamp) AS reached FROM {KNOWN_EVENTS} {filter_prefix} action = '{action}'
        GROUP BY 1, 2
    )"""


ENGAGEMENT_FUNNEL_SQL = f"""
    WITH plays AS {_first_action_sql("play")}, stops AS {_first_action_sql("stop", "plays")}, rates AS {_first_action_sql("rate", "stops")}
    SELECT movie_id, count(*) AS played, count(stops.reached) AS stopped, count(rates.reached) AS rated,
        rated / played AS conversion
    FROM plays LEFT JOIN stops USING (user_id, movie_id) LEFT JOIN rates USING (user_id, movie_id) GROUP BY 1
"""


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each funnel step (play, stop, rate) for each movie."""
    return journeys.engagement_funnel(tables.events(spark, data_dir))


WATCHLIST_CONVERSION_SQL = f"""
    WITH added AS {_first_action_sql("add_to_watchlist")}, played AS {_first_action_sql("play", "added")},
    waits AS (
        SELECT added.reached::DATE AS add_date, (epoch_us(played.reached) - epoch_us(added.reached)) / 1e6 AS wait
        FROM added LEFT JOIN played USING (user_id, movie_id)
    )
    SELECT add_date, count(*) AS adds, count(*) FILTER (wait <= 168 * 3600) AS converted,
        converted / adds AS conversion, avg(wait) FILTER (wait <= 168 * 3600) AS mean_wait_seconds
    FROM waits GROUP BY 1
"""


def watchlist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watchlist-to-play conversion rate and mean time to conversion."""
    return journeys.watchlist_conversion(tables.events(spark, data_dir))


PEAK_CONCURRENCY_SQL = """
    WITH spans AS (
        SELECT user_id, country, timestamp AS began, timestamp + to_seconds(duration_seconds) AS ended
        FROM user_events WHERE user_id IS NOT NULL AND country IS NOT NULL AND timestamp IS NOT NULL
            AND duration_seconds BETWEEN 1 AND 3600
    ),
    edges AS (
        SELECT country, user_id, instant, sum(change) AS change FROM (
            SELECT country, user_id, unnest([began, ended, date_trunc('day', ended)]) AS instant,
                unnest([1, -1, 0]) AS change
            FROM spans
        ) GROUP BY 1, 2, 3
    ),
    depths AS (SELECT *, sum(change) OVER (PARTITION BY country, user_id ORDER BY instant) AS depth FROM edges),
    levels AS (
        SELECT country, instant,
            sum(sum(sign(depth) - sign(depth - change))) OVER (PARTITION BY country ORDER BY instant) AS viewers
        FROM depths GROUP BY 1, 2
    )
    SELECT country, instant::DATE AS event_date, viewers::BIGINT AS peak_viewers, instant AS peak_time
    FROM levels WHERE viewers > 0
    QUALIFY row_number() OVER (PARTITION BY country, event_date ORDER BY viewers DESC, instant) = 1
"""


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent viewers by country and day for capacity planning."""
    return load.peak_concurrency(tables.events(spark, data_dir))


VIEWING_BY_HOUR_SQL = """
    WITH spans AS (
        SELECT country, date_trunc('second', timestamp) AS began, began + to_seconds(duration_seconds) AS ended
        FROM user_events WHERE timestamp IS NOT NULL AND duration_seconds BETWEEN 1 AND 3600
    ),
    hours AS (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS slot FROM spans)
    SELECT country, isodow(slot)::INTEGER AS day_of_week, hour(slot)::INTEGER AS hour_of_day,
        sum(epoch(least(ended, slot + INTERVAL 1 HOUR)) - epoch(greatest(began, slot)))::BIGINT AS watch_seconds
    FROM hours GROUP BY 1, 2, 3
"""


def viewing_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate watch time by country, day of week and hour to identify peak viewing hours."""
    return load.viewing_by_hour(tables.events(spark, data_dir))
