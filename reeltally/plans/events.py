"""Event queries: decoding, publishing, aggregation and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import schema
from reeltally.analytics import quality, rollup
from reeltally.functions import codec
from reeltally.plans.sql_parts import (
    DECODED_EVENTS,
    EVENT_FIELDS,
    daily_rollup_sql,
    total,
)
from reeltally.sources import tables
from reeltally.sources.topic import FolderTopic, Topic
from reeltally.sources.workspace import new_folder


def publish_events(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish every archived event, by default to a new folder topic, then read back and decode the messages."""
    topic = topic or FolderTopic(new_folder(spark, "topic"))
    topic.publish(tables.events(spark, data_dir))
    parsed_messages = codec.parse_messages(topic.read(spark))
    return parsed_messages.select(
        "partition_id", F.col("value").cast("string"), *schema.EVENT.names
    )


DECODE_EVENTS_SQL = (
    f"SELECT partition_id, message_offset, {EVENT_FIELDS} FROM {DECODED_EVENTS}"
)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every retained message into a typed event, with nulls for fields that cannot be parsed."""
    return codec.decode_events(tables.read_messages(spark, data_dir))


DAILY_METRICS_SQL = daily_rollup_sql("user_events", stored=False)


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, watch time, average rating and watchlist adds by day, movie, country and device."""
    return rollup.daily_metrics(tables.events(spark, data_dir))


WEIGHTED_RATINGS_SQL = f"""
    WITH cells AS (
        SELECT country, count(*) AS n, sum(rating) AS stars FROM user_events WHERE rating IS NOT NULL
        GROUP BY timestamp::DATE, movie_id, country, device
    )
    SELECT country, {total("n")} AS ratings, count(*) AS rated_cells, avg(stars / n) AS cell_mean,
        sum(stars) / sum(n) AS weighted_mean
    FROM cells GROUP BY ROLLUP (country) HAVING country IS NOT NULL OR grouping(country) = 1
"""


def weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's weighted mean rating with the dashboard's unweighted mean of cell means."""
    return rollup.weighted_ratings(tables.events(spark, data_dir))


DEDUPE_EVENTS_SQL = (
    f"SELECT {EVENT_FIELDS}, count(*) AS copies FROM user_events GROUP BY ALL"
)


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by retries and write each archived event with its occurrence count."""
    return tables.save(
        quality.dedupe_events(tables.events(spark, data_dir)),
        new_folder(spark, "events"),
    )


_FIELD_RULES = {
    "user_id": "regexp_full_match(user_id, 'user_[0-9]+')",
    "movie_id": "regexp_full_match(movie_id, 'movie_[0-9]+')",
    "action": f"action IN {schema.ACTIONS}",
    "timestamp": "true",
    "duration_seconds": "duration_seconds BETWEEN 0 AND 3600",
    "country": f"country IN {schema.COUNTRIES}",
    "device": f"device IN {schema.DEVICES}",
    "platform": f"platform IN {schema.PLATFORMS}",
    "rating": "rating BETWEEN 1 AND 5",
    "watchlist_added": "true",
}
EVENT_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
        count(DISTINCT {name}) AS distinct_values, count(*) FILTER (NOT ({rule})) AS invalid_rows
    FROM user_events"""
    for name, rule in _FIELD_RULES.items()
)


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, distinct and invalid values in each column of the event archive."""
    return quality.event_quality_profile(tables.events(spark, data_dir))


INGEST_LAG_SQL = f"""
    SELECT broker_time::DATE AS arrival_date, partition_id, count(*) AS messages,
        count(*) - count(delay) AS untimed, count(*) FILTER (delay < 0) AS early,
        count(*) FILTER (delay > 3600000000) AS over_one_hour,
        list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_lag,
        list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_lag,
        max(delay) AS max_lag
    FROM (SELECT *, epoch_us(broker_time) - epoch_us(timestamp) AS delay FROM {DECODED_EVENTS})
    GROUP BY 1, 2
"""


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from event time to broker time, as a guide for setting watermark delays."""
    return quality.ingest_lag(tables.read_messages(spark, data_dir))


OFFSET_GAPS_SQL = """
    SELECT partition_id, lag(message_offset) OVER w + 1 AS first_missing, message_offset - 1 AS last_missing,
        message_offset - lag(message_offset) OVER w - 1 AS missing_messages,
        lag(broker_time) OVER w AS time_before, broker_time AS time_after
    FROM event_messages WINDOW w AS (PARTITION BY partition_id ORDER BY message_offset)
    QUALIFY missing_messages > 0
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which a consumer that tolerates data loss would silently skip."""
    return quality.offset_gaps(tables.read_messages(spark, data_dir))
