"""Aggregate raw messages into the metrics table, by continuous upserts or by appending finalised days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import DAY, add_seconds, utc_day
from reeltally.functions.measures import cell_measures
from reeltally.lake.metrics import PARTITION_COLUMNS, metrics_table
from reeltally.schema import CELL, CELL_KEY
from reeltally.streaming.runner import (
    Run,
    start_append_stream,
    start_update_stream,
    timed_events,
    with_watermark,
)

# Spark's initial watermark is the Unix epoch, which would drop pre-1970 events even from the first batch. Event
# times are therefore shifted forward by 2,000 years, a whole number of Gregorian calendar cycles.
_DAYS_AHEAD = 730_485

_FIELDS = (
    "timestamp",
    "user_id",
    "movie_id",
    "country",
    "device",
    "duration_seconds",
    "rating",
    "watchlist_added",
)


def stream_daily_metrics(events: DataFrame, lateness: str | None = None) -> DataFrame:
    """Aggregate a stream into daily metrics, using one-day windows so that a watermark can finalise them."""
    return (
        with_watermark(
            events.withColumn("timestamp", add_seconds("timestamp", _DAYS_AHEAD * DAY)),
            lateness,
        )
        .groupBy(F.window("timestamp", "1 day"), "movie_id", "country", "device")
        .agg(*cell_measures())
        .withColumn("event_date", F.date_sub(utc_day("window.start"), _DAYS_AHEAD))
        .select(CELL.names)
    )


def start_metrics(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Upsert daily metrics, including the current day, rewriting only partitions with changed rows.

    All late events are counted, unless ``lateness`` sets a watermark that lets Spark evict state for older days.
    """
    table = metrics_table(messages.sparkSession, path)
    daily_metrics = stream_daily_metrics(
        table.as_stored(timed_events(messages, _FIELDS)), lateness
    )
    return start_update_stream(
        daily_metrics, table, lambda changed, _: table.upsert(changed, CELL_KEY), run
    )


def start_closed_days(
    messages: DataFrame,
    path: str,
    run: Run,
    lateness: str = "1 hour",
    files_per_partition: int = 1,
) -> StreamingQuery:
    """Append each day's metrics once the watermark (latest event time minus ``lateness``) passes the end of the day.

    Written rows are immutable: open days stay in checkpointed state, and late events for closed days are dropped.
    A partition has one row per movie regardless of event volume; raise ``files_per_partition`` for a very large catalog.
    """
    table = metrics_table(messages.sparkSession, path)
    daily_metrics = stream_daily_metrics(
        table.as_stored(timed_events(messages, _FIELDS)), lateness
    )
    file_bucket = F.pmod(F.xxhash64("movie_id"), F.lit(files_per_partition))
    return start_append_stream(
        daily_metrics.repartition(*PARTITION_COLUMNS, file_bucket), table, run
    )
