"""Sessionize each user's events into visits, split by an inactivity gap across all movies.

Spark's session windows are only emitted under a watermark, which drops late events that would merge two sessions.
Instead, each micro-batch is combined with nearby stored visits and an activity log in a single shuffle. Affected
visits are merged and their metrics are recomputed from the log, so the update is idempotent.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import (
    MINUTE,
    periods_since_epoch,
    add_seconds,
    utc_day,
    utc_day_range,
)
from reeltally.functions.measures import total
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.joins import null_safe_join
from reeltally.operators.sizing import tasks_for
from reeltally.schema import DATE, TIMESTAMP, LONG, TEXT, make_schema
from reeltally.sources import files
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.workspace import cached
from reeltally.streaming.runner import Run, start_update_stream

_VISIT = make_schema(
    user_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    event_count=LONG,
    movies_played=LONG,
    total_duration=LONG,
    end_date=DATE,
    start_date=DATE,
)
_ACTIVITY = make_schema(
    user_id=TEXT,
    played=TEXT,
    first_seen=TIMESTAMP,
    event_count=LONG,
    total_duration=LONG,
    event_date=DATE,
    batch_id=LONG,
)
_FIGURES = ("event_count", "movies_played", "total_duration")


def visits_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the visits table: one row per visit, partitioned by end and start date to allow pruning by day."""
    return PartitionedTable(spark, path, _VISIT, ("end_date", "start_date"))


def start_visits(
    events: DataFrame, path: str, run: Run, idle_minutes: int = 90
) -> StreamingQuery:
    """Start updating the visits table from a stream of typed events. A gap over ``idle_minutes`` starts a new visit."""
    spark = events.sparkSession
    table = visits_table(spark, path)
    log = PartitionedTable(
        spark, f"{run.checkpoint}/activity", _ACTIVITY, ("event_date", "batch_id")
    )
    idle_seconds = idle_minutes * MINUTE

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_activity(batch, idle_seconds)) as activity:
            log.replace(
                activity.withColumns(
                    {"event_date": utc_day("first_seen"), "batch_id": F.lit(batch_id)}
                )
            )
            _update_visits(activity, batch_id, log, table, idle_seconds)

    played = F.when(is_action("play"), F.col("movie_id")).alias("played")
    valid_events = events.filter(all_not_null("user_id", "timestamp")).select(
        "user_id", "timestamp", played, "duration_seconds"
    )
    return start_update_stream(valid_events, table, process_batch, run)


def _aggregate_activity(events: DataFrame, idle_seconds: int) -> DataFrame:
    """Aggregate events by user, played movie and ``idle_seconds`` time bucket. A bucket never spans two visits."""
    return events.groupBy(
        "user_id",
        periods_since_epoch("timestamp", idle_seconds).alias("period"),
        "played",
    ).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count("*").alias("event_count"),
        total("duration_seconds", "total_duration"),
    )


def _update_visits(
    activity: DataFrame,
    batch_id: int,
    log: PartitionedTable,
    table: PartitionedTable,
    idle_seconds: int,
) -> None:
    """Merge new activity into nearby visits, reading only the partitions that contain those visits."""
    table.recover()
    new_spans = activity.withColumnsRenamed(
        {"first_seen": "started_at", "last_seen": "ended_at"}
    ).drop("period")
    if not (
        days := log.slices_of(new_spans.select(_explode_days(margin=idle_seconds)))
    ):
        return
    is_nearby = F.exists(
        F.lit(days).cast("array<date>"),
        lambda day: day.between(F.col("start_date"), F.col("end_date")),
    )
    partitions = _find_overlapping_partitions(table, days)
    end_dates = {end for _, end in partitions}
    stored_visits = table.read(end_dates)
    nearby_visits = stored_visits.filter(is_nearby)
    other_days = set(log.slices()) - set(days)
    if any(_overlaps_days(partition, other_days) for partition in partitions):
        multi_day_visits = null_safe_join(
            nearby_visits.filter("start_date < end_date"),
            new_spans.select("user_id").distinct(),
            ["user_id"],
            "semi",
        )
        days = days + log.slices_of(multi_day_visits.select(_explode_days()))
    prior_activity = log.read(days).filter(F.col("batch_id") != batch_id)
    # Stored visits already cover all prior activity, so it does not need an end timestamp.
    prior_activity = prior_activity.withColumnRenamed("first_seen", "started_at").drop(
        "event_date", "batch_id"
    )
    spans = (
        new_spans.withColumn("is_new", F.lit(True))
        .unionByName(prior_activity, allowMissingColumns=True)
        .unionByName(
            nearby_visits.drop("end_date", "start_date"), allowMissingColumns=True
        )
    )
    # The log's row count already includes the new activity.
    spans = spans.repartition(
        tasks_for(table.spark, log.row_count(days) + table.row_count(end_dates)),
        "user_id",
    )
    merged = _merge_visit_spans(spans, idle_seconds).withColumns(
        {"end_date": utc_day("ended_at"), "start_date": utc_day("started_at")}
    )
    table.replace(merged.unionByName(stored_visits.filter(~is_nearby)), end_dates)


def _find_overlapping_partitions(
    table: PartitionedTable, days: Collection[str]
) -> list[tuple[str, str]]:
    """Return the (start date, end date) of each partition that overlaps any of ``days``."""
    first_day = min(days)
    return [
        (start, end)
        for end in table.slices()
        if end >= first_day
        for start in files.list_partition_values(
            table.spark, table.slice_path(end), "start_date"
        )
        if _overlaps_days((start, end), days)
    ]


def _overlaps_days(date_range: tuple[str, str], days: Collection[str]) -> bool:
    start, end = date_range
    return any(day in date_range or start < day < end for day in days)


def _explode_days(margin: int = 0) -> Column:
    """Explode a span into one row per UTC day it overlaps, after padding both ends by ``margin`` seconds."""
    return F.explode(
        utc_day_range(
            add_seconds("started_at", -margin), add_seconds("ended_at", margin)
        )
    ).alias("event_date")


def _merge_visit_spans(spans: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge each user's spans at most ``idle_seconds`` apart and recompute metrics for visits with new activity.

    Other visits keep their stored metrics. Stored visits are identified by a non-null ``movies_played``.
    Logged activity that falls outside both stored visits and new activity is ignored.
    """
    user_window = Window.partitionBy("user_id").orderBy(
        "started_at", F.desc("ended_at")
    )
    active_until = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stored = all_not_null("movies_played")

    def sum_activity(name: str) -> Column:
        return F.sum(F.when(~is_stored, F.col(name)))

    recomputed = (
        sum_activity("event_count"),
        F.count_distinct("played"),
        sum_activity("total_duration"),
    )
    metrics = [
        F.when(F.max("is_new"), metric)
        .otherwise(F.max(F.when(is_stored, F.col(name))))
        .alias(name)
        for name, metric in zip(_FIGURES, recomputed)
    ]
    is_visit_start = F.coalesce(
        F.col("started_at") > add_seconds(active_until, idle_seconds), F.lit(True)
    )
    return (
        spans.withColumn("after_break", is_visit_start)
        .withColumn(
            "visit",
            F.count_if("after_break").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *metrics,
        )
        .filter(all_not_null("ended_at"))
        .drop("visit")
    )
