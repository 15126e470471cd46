"""Hourly watch time and peak concurrency. Each event spans ``duration_seconds`` starting at its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.clock import DAY, HOUR, MICROS, MINUTE, periods_since_epoch
from reeltally.functions.generators import explode_rows
from reeltally.functions.predicates import all_not_null, has_watch_time

_DAY_MICROS = DAY * MICROS
_HOURS_PER_WEEK = 168
# Offset of the Unix epoch (a Thursday) from the start of its week, in hours.
_EPOCH_HOUR_OF_WEEK = 72


def viewing_by_hour(events: DataFrame) -> DataFrame:
    """Sum seconds watched by country and UTC hour of the week, splitting events that cross into the next hour."""
    hour = periods_since_epoch("timestamp", HOUR) + _EPOCH_HOUR_OF_WEEK
    first_hour_seconds = F.least(
        F.col("duration_seconds"),
        HOUR - F.pmod(F.unix_seconds("timestamp"), F.lit(HOUR)),
    )
    segments = explode_rows(
        {"hour": hour, "seconds": first_hour_seconds},
        {"hour": hour + 1, "seconds": F.col("duration_seconds") - first_hour_seconds},
    )
    return (
        events.filter(all_not_null("timestamp") & has_watch_time())
        .select("country", segments)
        .filter(F.col("seconds") > 0)
        .groupBy("country", F.pmod("hour", F.lit(_HOURS_PER_WEEK)).alias("hour"))
        .agg(F.sum("seconds").alias("watch_seconds"))
        .select(
            "country",
            (F.floor(F.col("hour") / 24) + 1).cast("int").alias("day_of_week"),
            (F.col("hour") % 24).cast("int").alias("hour_of_day"),
            "watch_seconds",
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute peak concurrent viewers, and when the peak is first reached, per country and UTC day.

    Running sums of interval starts and ends are computed in parallel within each minute. Only each minute's net
    change and local peak are then combined in order, so a task handles at most 1,440 rows per country and day.
    """
    day_keys = ["country", "day"]
    endpoints = explode_rows(
        {"at": F.col("start"), "change": F.lit(1)},
        {"at": F.col("end"), "change": F.lit(-1)},
    )
    deltas = (
        _merge_activity_intervals(events)
        .select(*day_keys, endpoints)
        .filter(F.col("at") < _DAY_MICROS)
        .groupBy(*day_keys, "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("minute", F.floor(F.col("at") / (MINUTE * MICROS)))
    )
    first_peak = F.max(F.struct("level", (-F.col("at")).alias("earliness"))).alias(
        "peak"
    )
    minute_stats = (
        deltas.withColumn(
            "level",
            F.sum("change").over(Window.partitionBy(*day_keys, "minute").orderBy("at")),
        )
        .groupBy(*day_keys, "minute")
        .agg(F.sum("change").alias("change"), first_peak)
    )
    starting_level = F.sum("change").over(
        Window.partitionBy(*day_keys).orderBy("minute")
    ) - F.col("change")
    return (
        minute_stats.withColumns(
            {
                "level": starting_level + F.col("peak.level"),
                "at": -F.col("peak.earliness"),
            }
        )
        .groupBy(*day_keys)
        .agg(first_peak)
        .select(
            "country",
            F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
            F.col("peak.level").alias("peak_viewers"),
            F.timestamp_micros(
                F.col("day") * _DAY_MICROS - F.col("peak.earliness")
            ).alias("peak_time"),
        )
    )


def _merge_activity_intervals(events: DataFrame) -> DataFrame:
    """Return non-overlapping activity intervals per user and country, as ``start, end`` microseconds in a ``day``."""
    day = periods_since_epoch("timestamp", DAY)
    start = F.pmod(F.unix_micros("timestamp"), F.lit(_DAY_MICROS))
    end = start + F.col("duration_seconds").cast("long") * MICROS
    segments = explode_rows(
        {
            "day": day,
            "second": F.floor(start / MICROS),
            "start": start,
            "end": F.least(end, F.lit(_DAY_MICROS)),
        },
        {
            "day": day + 1,
            "second": F.lit(-1),
            "start": F.lit(0),
            "end": end - _DAY_MICROS,
        },
    )
    user_day_keys = ["country", "day", "user_id"]
    # Intervals that start in the same second always overlap, so merging them caps each user at one row per second.
    # A segment carried past midnight may be shorter than a second, so it is grouped separately.
    intervals = (
        events.filter(
            all_not_null("user_id", "country", "timestamp") & has_watch_time()
        )
        .select("country", "user_id", segments)
        .filter(F.col("end") > 0)
        .groupBy(*user_day_keys, "second")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*user_day_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_intervals = intervals.withColumn(
        "start", F.greatest("start", F.max("end").over(preceding_window))
    )
    return trimmed_intervals.filter(F.col("start") < F.col("end"))
