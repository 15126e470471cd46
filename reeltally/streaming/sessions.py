"""Streaming jobs that link events to preceding plays: sessionisation and rating attribution.

A late-arriving play can change rows written long ago and must not be dropped by a watermark. History is
therefore kept in Parquet instead of the state store. Each batch reprocesses the rows it can affect with the
same operators as the batch jobs, and appends only new rows and corrections to existing ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.analytics.sessions import add_session_ids
from reeltally.functions.clock import HOUR, add_seconds, utc_day, utc_day_range
from reeltally.functions.measures import total
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.joins import null_safe_join
from reeltally.operators.timeline import Timelines
from reeltally.schema import (
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    MESSAGE_POSITION,
    TEXT,
    VIEWING_KEY,
    extend,
    make_schema,
)
from reeltally.sources.corrected import REVISIONS_PER_COMPACTION, MergeOnReadTable
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.workspace import cached, materialize
from reeltally.streaming.runner import Run, start_update_stream, timed_events

_MESSAGE_KEYS = make_schema(
    partition_id=LONG, message_offset=LONG, user_id=TEXT, movie_id=TEXT
)
_SESSION_EVENT = extend(
    _MESSAGE_KEYS, action=TEXT, timestamp=TIMESTAMP, session_id=LONG, event_date=DATE
)
_MATCHED_RATING = extend(
    _MESSAGE_KEYS, rating=INT, rated_at=TIMESTAMP, played_at=TIMESTAMP, event_date=DATE
)
_PLAY = make_schema(user_id=TEXT, movie_id=TEXT, timestamp=TIMESTAMP, event_date=DATE)


def numbered_events_table(
    spark: SparkSession, path: str, settle_after: int = REVISIONS_PER_COMPACTION
) -> MergeOnReadTable:
    """Return the table of timestamped messages with their session IDs, partitioned by event date."""
    return MergeOnReadTable(
        PartitionedTable(spark, path, _SESSION_EVENT, ("event_date",)),
        MESSAGE_POSITION,
        settle_after,
    )


def start_sessions(
    messages: DataFrame,
    path: str,
    run: Run,
    settle_after: int = REVISIONS_PER_COMPACTION,
) -> StreamingQuery:
    """Assign play session IDs to streaming events. A late-arriving play increments the IDs of subsequent events.

    The state store keeps the play count and event dates of each viewing (user and movie). IDs are computed backwards
    from that count, so a batch reads only those dates, starting from the viewing's earliest new event.
    """
    table = numbered_events_table(messages.sparkSession, path, settle_after)
    # Both branches need the same columns up to this shuffle, so that Spark reuses it and decodes each message once.
    events = timed_events(messages, [*VIEWING_KEY, "action", "timestamp"]).repartition(
        *MESSAGE_POSITION
    )
    events = events.withColumn("event_date", utc_day())
    viewing_stats = events.groupBy(*VIEWING_KEY).agg(
        _count_plays().alias("plays"), F.collect_set("event_date").alias("days")
    )
    # Union order matters: on the left, events would keep column aliases that prevent exchange reuse.
    stats_and_events = viewing_stats.unionByName(events, allowMissingColumns=True)
    return start_update_stream(
        stats_and_events,
        table.base,
        lambda batch, _: _update_session_ids(batch, table),
        run,
    )


def _count_plays() -> Column:
    return F.count_if(is_action("play"))


def _get_viewing_counts(batch: DataFrame) -> DataFrame:
    """Return each viewing's play count and event dates (including this batch) and its earliest new event time."""
    stat_columns = [
        F.first(name, ignorenulls=True).alias(name) for name in ("plays", "days")
    ]
    return batch.groupBy(*VIEWING_KEY).agg(
        F.min("timestamp").alias("since"), *stat_columns
    )


def _update_session_ids(batch: DataFrame, table: MergeOnReadTable) -> None:
    """Write a batch's events with their session IDs, and correct any stored IDs changed by its plays."""
    table.base.recover()
    with cached(batch):
        new_events = batch.filter(all_not_null("timestamp"))
        viewings = materialize(_get_viewing_counts(batch))
        affected_dates = F.explode(
            F.filter("days", lambda day: day >= utc_day("since"))
        ).alias("event_date")
        stored = table.read(table.base.slices_of(viewings.select(affected_dates)))
        affected_events = null_safe_join(
            stored, viewings.select(*VIEWING_KEY, "since"), VIEWING_KEY
        ).filter("timestamp >= since")
        # A retried batch is deduplicated against its own stored rows here, leaving nothing to write.
        events = affected_events.unionByName(new_events, allowMissingColumns=True)
        dedup_columns = [name for name in _SESSION_EVENT.names if name != "session_id"]
        with cached(
            events.groupBy(dedup_columns).agg(F.max("session_id").alias("stored_id"))
        ) as events:
            play_decrements = events.filter(is_action("play")).select(
                *VIEWING_KEY, F.lit(-1)
            )
            prior_counts = (
                viewings.select(*VIEWING_KEY, "plays")
                .union(play_decrements)
                .groupBy(*VIEWING_KEY)
                .agg(total("plays"))
            )
            session_events = add_session_ids(
                events, prior_counts.filter(F.col("plays") != 0)
            )
            _store(
                session_events.filter(
                    ~F.col("session_id").eqNullSafe(F.col("stored_id"))
                ),
                all_not_null("stored_id"),
                table,
            )


def _store(changed: DataFrame, is_stored: Column, table: MergeOnReadTable) -> None:
    changed = materialize(changed)
    table.base.append(changed.filter(~is_stored))
    if not changed.filter(is_stored).isEmpty():
        table.correct(changed.filter(is_stored))


def matched_ratings_table(
    spark: SparkSession, path: str, settle_after: int = REVISIONS_PER_COMPACTION
) -> MergeOnReadTable:
    """Return the table of rating messages with their preceding play, if any, partitioned by rating date."""
    return MergeOnReadTable(
        PartitionedTable(spark, path, _MATCHED_RATING, ("event_date",)),
        MESSAGE_POSITION,
        settle_after,
    )


def start_ratings_after_play(
    messages: DataFrame,
    path: str,
    run: Run,
    within_hours: int = 6,
    settle_after: int = REVISIONS_PER_COMPACTION,
) -> StreamingQuery:
    """Match each rating to the user's latest play of that movie in the preceding ``within_hours`` hours.

    Arrival order does not matter. Play history is stored under the checkpoint directory, partitioned by date.
    """
    table = matched_ratings_table(messages.sparkSession, path, settle_after)
    plays_table = PartitionedTable(
        messages.sparkSession, f"{run.checkpoint}/plays", _PLAY, ("event_date",)
    )
    events = timed_events(messages, [*VIEWING_KEY, "action", "timestamp", "rating"])
    events = events.filter(
        all_not_null(*VIEWING_KEY) & is_action("play", "rate")
    ).withColumn("event_date", utc_day())
    return start_update_stream(
        events,
        table.base,
        lambda batch, _: _match_ratings_to_plays(
            batch, plays_table, table, within_hours * HOUR
        ),
        run,
    )


def _match_ratings_to_plays(
    batch: DataFrame,
    plays_table: PartitionedTable,
    table: MergeOnReadTable,
    window_seconds: int,
) -> None:
    """Match new ratings to plays, and rematch the same viewings' stored ratings within ``window_seconds`` of the batch."""
    table.base.recover()
    with cached(batch):
        # A retried batch appends duplicate plays, which cannot change the latest play time.
        plays_table.append(
            batch.filter(is_action("play")).select(_PLAY.names).distinct()
        )
        date_range = utc_day_range(
            add_seconds("timestamp", -window_seconds),
            add_seconds("timestamp", window_seconds),
        )
        partitions = plays_table.slices_of(
            batch.select(F.explode(date_range).alias("event_date"))
        )
        # Stored ratings have no action, which distinguishes them from new ones.
        stored_ratings = _filter_to_batch_viewings(
            table.read(partitions), batch
        ).withColumnRenamed("rated_at", "timestamp")
        new_ratings = batch.filter(is_action("rate")).join(
            stored_ratings, list(MESSAGE_POSITION), "anti"
        )
        plays = _filter_to_batch_viewings(
            plays_table.read(partitions), batch
        ).withColumn("action", F.lit("play"))
        events = stored_ratings.unionByName(
            new_ratings, allowMissingColumns=True
        ).unionByName(plays, allowMissingColumns=True)

        with cached(events):
            play_time = F.when(is_action("play"), F.col("timestamp"))
            matched = Timelines.of(events, VIEWING_KEY).running(
                events, "last_play", F.max, play_time
            )
            play_in_window = F.when(
                F.col("last_play") >= add_seconds("timestamp", -window_seconds),
                F.col("last_play"),
            )
            latest_play = F.greatest("played_at", play_in_window)
            changed = matched.filter(
                all_not_null(*MESSAGE_POSITION)
                & (is_action("rate") | ~latest_play.eqNullSafe(F.col("played_at")))
            )
            _store(
                changed.withColumns(
                    {"played_at": latest_play, "rated_at": F.col("timestamp")}
                ),
                ~all_not_null("action"),
                table,
            )


def _filter_to_batch_viewings(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored rows whose user and movie pair also appears in the batch."""
    return null_safe_join(
        stored, batch.select(*VIEWING_KEY).distinct(), VIEWING_KEY, "semi"
    )
