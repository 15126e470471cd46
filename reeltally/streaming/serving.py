"""Serving tables maintained by streaming queries.

Spark's state store holds the running aggregates, so the cost of a batch is proportional to its size. Only
changed rows are written to the table, with their full new values, which makes batch retries idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.analytics.catalog import primary_genre
from reeltally.analytics.dashboard import DEFAULT_TOP_N
from reeltally.functions.clock import utc_day
from reeltally.functions.measures import total
from reeltally.functions.predicates import is_action, all_not_null
from reeltally.lake.upserts import USER_BUCKETS, user_bucket
from reeltally.operators.ranking import top_n_per_group
from reeltally.schema import (
    DATE,
    DOUBLE,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    VIEWING_KEY,
    make_schema,
)
from reeltally.sources.corrected import MergeOnReadTable
from reeltally.sources.partitioned import PartitionedTable
from reeltally.streaming.runner import (
    Run,
    start_update_stream,
    timed_events,
    with_watermark,
)

_LIVE_METRICS = make_schema(
    event_date=DATE,
    country=TEXT,
    total_views=LONG,
    viewers=LONG,
    total_duration=LONG,
    watchlist_adds=LONG,
    avg_rating=DOUBLE,
)
_LIVE_KEY = ("event_date", "country")
_LIVE_TOTALS = ("total_views", "total_duration", "watchlist_adds", "avg_rating")
_GENRE_HOURS = make_schema(
    hour_start=TIMESTAMP,
    genre=TEXT,
    event_count=LONG,
    plays=LONG,
    total_duration=LONG,
    event_date=DATE,
)
_TRENDING = make_schema(
    window_start=TIMESTAMP, place=INT, movie_id=TEXT, plays=LONG, event_date=DATE
)
_CONTINUE_WATCHING = make_schema(
    user_id=TEXT,
    movie_id=TEXT,
    last_action=TEXT,
    last_seen=TIMESTAMP,
    device=TEXT,
    user_bucket=INT,
)

# Playback actions, highest priority first, for breaking ties between equal timestamps.
_PLAYBACK_ACTIONS = ("stop", "pause", "seek", "play")

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ENTRY = 64
_CATALOG_SALT_BUCKETS = 32


def live_metrics_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of daily metrics per country, including the current day."""
    return PartitionedTable(spark, path, _LIVE_METRICS, ("event_date",))


def start_live_metrics(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Maintain views, exact distinct viewers, watch time, watchlist adds and average rating per day and country.

    Streaming does not support distinct counts, so one aggregation holds a row per ``viewer`` plus a totals row with
    a null viewer. An updated viewer seen in only one batch is new, and is added to the stored count.
    """
    table = live_metrics_table(messages.sparkSession, path)
    fields = [
        "timestamp",
        "country",
        "user_id",
        "duration_seconds",
        "rating",
        "watchlist_added",
    ]
    live_metrics = (
        with_watermark(timed_events(messages, fields), lateness)
        .withColumn(
            "viewer", F.explode(F.array_distinct(F.array(F.lit(None), "user_id")))
        )
        # In a streaming query this is the batch timestamp, which is checkpointed and reused on retry.
        .withColumn("batch", F.current_timestamp())
        .groupBy(F.window("timestamp", "1 day"), "country", "viewer")
        .agg(
            F.count("user_id").alias("total_views"),
            total("duration_seconds", "total_duration"),
            F.count_if("watchlist_added").alias("watchlist_adds"),
            F.avg("rating").alias("avg_rating"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .withColumn("event_date", utc_day("window.start"))
    )
    return start_update_stream(
        live_metrics,
        table,
        lambda changed, _: table.merge(
            _with_new_viewer_counts(changed), _merge_viewer_counts
        ),
        run,
    )


def _with_new_viewer_counts(changed: DataFrame) -> DataFrame:
    """Return the totals and the number of new viewers for each changed day and country."""
    totals = [
        F.max(F.when(~all_not_null("viewer"), F.col(name))).alias(name)
        for name in _LIVE_TOTALS
    ]
    return changed.groupBy(*_LIVE_KEY).agg(
        *totals, F.count_if(all_not_null("viewer") & F.col("is_new")).alias("newcomers")
    )


def _merge_viewer_counts(stored: DataFrame, changed: DataFrame) -> DataFrame:
    """Merge updated totals and new viewer counts into the stored rows idempotently.

    Every new viewer adds a view, so a stored row with an up-to-date view count already includes those viewers.
    """
    grouped = stored.unionByName(changed, allowMissingColumns=True).groupBy(*_LIVE_KEY)
    totals = [
        F.max_by(name, all_not_null("newcomers")).alias(name) for name in _LIVE_TOTALS
    ]
    stored_views = F.zeroifnull(
        F.max(F.when(all_not_null("viewers"), F.col("total_views")))
    )
    new_viewers = F.when(
        F.max("total_views") > stored_views, F.max("newcomers")
    ).otherwise(0)
    return grouped.agg(
        *totals, (F.zeroifnull(F.max("viewers")) + new_viewers).alias("viewers")
    )


def genre_hours_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of event counts, plays and watch time per UTC hour and main genre."""
    return PartitionedTable(spark, path, _GENRE_HOURS, ("event_date",))


def with_main_genre(
    events: DataFrame, catalog: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add each event's ``genre`` from the catalog, or null if it has none.

    Streaming queries have no adaptive skew handling. The catalog is broadcast if its estimated size fits in
    ``max_bytes``; otherwise a salted join spreads the events of a hot movie across partitions.
    """
    genres = catalog.select("movie_id", primary_genre().alias("genre")).filter(
        all_not_null("genre")
    )
    estimated_bytes = F.sum(
        F.octet_length("movie_id") + F.octet_length("genre") + _BYTES_PER_ENTRY
    )
    if (genres.agg(estimated_bytes).first()[0] or 0) <= max_bytes:
        return events.join(F.broadcast(genres), "movie_id", "left")
    salted_genres = genres.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(_CATALOG_SALT_BUCKETS - 1)))
    )
    salted_events = events.withColumn(
        "copy", F.pmod(F.hash(*events.columns), F.lit(_CATALOG_SALT_BUCKETS))
    )
    return salted_events.join(salted_genres, ["movie_id", "copy"], "left").drop("copy")


def start_genre_hours(
    messages: DataFrame,
    catalog: DataFrame,
    path: str,
    run: Run,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain hourly metrics per main genre, looking up genres in a static catalog."""
    table = genre_hours_table(messages.sparkSession, path)
    hourly_metrics = (
        with_watermark(with_main_genre(timed_events(messages), catalog), lateness)
        .groupBy(F.window("timestamp", "1 hour"), "genre")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_action("play")).alias("plays"),
            total("duration_seconds", "total_duration"),
        )
        .withColumns(
            {"hour_start": F.col("window.start"), "event_date": utc_day("window.start")}
        )
    )
    return start_update_stream(
        hourly_metrics,
        table,
        lambda changed, _: table.upsert(changed, ["hour_start", "genre"]),
        run,
    )


def trending_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of most played movies per one-hour window, sliding every 15 minutes."""
    return PartitionedTable(spark, path, _TRENDING, ("event_date",))


def start_trending(
    messages: DataFrame,
    path: str,
    run: Run,
    lateness: str | None = None,
    n: int = DEFAULT_TOP_N,
) -> StreamingQuery:
    """Maintain the top ``n`` movies by play count for each window.

    Counts never decrease, so only the previous top ``n`` and the movies that just changed need to be reranked.
    """
    table = trending_table(messages.sparkSession, path)
    play_counts = (
        with_watermark(
            timed_events(messages).filter(is_action("play") & all_not_null("movie_id")),
            lateness,
        )
        .groupBy(F.window("timestamp", "1 hour", "15 minutes"), "movie_id")
        .agg(F.count("*").alias("plays"))
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "event_date": utc_day("window.start"),
            }
        )
        .drop("window")
    )

    def rerank(stored: DataFrame, changed: DataFrame) -> DataFrame:
        candidates = (
            stored.drop("place")
            .unionByName(changed)
            .groupBy("event_date", "window_start", "movie_id")
        )
        latest_counts = candidates.agg(F.max("plays").alias("plays"))
        return top_n_per_group(
            latest_counts, ["window_start"], n, [F.desc("plays"), "movie_id"]
        )

    return start_update_stream(
        play_counts, table, lambda changed, _: table.merge(changed, rerank), run
    )


def continue_watching_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of each user's movies whose last playback action is not a stop, partitioned by user hash."""
    return MergeOnReadTable(
        PartitionedTable(spark, path, _CONTINUE_WATCHING, ("user_bucket",)), VIEWING_KEY
    )


def start_continue_watching(
    messages: DataFrame, path: str, run: Run, buckets: int = USER_BUCKETS
) -> StreamingQuery:
    """Maintain each user's 'continue watching' list.

    A stop event deletes the entry from the table but remains in the state store, so that an older,
    late-arriving event cannot restore the entry.
    """
    table = continue_watching_table(messages.sparkSession, path)
    sort_key = F.struct(
        (-F.unix_micros("timestamp")).alias("age"),
        F.array_position(F.lit(list(_PLAYBACK_ACTIONS)), F.col("action")).alias(
            "action_rank"
        ),
        F.col("device").isNull().alias("no_device"),
        "device",
        F.col("action").alias("last_action"),
        F.col("timestamp").alias("last_seen"),
    )
    entries = (
        timed_events(messages, [*VIEWING_KEY, "action", "timestamp", "device"])
        .filter(all_not_null(*VIEWING_KEY) & is_action(*_PLAYBACK_ACTIONS))
        .groupBy(*VIEWING_KEY)
        .agg(F.min(sort_key).alias("latest"))
        .select(*VIEWING_KEY, "latest.last_action", "latest.last_seen", "latest.device")
        .withColumns(
            {
                "user_bucket": user_bucket(table, buckets),
                "stopped": F.col("last_action") == "stop",
            }
        )
    )
    return start_update_stream(
        entries, table.base, lambda changed, _: table.correct(changed, "stopped"), run
    )
