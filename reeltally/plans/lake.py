"""Data lake jobs. Each runs end to end on a fresh copy of its target table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally import schema
from reeltally.analytics.dashboard import ALL_OPTION, daily_kpis
from reeltally.analytics.rollup import daily_metrics
from reeltally.functions.clock import DAY, periods_since_epoch
from reeltally.functions.predicates import all_not_null
from reeltally.lake import erasure, ingest, metrics, retention, upserts
from reeltally.lake.closing import run_history_table
from reeltally.lake.daily_run import run_daily_pipeline
from reeltally.lake.report import write_report
from reeltally.plans.dashboard import CELL_PLACE, RATING_BIN
from reeltally.plans.sql_parts import (
    DECODED_EVENTS,
    EVENT_FIELDS,
    KPI_AGGREGATES,
    daily_rollup_sql,
    total,
    round_two_decimals,
)
from reeltally.sources import tables
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.topic import FolderTopic, replay
from reeltally.sources.workspace import new_folder

_LAID_OUT = """(
    SELECT * REPLACE (nullif(country, '') AS country, nullif(device, '') AS device) FROM stored_metrics
)"""
_SAME_CELL = " AND ".join(
    f"a.{key} IS NOT DISTINCT FROM b.{key}" for key in schema.CELL_KEY
)


def _new_metrics_table(spark: SparkSession) -> PartitionedTable:
    return metrics.metrics_table(spark, new_folder(spark, "metrics"))


def _stored_metrics_table(spark: SparkSession, data_dir: str) -> PartitionedTable:
    table = _new_metrics_table(spark)
    table.append(tables.cells(spark, data_dir))
    return table


DASHBOARD_REPORT_SQL = f"""
    WITH newest AS (
        SELECT * REPLACE (if(isnan(avg_rating), NULL, avg_rating) AS avg_rating) FROM {_LAID_OUT}
        QUALIFY event_date = max(event_date) OVER ()
    ),
    labelled AS (
        SELECT 'total' AS panel, 'All' AS label, * FROM newest
        UNION ALL SELECT 'country', country, * FROM newest
        UNION ALL SELECT 'device', device, * FROM newest
        UNION ALL SELECT 'rating', ({RATING_BIN})::VARCHAR, * FROM newest
        UNION ALL SELECT 'top', ({CELL_PLACE})::VARCHAR, * FROM newest QUALIFY {CELL_PLACE} <= 10
    ),
    figures AS (
        SELECT panel, label, event_date, if(panel = 'top', movie_id, NULL) AS movie_id, {KPI_AGGREGATES}
        FROM labelled WHERE label IS NOT NULL GROUP BY 1, 2, 3, 4
    )
    SELECT * REPLACE (
            if(panel = 'total', {round_two_decimals("total_hours")}, total_hours) AS total_hours,
            if(panel = 'total', {round_two_decimals("avg_rating")}, avg_rating) AS avg_rating
        ),
        total_views / nullif((SELECT sum(total_views) FROM newest), 0) AS view_share
    FROM figures
"""


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    country: str = ALL_OPTION,
    device: str = ALL_OPTION,
) -> DataFrame:
    """Load the stored metrics into a partitioned table, write the latest day's report and return its panels."""
    table = _stored_metrics_table(spark, data_dir)
    return write_report(table, new_folder(spark, "report"), country, device).panels


DAILY_RUN_END_TO_END_SQL = f"""
    SELECT event_date, {KPI_AGGREGATES}, event_date = max(event_date) OVER () AS is_latest
    FROM ({daily_rollup_sql("user_events")}) WHERE event_date IS NOT NULL GROUP BY 1
"""


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived events, stream them into the metrics table, write the report and return daily KPIs."""
    work_dir = new_folder(spark, "daily-run")
    events = tables.events(spark, data_dir)
    topic = FolderTopic(f"{work_dir}/topic")
    run_daily_pipeline(
        events,
        "archive",
        topic,
        f"{work_dir}/metrics",
        f"{work_dir}/checkpoint",
        f"{work_dir}/reports",
    )
    return daily_kpis(metrics.metrics_table(spark, f"{work_dir}/metrics").read())


DAILY_RUN_HISTORY_SQL = f"""
    WITH arrivals AS MATERIALIZED (SELECT *, broker_time::DATE AS run_date, timestamp::DATE AS day FROM {DECODED_EVENTS}),
    runs AS (
        SELECT *, lag(open_from) OVER (ORDER BY run_date) AS was_open_from FROM (
            SELECT run_date, (max(max(timestamp)) OVER (ORDER BY run_date) - INTERVAL 1 HOUR)::DATE AS open_from
            FROM arrivals GROUP BY 1
        )
    ),
    taken AS MATERIALIZED (FROM arrivals JOIN runs USING (run_date) WHERE day >= coalesce(was_open_from, day)),
    days AS (SELECT event_date, {KPI_AGGREGATES} FROM ({daily_rollup_sql("taken")}) GROUP BY 1),
    counts AS (
        SELECT run_date, open_from, count(*) AS messages, count(*) - count(day) AS untimed,
            count(*) FILTER (day < was_open_from) AS dropped_late
        FROM arrivals JOIN runs USING (run_date) GROUP BY 1, 2
    )
    SELECT run_date, messages, untimed, dropped_late, messages - untimed - dropped_late AS accepted,
        (SELECT count(*) FROM taken t WHERE t.run_date <= c.run_date AND day >= c.open_from) AS open_events,
        event_date AS reported_date, total_views, total_hours, avg_rating, watchlist_adds
    FROM counts c ASOF LEFT JOIN days ON open_from > event_date
"""


def daily_run_history(
    spark: SparkSession, data_dir: str, lateness: str = "1 hour"
) -> DataFrame:
    """Run the daily pipeline with bounded state for each message arrival date and return the run history."""
    work_dir = new_folder(spark, "daily-runs")
    empty_df = tables.empty_dataframe(spark, schema.EVENT)
    topic = FolderTopic(f"{work_dir}/topic")
    checkpoint = f"{work_dir}/checkpoint"
    for epoch_day in replay(
        tables.read_messages(spark, data_dir),
        periods_since_epoch("broker_time", DAY),
        topic.path,
    ):
        run_id = str(dt.date(1970, 1, 1) + dt.timedelta(days=epoch_day))
        run_daily_pipeline(
            empty_df,
            run_id,
            topic,
            f"{work_dir}/metrics",
            checkpoint,
            f"{work_dir}/reports",
            lateness,
        )
    runs = (
        run_history_table(spark, checkpoint)
        .read()
        .drop("first_open_day", "last_batch", "run_number")
    )
    return runs.withColumn("run_id", F.col("run_id").cast("date")).withColumnRenamed(
        "run_id", "run_date"
    )


BACKFILL_DAILY_METRICS_SQL = f"""
    SELECT * FROM ({daily_rollup_sql("user_events")}) WHERE event_date BETWEEN '2025-06-01' AND '2025-06-30'
"""


def backfill_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2025, 6, 1),
    last: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Backfill metrics for a date range from the archive into a table separate from the streaming sink."""
    table = _new_metrics_table(spark)
    metrics.backfill(tables.events(spark, data_dir), table, first, last)
    return table.read()


RESTATE_LATE_DAYS_SQL = f"""
    WITH late AS (SELECT {EVENT_FIELDS} FROM {DECODED_EVENTS}),
    days AS (SELECT timestamp::DATE FROM late INTERSECT SELECT timestamp::DATE FROM user_events)
    SELECT a.*, b.total_views AS previous_views
    FROM ({daily_rollup_sql("(FROM user_events UNION ALL FROM late)")}) a
    LEFT JOIN ({daily_rollup_sql("user_events")}) b ON {_SAME_CELL}
    WHERE a.event_date IN (FROM days)
"""


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily metrics from the archive, then recompute and return the days affected by late messages."""
    table = _new_metrics_table(spark)
    archive = tables.events(spark, data_dir)
    table.append(
        daily_metrics(table.as_stored(archive.filter(all_not_null("timestamp"))))
    )
    return metrics.restate_late_days(
        archive, tables.read_messages(spark, data_dir), table
    )


COMPACT_METRICS_LAKE_SQL = f"SELECT DISTINCT * FROM {_LAID_OUT}"


def compact_metrics_lake(
    spark: SparkSession, data_dir: str, appends: int = 3
) -> DataFrame:
    """Append the metrics in several batches, compact the table and return its rows."""
    table = _new_metrics_table(spark)
    cells = tables.cells(spark, data_dir)
    # Bucket by movie_id hash so that each row is appended exactly once.
    for bucket in range(appends):
        table.append(cells.filter(F.pmod(F.hash("movie_id"), F.lit(appends)) == bucket))
    metrics.compact(table)
    return table.read()


EXPIRE_OLD_METRICS_SQL = f"""
    WITH cells AS (
        SELECT * REPLACE (if(isnan(avg_rating), NULL, avg_rating) AS avg_rating),
            coalesce(event_date <= max(event_date) OVER () - 7, false) AS expired
        FROM {_LAID_OUT}
    )
    SELECT 'day' AS grain, event_date AS period_start, movie_id, country, device, 1::BIGINT AS cells,
        (avg_rating IS NOT NULL)::BIGINT AS rated_cells, total_views, total_duration, avg_rating, watchlist_count
    FROM cells WHERE NOT expired
    UNION ALL
    SELECT 'month', date_trunc('month', event_date)::DATE, movie_id, country, device, count(*), count(avg_rating),
        sum(total_views)::BIGINT, sum(total_duration)::BIGINT, avg(avg_rating), sum(watchlist_count)::BIGINT
    FROM cells WHERE expired GROUP BY ALL
"""


def expire_old_metrics(
    spark: SparkSession, data_dir: str, retention_days: int = retention.RETENTION_DAYS
) -> DataFrame:
    """Roll up daily metrics past the retention period into a monthly table and return the rows of both tables."""
    daily = _stored_metrics_table(spark, data_dir)
    monthly = retention.monthly_table(spark, new_folder(spark, "months"))
    retention.expire_old_days(daily, monthly, retention_days)
    return retention.read_all_periods(daily, monthly)


ERASE_UNLISTED_USERS_SQL = f"""
    WITH marked AS (
        SELECT *, timestamp::DATE AS event_date,
            user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_accounts) AS erased
        FROM (
            SELECT *, true AS is_event FROM user_events
            UNION ALL BY NAME SELECT *, false AS is_event FROM movie_ratings
        )
    ),
    parts AS (
        SELECT event_date, count(*) FILTER (erased) AS lost, count(*) FILTER (NOT erased) AS kept
        FROM marked WHERE is_event GROUP BY event_date, movie_id, nullif(country, ''), nullif(device, '')
        UNION ALL BY NAME SELECT event_date, erased FROM marked WHERE NOT is_event
        UNION ALL BY NAME ({daily_rollup_sql("(SELECT * EXCLUDE (event_date) FROM marked WHERE is_event AND NOT erased)")})
    )
    SELECT event_date, {total("lost")} AS events_erased, {total("kept")} AS events_left,
        count(*) FILTER (erased) AS ratings_erased, count(*) FILTER (NOT erased) AS ratings_left,
        count(*) FILTER (kept = 0) AS cells_removed, count(*) FILTER (lost > 0 AND kept > 0) AS cells_corrected,
        {total("total_views")} AS total_views, avg(avg_rating) AS avg_rating
    FROM parts GROUP BY 1
"""


def erase_unlisted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events, ratings and metrics, erase users with no account and return a per-day audit summary."""
    work_dir = new_folder(spark, "erasure")
    lake = erasure.Lake.at(spark, work_dir)
    lake.load(tables.events(spark, data_dir), tables.ratings(spark, data_dir))
    return erasure.erase_unlisted_users(
        lake, tables.accounts(spark, data_dir), f"{work_dir}/receipt"
    )


def list_metric_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored metrics into a partitioned table and list its partitions with file and row counts."""
    return metrics.list_partitions(_stored_metrics_table(spark, data_dir))


def last_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored metrics into a partitioned table and return the rows of its last partition."""
    return metrics.read_last_partition(_stored_metrics_table(spark, data_dir))


INGEST_AND_QUARANTINE_SQL = f"""
    SELECT partition_id, message_offset, reason IS NULL AS accepted, reason, timestamp::DATE AS event_date
    FROM (
        SELECT *, CASE
            WHEN NOT readable THEN 'unreadable'
            WHEN coalesce(user_id, '') = '' THEN 'user_id'
            WHEN coalesce(movie_id, '') = '' THEN 'movie_id'
            WHEN coalesce(action, '') NOT IN {schema.ACTIONS} THEN 'action'
            WHEN timestamp IS NULL THEN 'timestamp'
            WHEN coalesce(duration_seconds, -1) NOT BETWEEN 0 AND 3600 THEN 'duration_seconds'
            WHEN coalesce(country, '') NOT IN {schema.COUNTRIES} THEN 'country'
            WHEN coalesce(device, '') NOT IN {schema.DEVICES} THEN 'device'
            WHEN coalesce(platform, '') NOT IN {schema.PLATFORMS} THEN 'platform'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating'
        END AS reason
        FROM {DECODED_EVENTS}
    )
"""


def ingest_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid messages as events, quarantine invalid ones and return each message's outcome."""
    work_dir = new_folder(spark, "ingest")
    accepted = ingest.accepted_table(spark, f"{work_dir}/events")
    quarantine = ingest.quarantine_table(spark, f"{work_dir}/quarantine")
    ingest.ingest(tables.read_messages(spark, data_dir), accepted, quarantine)
    return ingest.read_ingest_outcomes(accepted, quarantine)


UPSERT_DAILY_METRICS_SQL = f"""
    WITH fresh AS ({daily_rollup_sql("user_events", stored=False)})
    SELECT *, 'updated' AS change_kind FROM fresh a SEMI JOIN stored_metrics b ON {_SAME_CELL}
    UNION ALL SELECT *, 'inserted' FROM fresh a ANTI JOIN stored_metrics b ON {_SAME_CELL}
    UNION ALL SELECT *, 'kept' FROM stored_metrics a ANTI JOIN fresh b ON {_SAME_CELL}
"""


def upsert_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's daily rollup into the stored metrics, replacing provisional rows and inserting new ones."""
    table = upserts.merged_cells_table(spark, new_folder(spark, "metrics"))
    upserts.load_cells(tables.cells(spark, data_dir), table)
    upserts.merge_cells(daily_metrics(tables.events(spark, data_dir)), table)
    return table.read()


UPSERT_LATEST_RATINGS_SQL = """
    WITH offered AS (
        SELECT user_id, movie_id, rating, timestamp, true AS held FROM movie_ratings
        UNION ALL SELECT user_id, movie_id, rating, timestamp, false FROM user_events WHERE action = 'rate'
    )
    SELECT user_id, movie_id, rating, timestamp AS rated_at,
        CASE WHEN held THEN 'kept' WHEN bool_or(held) OVER pair THEN 'updated' ELSE 'inserted' END AS change_kind
    FROM offered
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY timestamp DESC, rating DESC, held DESC) = 1
"""


def upsert_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rating events into the stored ratings, keeping the latest rating per user and movie."""
    table = upserts.ratings_table(spark, new_folder(spark, "ratings"))
    upserts.load_ratings(tables.ratings(spark, data_dir), table)
    upserts.merge_ratings(tables.events(spark, data_dir), table)
    return table.read().drop("user_bucket")
