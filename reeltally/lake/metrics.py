"""The metrics table of daily cells, partitioned by day, country and device, and its maintenance jobs."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.dashboard import has_data, latest_event_date
from reeltally.analytics.rollup import daily_metrics
from reeltally.functions.clock import utc_day, within_days
from reeltally.functions.codec import decode_events
from reeltally.operators.joins import null_safe_join
from reeltally.schema import CELL, CELL_KEY, EVENT
from reeltally.sources.partitioned import FILE_NUMBER, PartitionedTable
from reeltally.sources.workspace import materialize

PARTITION_COLUMNS = ("event_date", "country", "device")
TARGET_FILE_BYTES = 256 * 1024 * 1024


def metrics_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the metrics table at ``path``. An empty country or device is stored as null."""
    return PartitionedTable(spark, path, CELL, PARTITION_COLUMNS)


def read_latest_day(table: PartitionedTable) -> DataFrame:
    """Read the cells of the latest non-empty day without listing the files of older days."""
    for day in sorted(filter(None, table.slices()), reverse=True):
        cells = table.read([day])
        if has_data(cells):
            return cells
    return table.read([])


def read_last_partition(table: PartitionedTable) -> DataFrame:
    """Preview the table by reading the latest day's last partition, ordered by country and device with nulls first."""
    cells = read_latest_day(table)
    country, device = cells.agg(F.max(F.struct("country", "device"))).first()[0] or (
        None,
        None,
    )
    return cells.filter(
        F.col("country").eqNullSafe(country) & F.col("device").eqNullSafe(device)
    )


def list_partitions(table: PartitionedTable) -> DataFrame:
    """List the non-empty partitions with their cell and file counts, flagging those of the latest day."""
    per_file = (
        table.read(with_file=True).groupBy(*PARTITION_COLUMNS, "file_path").count()
    )
    partitions = per_file.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("count").alias("cells"), F.count("*").alias("data_files")
    )
    partitions = materialize(partitions)
    is_latest = F.col("event_date") == latest_event_date(partitions)
    return partitions.withColumn("is_latest", F.coalesce(is_latest, F.lit(False)))


def backfill(
    events: DataFrame, table: PartitionedTable, start_date: dt.date, end_date: dt.date
) -> None:
    """Rebuild ``start_date`` through ``end_date`` from archived events, leaving other days unchanged."""
    days = [
        str(start_date + dt.timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    table.replace(
        daily_metrics(
            table.as_stored(events.filter(within_days(start_date, end_date)))
        ),
        days,
    )


def restate_late_days(
    archive: DataFrame, messages: DataFrame, table: PartitionedTable
) -> DataFrame:
    """Recompute the published days that have late events in ``messages``, using the archive plus those events.

    Days missing from the archive cannot be rebuilt and are skipped. Days are overwritten rather than incremented,
    so a rerun does not double count. Returns the restated cells read back from the table, with their view counts
    from before this run in ``previous_views``.
    """
    table.recover()

    def get_event_days(events: DataFrame) -> list[str]:
        return table.slices_of(events.withColumn("event_date", utc_day()))

    late_events = materialize(
        _filter_by_days(
            decode_events(messages).select(EVENT.names), filter(None, table.slices())
        )
    )
    days = get_event_days(_filter_by_days(archive, get_event_days(late_events)))
    previous_views = materialize(
        table.read(days).select(*CELL_KEY, F.col("total_views").alias("previous_views"))
    )
    if days:
        table.replace(
            daily_metrics(
                table.as_stored(_filter_by_days(archive.unionByName(late_events), days))
            ),
            days,
        )
    return null_safe_join(table.read(days), previous_views, CELL_KEY, "left")


def _filter_by_days(events: DataFrame, days: Iterable[str]) -> DataFrame:
    """Filter events to the given UTC days. The redundant range filter enables predicate pushdown."""
    dates = sorted(map(dt.date.fromisoformat, days))
    return events.filter(
        within_days(dates[0], dates[-1]) & utc_day().isin(dates)
        if dates
        else F.lit(False)
    )


def compact(
    table: PartitionedTable,
    days: Iterable[dt.date] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Drop exact duplicates and rewrite the partitions of ``days`` (default: all) as files of about ``file_bytes``.

    A partition's file count never increases.
    """
    table.recover()
    partitions = table.slices() if days is None else [str(day) for day in days]
    target_file_count = F.least(F.count("*"), F.ceil(F.sum("length") / file_bytes))
    file_counts = (
        table.data_files(partitions)
        .groupBy(*table.partition_by)
        .agg(target_file_count.alias("files"))
    )
    deduplicated = null_safe_join(
        table.read(partitions).distinct(), file_counts, table.partition_by
    )
    table.replace(
        deduplicated.withColumn(
            FILE_NUMBER, F.pmod(F.xxhash64(*table.schema.names), "files")
        ),
        partitions,
    )
