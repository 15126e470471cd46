"""Streaming jobs for message delivery: consumer statistics and deduplication of retried events."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reeltally.functions.clock import utc_day
from reeltally.functions.codec import decode_events
from reeltally.schema import DATE, EVENT, LONG, extend, make_schema
from reeltally.sources.partitioned import PartitionedTable
from reeltally.streaming.runner import (
    Run,
    start_append_stream,
    start_update_stream,
    timed_events,
    with_watermark,
)

_CONSUMPTION = make_schema(
    partition_id=LONG,
    first_offset=LONG,
    last_offset=LONG,
    messages=LONG,
    missing_offsets=LONG,
    timed_events=LONG,
)


def consumption_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of consumer statistics per topic partition."""
    return PartitionedTable(spark, path, _CONSUMPTION, ("partition_id",))


def start_tail(messages: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Maintain per-partition counts of consumed messages, missing offsets and timestamped events."""
    table = consumption_table(messages.sparkSession, path)
    first_offset = F.min("message_offset")
    last_offset = F.max("message_offset")
    message_count = F.count("*")
    partition_stats = (
        decode_events(messages, ["timestamp"])
        .groupBy("partition_id")
        .agg(
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            message_count.alias("messages"),
            (last_offset - first_offset + 1 - message_count).alias("missing_offsets"),
            F.count("timestamp").alias("timed_events"),
        )
    )
    return start_update_stream(
        partition_stats, table, lambda changed, _: table.replace(changed), run
    )


def deduplicate_stream(df: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark shuffles all duplicates of a row to one task before dropping any. Each Arrow batch is therefore
    deduplicated before the shuffle, which prevents a burst of retries from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return with_watermark(
        df.mapInArrow(deduplicate_batches, df.schema), lateness
    ).dropDuplicates()


def distinct_events_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of deduplicated events, partitioned by event date."""
    return PartitionedTable(
        spark, path, extend(EVENT, event_date=DATE), ("event_date",)
    )


def start_dedupe(
    messages: DataFrame, path: str, run: Run, lateness: str | None = None
) -> StreamingQuery:
    """Append events deduplicated on all ten fields, regardless of how far apart the duplicates arrive."""
    events = deduplicate_stream(timed_events(messages).select(EVENT.names), lateness)
    table = distinct_events_table(messages.sparkSession, path)
    return start_append_stream(events.withColumn("event_date", utc_day()), table, run)
