"""Start streaming queries and configure their checkpoint, trigger, state store and sink."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reeltally.functions.codec import decode_events
from reeltally.functions.predicates import all_not_null
from reeltally.schema import EVENT
from reeltally.session import SHUFFLE_PARTITIONS, overridden, get_shuffle_partitions
from reeltally.sources import files, tables
from reeltally.sources.partitioned import PartitionedTable

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Use RocksDB to keep state on executor disks instead of the heap, and checkpoint only the changelog.
_STATE_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, the default checkpoint file manager spawns several processes per file rename.
_LOCAL_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a query. Restarting with the same ``checkpoint`` resumes it.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it processes all
    available data, in micro-batches sized by the topic's batch limit, and terminates.
    """

    checkpoint: str
    interval: str | None = None


def timed_events(
    messages: DataFrame, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Decode only ``fields``, which must include ``timestamp``, and drop events with a null timestamp."""
    return decode_events(messages, fields).filter(all_not_null("timestamp"))


def with_watermark(events: DataFrame, lateness: str | None) -> DataFrame:
    """Add a watermark that bounds state by dropping events later than ``lateness``. ``None`` keeps every event."""
    return events.withWatermark("timestamp", lateness) if lateness else events


def start_update_stream(
    df: DataFrame,
    table: PartitionedTable,
    write_batch: Callable[[DataFrame, int], None],
    run: Run,
) -> StreamingQuery:
    """Update ``table`` by calling ``write_batch(batch, batch_id)`` with each micro-batch's new or changed rows.

    Spark retries interrupted batches, so ``write_batch`` must be idempotent.
    """
    # A stateful query's session disables adaptive query execution (AQE), and with it skew handling.
    # A union uses the session of its left side, so this rebinds each batch to the caller's session.
    empty_df = tables.empty_dataframe(df.sparkSession, df.schema)
    writer = df.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(empty_df.union(batch), batch_id)
    )
    return _start_query(table, writer.outputMode("update"), run)


def start_append_stream(
    df: DataFrame, table: PartitionedTable, run: Run
) -> StreamingQuery:
    """Append final rows to ``table`` exactly once, through Spark's file sink."""
    writer = (
        df.select(table.schema.names)
        .writeStream.format("parquet")
        .partitionBy(*table.partition_by)
    )
    return _start_query(
        table, writer.options(path=table.path, compression="snappy"), run
    )


def _bind_table_to_checkpoint(table: PartitionedTable, run: Run) -> None:
    """Bind a table to one checkpoint. A query tracks only its own aggregates and would overwrite another writer's."""
    writer_id = files.setting(table.spark, run.checkpoint, "writer", uuid.uuid4().hex)
    if table.setting("writer", None if table.slices() else writer_id) != writer_id:
        raise ValueError(
            f"{table.path} was not written from the checkpoint {run.checkpoint}; use a new table"
        )


def _start_query(
    table: PartitionedTable, writer: DataStreamWriter, run: Run
) -> StreamingQuery:
    _bind_table_to_checkpoint(table, run)
    spark = table.spark
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
    }
    if files.is_local(spark, run.checkpoint):
        defaults |= _LOCAL_SETTINGS | files.write_options(spark, run.checkpoint)
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    # The query copies the session configuration at startup.
    with overridden(spark, missing_settings):
        return (
            writer.option("checkpointLocation", run.checkpoint)
            .trigger(**trigger)
            .start()
        )
