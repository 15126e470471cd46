"""The event topic, backed by Kafka or by a directory that emulates it.

Both backends expose messages as ``partition_id, message_offset, broker_time, value``, so jobs run on either.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.functions.codec import encode_events, event_to_json
from reeltally.schema import EVENT, LONG, MESSAGE, extend
from reeltally.sources import files, tables
from reeltally.sources.workspace import materialize

Start = Literal["latest", "earliest"]

# Default topic name and partition count, and the producer's retry and timeout settings.
DEFAULT_TOPIC = "user_events"
DEFAULT_PARTITIONS = 3
SEND_RETRIES = 3
SEND_TIMEOUT_MS = 30_000

# Decoding costs far more than reading, so small row groups (about 1 MiB of JSON) let segments split across tasks.
# Payloads and offsets rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
_SEGMENT_OPTIONS = {
    "parquet.block.row.count.limit": "4096",
    "parquet.column.statistics.enabled#value": "false",
    "parquet.enable.dictionary#value": "false",
    "parquet.enable.dictionary#message_offset": "false",
}
_ROWS_PER_TASK_ID = 1 << 33


def _run_marker_name(run_id: str) -> str:
    return f"run-{hashlib.sha256(run_id.encode()).hexdigest()}"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package matching the cluster's Spark version.

    If set, ``batch_messages`` limits the number of messages per micro-batch.
    """

    brokers: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    fail_on_data_loss: bool = False
    batch_messages: int | None = None

    def read_options(self, start: Start) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": start,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **(
                {"maxOffsetsPerTrigger": str(self.batch_messages)}
                if self.batch_messages
                else {}
            ),
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.retries": str(SEND_RETRIES),
            "kafka.request.timeout.ms": str(SEND_TIMEOUT_MS),
        }

    def to_records(self, events: DataFrame) -> DataFrame:
        """Encode events as unkeyed Kafka records, assigned to partitions round-robin."""
        partition = F.monotonically_increasing_id() % self.partitions
        return encode_events(events).withColumn("partition", partition.cast("int"))

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema."""
        return records.select(
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("message_offset"),
            F.col("timestamp").alias("broker_time"),
            "value",
        )

    def publish(self, events: DataFrame) -> None:
        """Send all events and wait for acknowledgement. Task retries can produce duplicates."""
        self.to_records(events).write.format("kafka").options(
            **self.write_options()
        ).save()

    def publish_once(self, events: DataFrame, run_id: str, checkpoint: str) -> None:
        """Publish unless ``checkpoint`` has a marker for this run. The send and the marker write are not atomic."""
        marker_path = f"{checkpoint}/published/{_run_marker_name(run_id)}"
        if not files.exists(events.sparkSession, marker_path):
            self.publish(events)
            files.make_folder(events.sparkSession, marker_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch."""
        reader = spark.read.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.from_records(reader.options(**self.read_options("earliest")).load())

    def stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "latest"
    ) -> DataFrame:
        """Read messages as a stream. Spark itself stores the starting offsets in ``checkpoint``."""
        reader = spark.readStream.format("kafka").options(**self.read_options(start))
        return self.from_records(
            reader.option("minPartitions", spark.sparkContext.defaultParallelism).load()
        )


@dataclass(frozen=True)
class FolderTopic:
    """A directory of numbered, atomically committed Parquet segments. Supports one publisher at a time.

    Offsets are consecutive within each partition. If set, ``batch_bytes`` is the approximate size limit of a
    micro-batch.
    """

    path: str
    partitions: int = DEFAULT_PARTITIONS
    batch_bytes: int | None = None

    def publish(self, events: DataFrame, run_id: str | None = None) -> None:
        """Append a segment with one message per event, plus markers for the run and each partition's next offset."""
        spark = events.sparkSession
        events = events.select(EVENT.names)
        offsets = self._next_offsets(spark)
        staging_dir = files.ScratchFolder(spark, f"{self.path}/_outbox")
        segment_path = f"{staging_dir.path}/messages"
        if (count := self._write_segment(events, offsets, segment_path)) is None:
            segment_path = f"{staging_dir.path}/settled"
            count = self._write_segment(materialize(events), offsets, segment_path)
        for partition_id, offset in enumerate(offsets):
            added_count = (
                len(range(partition_id, count, self.partitions))
                if partition_id < self.partitions
                else 0
            )
            files.make_folder(
                spark,
                f"{segment_path}/_notes/next={partition_id}-{offset + added_count}",
            )
        if run_id is not None:
            files.make_folder(
                spark, f"{segment_path}/_notes/{_run_marker_name(run_id)}"
            )
        _commit_segment(spark, segment_path, self.path)
        staging_dir.discard()

    def publish_once(self, events: DataFrame, run_id: str, checkpoint: str) -> None:
        """Publish unless this run already has a segment. Segments hold the run markers, so ``checkpoint`` is unused."""
        spark = events.sparkSession
        marker = f"_notes/{_run_marker_name(run_id)}"
        if not any(
            files.exists(spark, f"{self.path}/segment={n}/{marker}")
            for n in _list_segments(spark, self.path)
        ):
            self.publish(events, run_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch."""
        if not _list_segments(spark, self.path):
            return tables.empty_dataframe(spark, MESSAGE)
        return spark.read.schema(MESSAGE).parquet(self.path).select(MESSAGE.names)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: Start = "latest"
    ) -> DataFrame:
        """Read messages as a stream. The starting segment is stored in ``checkpoint`` and reused on restart."""
        first_segment = _next_segment_id(spark, self.path) if start == "latest" else 0
        first_segment = int(
            files.setting(spark, checkpoint, "first_segment", str(first_segment))
        )
        return read_segment_stream(
            spark, self.path, MESSAGE, first_segment, self.batch_bytes
        )

    def _write_segment(
        self, events: DataFrame, offsets: list[int], path: str
    ) -> int | None:
        """Write events as messages starting at ``offsets``, without a shuffle or staged copy, and return the count.

        Each task numbers its rows from the cumulative row count of the preceding tasks. This requires deterministic
        partitioning, as in a scan. If the partitioning changes, the written offsets are invalid and ``None`` is returned.
        """
        counts_by_task = dict(events.groupBy(F.spark_partition_id()).count().collect())
        row_counts = (
            counts_by_task.get(task_id, 0)
            for task_id in range(max(counts_by_task, default=0) + 1)
        )
        task_bounds = list(accumulate(row_counts, initial=0))
        start, end = (
            F.get(_literal_array(task_bounds), F.spark_partition_id() + step)
            for step in (0, 1)
        )
        numbered = events.withColumn(
            "number", start + F.monotonically_increasing_id() % _ROWS_PER_TASK_ID
        )
        row_index = F.when(F.col("number") < end, F.col("number"))
        partition = row_index % self.partitions
        metadata_columns = {
            "partition_id": partition,
            "message_offset": _literal_array(offsets)[partition.cast("int")]
            + F.floor(row_index / self.partitions),
            "broker_time": F.current_timestamp(),
        }
        messages = numbered.withColumns(
            {**metadata_columns, "value": event_to_json()}
        ).select(MESSAGE.names)
        written_df = tables.save(messages, path, **_SEGMENT_OPTIONS)
        row_count, assigned_count = written_df.agg(
            F.count("*"), F.count("partition_id")
        ).first()
        return row_count if row_count == assigned_count == task_bounds[-1] else None

    def _next_offsets(self, spark: SparkSession) -> list[int]:
        """Return each partition's next offset from the last segment's markers.

        Falls back to scanning the topic only after a replayed segment, which has no markers.
        """
        last_segment = _next_segment_id(spark, self.path) - 1
        markers = files.list_partition_values(
            spark, f"{self.path}/segment={last_segment}/_notes", "next"
        )
        offsets = dict(map(int, marker.split("-")) for marker in markers)
        if last_segment >= 0 and not offsets:
            offsets = dict(
                self.read(spark)
                .groupBy("partition_id")
                .agg(F.max("message_offset") + 1)
                .collect()
            )
        return [
            offsets.get(partition_id, 0)
            for partition_id in range(max(self.partitions, max(offsets, default=0) + 1))
        ]


Topic = KafkaTopic | FolderTopic


def read_segment_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    first_segment: int = 0,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a directory of segments, skipping files that expired before they were read."""
    files.make_folder(spark, path)
    reader = spark.readStream.schema(extend(schema, segment=LONG)).option(
        "ignoreMissingFiles", "true"
    )
    reader = reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    return (
        reader.parquet(path).filter(F.col("segment") >= first_segment).drop("segment")
    )


def replay(df: DataFrame, delivery: Column, path: str) -> Iterator[int]:
    """Replay archived rows as one segment per delivery, yielding each delivery ID after its segment is committed.

    ``delivery`` assigns each row a small non-null integer ID, and segments are committed in ID order. The archive
    is read once regardless of the number of deliveries.
    """
    spark = df.sparkSession
    staging_dir = files.ScratchFolder(spark, f"{path}/_outbox")
    staged_path = f"{staging_dir.path}/rows"
    writer = df.withColumn("delivery", delivery).write.options(
        **_SEGMENT_OPTIONS, **files.write_options(spark, path)
    )
    writer.partitionBy("delivery").parquet(staged_path)
    for delivery_id in sorted(
        map(int, files.list_partition_values(spark, staged_path, "delivery"))
    ):
        _commit_segment(spark, f"{staged_path}/delivery={delivery_id}", path)
        yield delivery_id
    staging_dir.discard()


def _literal_array(values: list[int]) -> Column:
    """Build an array column from a delimited string, so that a long list reaches the JVM in one call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _list_segments(spark: SparkSession, path: str) -> list[int]:
    return [int(value) for value in files.list_partition_values(spark, path, "segment")]


def _next_segment_id(spark: SparkSession, path: str) -> int:
    return max(_list_segments(spark, path), default=-1) + 1


def _commit_segment(spark: SparkSession, staged_path: str, path: str) -> None:
    files.move(spark, staged_path, f"{path}/segment={_next_segment_id(spark, path)}")
