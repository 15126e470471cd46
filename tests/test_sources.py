"""Test topics, object store settings and the shared workspace. No broker or object store is started."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reeltally.functions.codec import decode_events
from reeltally.plans.events import publish_events
from reeltally.schema import EVENT, MESSAGE, MESSAGE_POSITION
from reeltally.session import overridden
from reeltally.sources import tables, workspace
from reeltally.sources.object_store import object_store_settings
from reeltally.sources.topic import FolderTopic, KafkaTopic, replay
from tests.builders import make_event, events, collect_rows
from tests.compare import assert_same_frames


@pytest.mark.parametrize("tables_dir", ["small_dir", "awkward_dir"])
def test_published_events_round_trip(spark, request, tables_dir):
    data_dir = request.getfixturevalue(tables_dir)
    received_df = publish_events(spark, data_dir)
    assert_same_frames(received_df.select(EVENT.names), tables.events(spark, data_dir))
    assert collect_rows(received_df.select("partition_id").distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_folder_topic_assigns_unique_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=1)
    assert topic.read(spark).count() == 0
    for _ in range(2):
        topic.publish(events(spark, make_event(), make_event()))
    assert len(set(collect_rows(topic.read(spark), *MESSAGE_POSITION))) == 4


def test_offsets_are_consecutive_across_tasks_and_segments(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for count in (100, 0, 5):
        topic.publish(events(spark, *[make_event()] * count).repartition(7))
    expected = [
        (partition, offset)
        for partition, count in enumerate((36, 35, 34))
        for offset in range(count)
    ]
    assert collect_rows(topic.read(spark), *MESSAGE_POSITION) == expected


def test_publishing_file_scan_skips_materialization(
    spark, tmp_path, small_dir, monkeypatch
):
    monkeypatch.setattr(
        "reeltally.sources.topic.materialize",
        lambda _: pytest.fail("the events were copied"),
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    events_df = tables.events(spark, small_dir)
    topic.publish(events_df)
    assert (
        topic.read(spark).select(*MESSAGE_POSITION).distinct().count()
        == events_df.count()
    )


def test_offsets_are_consecutive_with_nondeterministic_partitioning(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=1)
    events_df = events(spark, *[make_event(rating=rating) for rating in range(200)])
    topic.publish(
        events_df.repartition(16, F.xxhash64("rating", F.current_timestamp()))
    )
    assert collect_rows(topic.read(spark), "message_offset") == [
        (offset,) for offset in range(200)
    ]
    assert_same_frames(decode_events(topic.read(spark)).select(EVENT.names), events_df)


def test_segment_written_by_one_task_is_read_in_parallel(spark, tmp_path):
    payloads_df = spark.range(20_000, numPartitions=1).selectExpr(
        "unhex(sha2(string(id), 512)) AS value"
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    assert list(replay(payloads_df, F.lit(0), topic.path)) == [0]
    with overridden(spark, {"spark.sql.files.minPartitionNum": "4"}):
        partition_sizes = [
            size
            for _, size in collect_rows(
                topic.read(spark).groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 10_000


def test_kafka_options():
    topic = KafkaTopic("broker.example:9092", "plays")
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "plays",
        "kafka.retries": "3",
        "kafka.request.timeout.ms": "30000",
    }
    assert topic.read_options("latest") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "plays",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert (
        KafkaTopic("broker.example:9092", batch_messages=500).read_options("latest")[
            "maxOffsetsPerTrigger"
        ]
        == "500"
    )


def test_kafka_records_are_unkeyed_and_round_trip(spark, awkward_dir):
    topic = KafkaTopic("broker.example:9092", partitions=2)
    events_df = tables.events(spark, awkward_dir)
    records_df = topic.to_records(events_df)
    assert records_df.dtypes == [("value", "binary"), ("partition", "int")]
    assert collect_rows(records_df.select("partition").distinct()) == [(0,), (1,)]
    messages_df = topic.from_records(
        records_df.withColumns(
            {"offset": F.lit(2**40), "timestamp": F.current_timestamp()}
        )
    )
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert_same_frames(decode_events(messages_df).select(EVENT.names), events_df)


def test_object_store_settings_contain_no_secrets():
    settings = object_store_settings(
        "http://store.example:9000", path_style=True, ssl=False
    )
    provider = settings.pop("spark.hadoop.fs.s3a.aws.credentials.provider")
    assert provider.endswith("EnvironmentVariableCredentialsProvider")
    assert settings == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = workspace.new_folder(spark, "job")
    second_dir = workspace.new_folder(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(cluster_session)


def test_save_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException):
        tables.save(events(spark, make_event()), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
