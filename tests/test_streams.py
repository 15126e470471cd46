"""Test the streaming jobs with handcrafted input, covering late events, restarts and micro-batch replays."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from reeltally.functions.codec import decode_events
from reeltally.lake import closing, metrics
from reeltally.lake.daily_run import run_daily_pipeline
from reeltally.operators.skew import HOT_KEY_ROWS_SETTING
from reeltally.session import overridden
from reeltally.sources import tables
from reeltally.sources.topic import FolderTopic
from reeltally.streaming import delivery, serving, sessions, visits
from reeltally.streaming.metrics import start_closed_days, start_metrics
from reeltally.streaming.runner import Run
from tests.builders import (
    at,
    make_cell,
    cells,
    make_event,
    events,
    june_date,
    collect_rows,
)
from tests.compare import assert_same_frames, counted_rows, physical_plan

pytestmark = pytest.mark.usefixtures("two_partitions")


class StreamingJobHarness:
    """Run a job with its own topic, checkpoint and output table. Each `feed` call restarts from the checkpoint."""

    def __init__(self, spark, folder, job, table, start="earliest"):
        self.spark = spark
        self.job = job
        self.start = start
        self.topic = FolderTopic(str(folder / "topic"))
        self.checkpoint = folder / "checkpoint"
        self.path = str(folder / "table")
        self.table = table(spark, self.path)

    def feed(self, *records):
        if records:
            self.topic.publish(events(self.spark, *records))
        messages_df = self.topic.stream(self.spark, str(self.checkpoint), self.start)
        self.job(messages_df, self.path, Run(str(self.checkpoint))).awaitTermination()
        return self.table.read()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        max(
            (self.checkpoint / "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        ).unlink()
        return self.feed()


@pytest.fixture
def stream(spark, tmp_path):
    return lambda *job, **options: StreamingJobHarness(spark, tmp_path, *job, **options)


@contextmanager
def unreadable(folder, pattern):
    """Temporarily corrupt the matching Parquet files so that any attempt to read them fails."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).glob(f"{pattern}/**/*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"made up for the test, and not Parquet")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_late_event_updates_metrics_exactly_once(stream):
    job = stream(start_metrics, metrics.metrics_table)
    job.feed(
        make_event("rate", at(1), rating=5),
        make_event("play", at(1), movie_id="movie_2"),
        make_event("play", at(9)),
    )
    job.feed(make_event("rate", at(1), rating=2))
    assert collect_rows(
        job.repeat_last_batch(), "event_date", "total_views", "avg_rating"
    ) == [
        (june_date(1), 1, None),
        (june_date(1), 2, 3.5),
        (june_date(9), 1, None),
    ]


def test_stream_rejects_mismatched_table_and_checkpoint(spark, stream, tmp_path):
    job = stream(start_metrics, metrics.metrics_table)
    job.feed(make_event(), make_event())
    original_path, job.path = job.path, str(tmp_path / "loaded")
    metrics.metrics_table(spark, job.path).append(
        cells(spark, make_cell(total_views=500))
    )
    with pytest.raises(ValueError, match="checkpoint"):
        job.feed(make_event())
    job.path, job.checkpoint = original_path, tmp_path / "new checkpoint"
    with pytest.raises(ValueError, match="checkpoint"):
        job.feed()
    assert collect_rows(job.table.read(), "total_views") == [(2,)]


def test_single_run_processes_backlog_in_multiple_batches(spark, stream):
    job = stream(start_metrics, metrics.metrics_table)
    job.topic = FolderTopic(job.topic.path, batch_bytes=1)
    for rating in (1, 2, 6):
        job.topic.publish(events(spark, make_event(rating=rating)).coalesce(1))
    assert collect_rows(job.feed(), "total_views", "avg_rating") == [(3, 3.0)]
    assert len(list((job.checkpoint / "commits").glob("[0-9]*"))) == 3


def test_watermark_drops_events_for_expired_days(stream):
    job = stream(
        lambda *args: start_metrics(*args, lateness="2 days"), metrics.metrics_table
    )
    job.feed(
        make_event("play", at(1)), make_event("play", at(8)), make_event("play", at(9))
    )
    result_df = job.feed(make_event("stop", at(1)), make_event("stop", at(8)))
    assert collect_rows(result_df, "event_date", "total_views") == [
        (june_date(1), 1),
        (june_date(8), 2),
        (june_date(9), 1),
    ]


def test_day_is_finalized_exactly_one_hour_after_it_ends(spark, stream):
    job = stream(start_closed_days, metrics.metrics_table)
    columns = ("event_date", "total_views")
    assert (
        collect_rows(
            job.feed(
                make_event("play", at(1)), make_event("play", at(2, "00:59:59.999999"))
            ),
            *columns,
        )
        == []
    )
    assert collect_rows(
        job.feed(make_event("stop", at(1)), make_event("stop", at(2, "01:00"))),
        *columns,
    ) == [(june_date(1), 2)]
    assert collect_rows(job.feed(), *columns) == [(june_date(1), 2)]
    assert collect_rows(
        job.feed(make_event("like", at(1)), make_event("play", at(4))), *columns
    ) == [(june_date(1), 2), (june_date(2), 2)]
    assert collect_rows(job.repeat_last_batch(), *columns) == [
        (june_date(1), 2),
        (june_date(2), 2),
    ]
    assert collect_rows(metrics.read_latest_day(job.table), *columns) == [
        (june_date(2), 2)
    ]
    with pytest.raises(ValueError, match="file sink"):
        job.table.append(cells(spark, make_cell()))


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    config = Run(str(tmp_path / "checkpoint"), "100 milliseconds")
    table = metrics.metrics_table(spark, str(tmp_path / "table"))
    query = start_metrics(topic.stream(spark, config.checkpoint), table.path, config)
    try:
        for expected_views in (1, 2):
            topic.publish(events(spark, make_event()))
            query.processAllAvailable()
            assert collect_rows(table.read(), "total_views") == [(expected_views,)]
    finally:
        query.stop()


def test_tail_starts_at_latest_offset_and_resumes_from_checkpoint(stream):
    job = stream(delivery.start_tail, delivery.consumption_table, start="latest")
    assert collect_rows(job.feed(make_event(), make_event())) == []
    job.feed(make_event())
    job.feed(*[make_event()] * 40)
    assert collect_rows(
        job.repeat_last_batch()
        .groupBy()
        .sum("messages", "timed_events", "missing_offsets")
    ) == [(41, 41, 0)]


def test_duplicates_are_dropped_regardless_of_lateness(stream):
    job = stream(delivery.start_dedupe, delivery.distinct_events_table)
    job.feed(
        make_event(user_id=None), make_event(user_id=None), make_event("play", at(20))
    )
    job.feed(make_event(user_id=None), make_event(user_id=""), make_event("play", None))
    assert collect_rows(job.repeat_last_batch(), "user_id") == [
        ("",),
        ("user_1",),
        (None,),
    ]


def test_late_play_reassigns_subsequent_session_ids(stream):
    job = stream(sessions.start_sessions, sessions.numbered_events_table)
    job.feed(
        make_event("seek", at(1)),
        make_event("pause", at(2)),
        make_event("play", at(3)),
        make_event("like", at(3), user_id=None),
    )
    job.feed(make_event("play", at(2)), make_event("stop", at(4)))
    assert collect_rows(
        job.repeat_last_batch(), "event_date", "action", "session_id"
    ) == [
        (june_date(1), "seek", 0),
        (june_date(2), "pause", 1),
        (june_date(2), "play", 1),
        (june_date(3), "like", 0),
        (june_date(3), "play", 2),
        (june_date(4), "stop", 2),
    ]


def test_sessionization_reads_each_message_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    config = Run(str(tmp_path / "checkpoint"))
    topic.publish(
        events(
            spark,
            make_event("play", at(1)),
            make_event("stop", at(2)),
            make_event("play", at(3)),
        )
    )
    query = sessions.start_sessions(
        topic.stream(spark, config.checkpoint), str(tmp_path / "table"), config
    )
    query.awaitTermination()
    assert physical_plan(query).count("FileScan") == 1


def test_sessionization_scans_batch_once_for_keys_and_once_for_events(spark, stream):
    job = stream(sessions.start_sessions, sessions.numbered_events_table)
    job.topic.publish(events(spark, *[make_event()] * 1000))
    # Input metrics count cached column batches rather than rows, so use one row per batch.
    with overridden(
        spark, {"spark.sql.inMemoryColumnarStorage.batchSize": "1"}
    ), counted_rows(spark) as counts:
        job.feed()
    topic_scans = 1
    batch_scans = 2
    merged_event_scans = 3
    assert counts["read"] // 1000 == topic_scans + batch_scans + merged_event_scans


def test_session_ids_are_reassigned_across_days_with_null_keys_and_duplicates(stream):
    job = stream(sessions.start_sessions, sessions.numbered_events_table)
    null_key = {"user_id": None, "movie_id": None}
    job.feed(
        make_event("seek", at(1), **null_key),
        make_event(None, at(3), **null_key),
        make_event("stop", at(3), user_id=""),
    )
    job.feed(make_event("play", None, **null_key))
    job.feed(*[make_event("play", at(2), **null_key)] * 2)
    assert collect_rows(
        job.repeat_last_batch(), "user_id", "event_date", "session_id"
    ) == [
        ("", june_date(3), 0),
        (None, june_date(1), 0),
        (None, june_date(2), 2),
        (None, june_date(2), 2),
        (None, june_date(3), 2),
    ]


def test_hot_key_session_ids_continue_from_earlier_plays(spark, stream):
    job = stream(sessions.start_sessions, sessions.numbered_events_table)
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        job.feed(*[make_event("play", at(1, f"{hour:02}:00")) for hour in range(12)])
        result_df = job.feed(
            *[make_event("play", at(1, f"{hour:02}:30")) for hour in range(6, 24)]
        )
    assert [
        session_id
        for _, session_id in collect_rows(result_df, "timestamp", "session_id")
    ] == list(range(1, 31))


def test_sessions_batch_reads_only_affected_partitions(stream):
    job = stream(sessions.start_sessions, sessions.numbered_events_table)
    job.feed(
        *[make_event("play", at(day)) for day in range(1, 31)],
        make_event("seek", at(30), user_id="user_2"),
    )
    with unreadable(job.path, "event_date=2025-06-[012]*"):
        job.feed(
            make_event("play", at(30, "13:00")),
            make_event("play", at(-20_000), user_id="user_2"),
        )
    latest_day_df = job.table.read(["2025-06-30"])
    assert collect_rows(latest_day_df, "user_id", "session_id") == [
        ("user_1", 30),
        ("user_1", 31),
        ("user_2", 1),
    ]
    renumbered_df = job.feed(make_event("play", at(27, "13:00"))).filter(
        "user_id = 'user_1'"
    )
    assert [
        session_id
        for _, session_id in collect_rows(renumbered_df, "timestamp", "session_id")
    ] == list(range(1, 33))


def test_visits_batch_reads_only_affected_partitions(stream):
    job = stream(
        lambda messages, *args: visits.start_visits(decode_events(messages), *args),
        visits.visits_table,
    )
    job.feed(*[make_event("play", at(day)) for day in range(1, 31)])
    with unreadable(job.path, "end_date=2025-06-[012]*"):
        job.feed(make_event("stop", at(30, "13:00")), make_event("play", at(-20_000)))
    assert collect_rows(job.table.read().groupBy("event_count").count()) == [
        (1, 30),
        (2, 1),
    ]


def test_rating_is_matched_to_late_arriving_play(stream):
    job = stream(sessions.start_ratings_after_play, sessions.matched_ratings_table)
    job.feed(
        make_event("rate", at(2, "05:00")),
        make_event("rate", at(2, "05:00:00.000001")),
        make_event("play", at(5, "23:00")),
    )
    job.feed(make_event("play", at(1, "23:00")), make_event("rate", at(6, "01:00")))
    job.feed(make_event("play", at(3, "01:00")))
    assert collect_rows(job.repeat_last_batch(), "rated_at", "played_at") == [
        (at(2, "05:00"), at(1, "23:00")),
        (at(2, "05:00:00.000001"), None),
        (at(6, "01:00"), at(5, "23:00")),
    ]


@pytest.mark.parametrize(
    ("start", "table", "column", "corrected"),
    [
        (sessions.start_sessions, sessions.numbered_events_table, "session_id", 1),
        (
            sessions.start_ratings_after_play,
            sessions.matched_ratings_table,
            "played_at",
            at(1, "11:00"),
        ),
    ],
)
def test_corrections_are_appended_then_compacted(
    stream, start, table, column, corrected
):
    job = stream(lambda *args: start(*args, settle_after=2), table)
    job.feed(make_event("rate", at(1)), make_event("rate", at(1), user_id="user_2"))
    current_df = job.feed(make_event("play", at(1, "11:00")))
    assert (
        job.table.base.read().count() == current_df.count()
        and job.table.corrections.read().count() == 1
    )
    compacted_df = job.feed(make_event("play", at(1, "11:00"), user_id="user_2"))
    assert (
        collect_rows(job.table.base.read()) == collect_rows(compacted_df)
        and not job.table.corrections.slices()
    )
    assert set(collect_rows(compacted_df, column)) == {(corrected,)}


def test_late_event_merges_two_visits(stream):
    job = stream(
        lambda messages, *args: visits.start_visits(decode_events(messages), *args),
        visits.visits_table,
    )
    assert (
        job.feed(
            make_event("play", at(1, "23:00")), make_event("play", at(2, "02:00"))
        ).count()
        == 2
    )
    job.feed(
        make_event("seek", at(2, "00:30"), movie_id="movie_2"),
        make_event("stop", at(2, "03:30:00.000001")),
    )
    assert collect_rows(
        job.repeat_last_batch(),
        "started_at",
        "ended_at",
        "event_count",
        "movies_played",
    ) == [
        (at(1, "23:00"), at(2, "02:00"), 3, 1),
        (at(2, "03:30:00.000001"), at(2, "03:30:00.000001"), 1, 0),
    ]


def test_viewers_are_deduplicated_across_batches(stream):
    job = stream(serving.start_live_metrics, serving.live_metrics_table)
    job.feed(make_event(), make_event(country=""))
    job.feed(
        make_event("stop"),
        make_event(user_id="user_2"),
        make_event(user_id=None, country=None),
    )
    actual = collect_rows(job.repeat_last_batch(), "country", "total_views", "viewers")
    assert actual == [("", 1, 1), ("US", 3, 2), (None, 0, 0)]


def test_live_metrics_read_each_message_once(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), batch_bytes=1)
    config = Run(str(tmp_path / "checkpoint"))
    for users in (["a", "a", None], ["a", "b"], [None], ["b"]):
        topic.publish(
            events(
                spark, *[make_event(user_id=user, duration_seconds=1) for user in users]
            ).coalesce(1)
        )
    table = serving.live_metrics_table(spark, str(tmp_path / "table"))
    query = serving.start_live_metrics(
        topic.stream(spark, config.checkpoint, "earliest"), table.path, config
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 2, 1, 1]
    assert collect_rows(table.read(), "total_views", "viewers", "total_duration") == [
        (5, 2, 7)
    ]


def test_live_metrics_retain_viewer_state_until_watermark_passes_day(stream):
    job = stream(
        lambda *args: serving.start_live_metrics(*args, lateness="2 hours"),
        serving.live_metrics_table,
    )
    job.feed(
        make_event("play", at(1)),
        make_event("play", at(2)),
        make_event("play", at(3, "01:00")),
    )
    result_df = job.feed(
        make_event("stop", at(2)),
        *[make_event("stop", at(day), user_id="user_2") for day in (1, 2)],
    )
    assert collect_rows(result_df, "event_date", "total_views", "viewers") == [
        (june_date(1), 1, 1),
        (june_date(2), 3, 2),
        (june_date(3), 1, 1),
    ]


def test_trending_counts_plays_from_before_movie_entered_top_n(stream):
    job = stream(
        lambda *args: serving.start_trending(*args, n=1), serving.trending_table
    )
    job.feed(make_event(), make_event(), make_event(movie_id="movie_2"))
    job.feed(make_event(movie_id="movie_2"), make_event(movie_id="movie_2"))
    expected = [
        (at(1, start), "movie_2", 3) for start in ("11:15", "11:30", "11:45", "12:00")
    ]
    assert (
        collect_rows(job.repeat_last_batch(), "window_start", "movie_id", "plays")
        == expected
    )


def test_continue_watching_deletes_on_stop_and_ignores_older_events(stream):
    job = stream(serving.start_continue_watching, serving.continue_watching_table)
    tied_events = [
        make_event("play", device="a"),
        make_event("pause", device=None),
        make_event("pause", device="b"),
    ]
    assert collect_rows(job.feed(*tied_events), "last_action", "device") == [
        ("pause", "b")
    ]
    assert collect_rows(job.feed(make_event("stop", at(3)))) == []
    assert collect_rows(job.feed(make_event("seek", at(2)))) == []
    assert collect_rows(job.feed(make_event("play", at(4))), "last_seen") == [(at(4),)]


def test_genre_lookup_matches_with_and_without_broadcast(spark, awkward_dir):
    inputs = tables.events(spark, awkward_dir), tables.catalog(spark, awkward_dir)
    assert_same_frames(
        serving.with_main_genre(*inputs, max_bytes=0), serving.with_main_genre(*inputs)
    )


def test_daily_pipeline_is_idempotent_per_run_id(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    paths = [str(tmp_path / name) for name in ("metrics", "checkpoint", "reports")]
    for run_id, expected_views in [("monday", 2), ("monday", 2), ("tuesday", 4)]:
        report = run_daily_pipeline(
            events(spark, make_event(), make_event()), run_id, topic, *paths
        )
        assert collect_rows(report.cells, "total_views") == [(expected_views,)]


def test_daily_pipeline_retry_after_post_publish_crash_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(_):
        raise InterruptedError

    paths = [str(tmp_path / name) for name in ("metrics", "checkpoint", "reports")]
    pipeline_args = (
        events(spark, make_event(), make_event()),
        "monday",
        FolderTopic(str(tmp_path / "topic")),
        *paths,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("reeltally.sources.files.ScratchFolder.discard", simulate_crash)
        run_daily_pipeline(*pipeline_args)
    assert collect_rows(run_daily_pipeline(*pipeline_args).cells, "total_views") == [
        (2,)
    ]


def test_daily_pipeline_with_lateness_finalizes_days_at_run_end_and_records_history(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), batch_bytes=1)
    paths = [str(tmp_path / name) for name in ("metrics", "checkpoint", "reports")]

    def run_pipeline(run_id, *records):
        return run_daily_pipeline(
            events(spark, *records).coalesce(1),
            run_id,
            topic,
            *paths,
            lateness="1 hour",
        )

    run_pipeline(
        "first",
        make_event("rate", at(1), rating=5),
        make_event("play", None),
        make_event("play", at(2, "00:59:59.999999")),
    )
    # If days were finalized between a run's micro-batches, this batch would finalize day 1 immediately.
    topic.publish(events(spark, make_event("play", at(2, "01:00"))).coalesce(1))
    run_pipeline("second", make_event("rate", at(1), rating=2))
    for _ in range(2):
        report = run_pipeline(
            "third", make_event("stop", at(1)), make_event("stop", at(2))
        )
    assert collect_rows(report.cells, "event_date", "total_views") == [
        (june_date(1), 2)
    ]
    assert [
        row[:11]
        for row in collect_rows(closing.run_history_table(spark, paths[1]).read())
    ] == [
        ("first", 3, 1, 0, 2, 2, None, None, None, None, None),
        ("second", 2, 0, 0, 2, 2, june_date(1), 2, 120 / 3600, 3.5, 0),
        ("third", 2, 0, 1, 1, 3, june_date(1), 2, 120 / 3600, 3.5, 0),
    ]
    assert closing.open_days_table(spark, paths[1]).slices() == ["2025-06-02"]
