"""Test the per-batch cost of the visits stream and that unaffected visits are preserved."""

import datetime as dt

from reeltally.functions.codec import decode_events
from reeltally.sources.partitioned import PartitionedTable
from reeltally.streaming import visits
from tests.builders import at, make_event, events, collect_rows
from tests.compare import counted_rows, physical_plan
from tests.test_streams import StreamingJobHarness


def start(messages, path, run):
    return visits.start_visits(decode_events(messages), path, run)


def test_recompute_avoids_joins_and_preserves_unaffected_visits(
    spark, two_partitions, tmp_path, monkeypatch
):
    job = StreamingJobHarness(spark, tmp_path, start, visits.visits_table)
    overnight_times = [at(1, "23:30"), at(2, "00:30"), at(2, "02:00"), at(2, "03:30")]
    plays = [
        make_event("play", ts, user_id=user, movie_id=f"movie_{ts.day}")
        for user in "ab"
        for ts in overnight_times
    ]
    job.feed(*plays, make_event("play", at(1), user_id="a"))

    plans = []
    original_replace = PartitionedTable.replace

    def spy_replace(table, df, slices=()):
        plans.append(physical_plan(df))
        original_replace(table, df, slices)

    monkeypatch.setattr(PartitionedTable, "replace", spy_replace)
    assert collect_rows(
        job.feed(make_event("stop", at(2, "05:00"), user_id="a")).drop(
            "end_date", "start_date"
        )
    ) == [
        ("a", at(1), at(1), 1, 1, 60),
        ("a", at(1, "23:30"), at(2, "05:00"), 5, 2, 300),
        ("b", at(1, "23:30"), at(2, "03:30"), 4, 2, 240),
    ]
    assert plans and not any("Join" in plan for plan in plans)
    assert collect_rows(
        job.feed(make_event("stop", at(1, "13:00"), user_id="a")), "event_count"
    ) == [(2,), (4,), (5,)]


def test_batch_reads_history_once_and_sizes_tasks_by_row_count(
    spark, two_partitions, tmp_path, monkeypatch
):
    job = StreamingJobHarness(spark, tmp_path, start, visits.visits_table)
    job.feed(
        *[make_event(user_id=f"user_{i}") for i in range(1000)],
        make_event("play", at(5)),
    )
    job.topic.publish(events(spark, make_event("stop")))

    sizing_row_counts = []
    original_tasks_for = visits.tasks_for

    def spy_tasks_for(session, count):
        sizing_row_counts.append(count)
        return original_tasks_for(session, count)

    monkeypatch.setattr(visits, "tasks_for", spy_tasks_for)
    with counted_rows(spark) as counts:
        job.feed()
    # The affected day has 1,000 stored visits and 1,000 activity log rows.
    assert counts["read"] // 1000 == 2
    assert sizing_row_counts == [2001]


def test_multi_day_visit_is_fully_recomputed_with_nulls_and_duplicates(
    spark, two_partitions, tmp_path
):
    job = StreamingJobHarness(spark, tmp_path, start, visits.visits_table)
    timestamps = [at(1, "23:00") + dt.timedelta(hours=hour) for hour in range(27)]
    job.feed(
        *[
            make_event("play", ts, user_id="", movie_id=f"movie_{ts.day}")
            for ts in timestamps
        ]
    )
    job.feed(make_event(user_id=None), make_event("play", None, user_id=""))
    job.feed(
        *[make_event("play", at(2), user_id="", movie_id=None, duration_seconds=None)]
        * 2
    )
    assert collect_rows(job.repeat_last_batch().drop("end_date", "start_date")) == [
        ("", timestamps[0], timestamps[-1], 29, 3, 27 * 60)
    ]
