"""Check physical plans for predicate pushdown, pruning and unnecessary shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from reeltally.analytics.dashboard import filter_cells
from reeltally.analytics.quality import dedupe_events
from reeltally.lake.metrics import metrics_table, read_latest_day
from reeltally.operators.sizing import TASK_ROWS_SETTING
from reeltally.operators.skew import HOT_KEY_ROWS_SETTING
from reeltally.plans import dashboard, events, playback, trends
from reeltally.session import overridden
from reeltally.sources import tables
from reeltally.streaming.runner import timed_events
from tests import builders
from tests.builders import make_cell, cells, collect_rows
from tests.compare import physical_plan


@pytest.mark.parametrize(
    "query", [events.daily_metrics, playback.assign_sessions, playback.session_summary]
)
def test_core_jobs_shuffle_once(spark, small_dir, query):
    assert physical_plan(query(spark, small_dir)).count("Exchange") == 1


def test_dedupe_bounds_partition_size_and_preaggregates_hot_keys(spark):
    events_df = builders.events(
        spark,
        *[builders.make_event(duration_seconds=n // 2) for n in range(2_000)],
        *[{}] * 500,
    )
    with overridden(spark, {TASK_ROWS_SETTING: "100", HOT_KEY_ROWS_SETTING: "100"}):
        deduped_df = dedupe_events(events_df)
    assert collect_rows(deduped_df.groupBy("copies").count()) == [(2, 1_000), (500, 1)]
    assert (
        max(
            count
            for _, count in collect_rows(
                deduped_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 100
    )
    assert physical_plan(deduped_df).count("Exchange hashpartitioning") == 2


def test_report_uses_column_pruning_pushdown_and_partial_aggregation(spark, small_dir):
    plan = physical_plan(dashboard.views_by_country(spark, small_dir))
    assert "ReadSchema: struct<country:string,total_views:bigint>" in plan
    assert "PushedFilters: [IsNotNull(country)]" in plan
    assert "partial_sum" in plan


def test_trending_date_filter_is_pushed_down(spark, small_dir):
    assert "GreaterThan(event_date,2025-" in physical_plan(
        trends.trending_movies(spark, small_dir)
    )


def test_top_n_avoids_global_sort(spark, small_dir):
    plan = physical_plan(dashboard.top_cells(spark, small_dir))
    assert "TakeOrderedAndProject(limit=10" in plan and "Exchange" not in plan


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, small_dir):
    plays_df = timed_events(tables.read_messages(spark, small_dir)).filter(
        "action = 'play' AND rating > 2"
    )
    assert len(re.findall("from_json|JsonToStructs", physical_plan(plays_df))) == 1


def test_dashboard_lists_only_latest_day_and_prunes_partitions(spark, tmp_path):
    table = metrics_table(spark, str(tmp_path))
    table.append(cells(spark, make_cell(1), make_cell(2), make_cell(2, country="DE")))
    latest_day_df = read_latest_day(table)
    assert all("event_date=2025-06-02" in path for path in latest_day_df.inputFiles())
    assert re.search(
        r"PartitionFilters: \[[^\]]*= DE",
        physical_plan(filter_cells(latest_day_df, "DE")),
    )
