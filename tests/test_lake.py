"""Tests for the data lake tables: layout, idempotency, failure recovery and preservation of unaffected data."""

import contextlib
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from reeltally.analytics.rollup import daily_metrics
from reeltally.lake import erasure, ingest, metrics, retention, upserts
from reeltally.lake.report import write_report
from reeltally.plans.lake import last_file_metrics, list_metric_partitions
from reeltally.schema import CELL_KEY
from reeltally.session import overridden
from reeltally.sources import files
from reeltally.sources.partitioned import IncompleteCommitError
from tests.builders import (
    at,
    make_cell,
    cells,
    make_event,
    events,
    june_date,
    make_messages_df,
    collect_rows,
    write_tables,
)
from tests.compare import assert_matches_sql, counted_rows

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture
def table(spark, tmp_path):
    return metrics.metrics_table(spark, str(tmp_path / "metrics"))


def data_files(table, pattern="event_date=*"):
    return set(Path(table.path).glob(f"{pattern}/**/*.parquet"))


def run_with_injected_failure(
    monkeypatch, job, target="reeltally.sources.files.swap_in"
):
    """Run ``job`` with a failure at ``target``, by default between removing old partitions and moving in new ones."""

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, raise_interrupted)
        job()


def test_special_partition_values_round_trip_through_snappy_parquet(spark, table):
    devices = ["tv/box", " web", "WEB", "a=b%2F", "007", "*", "télé", None]
    table.append(
        cells(
            spark,
            make_cell(None, country=""),
            *[make_cell(device=device) for device in devices],
        )
    )
    assert set(collect_rows(table.read(), *metrics.PARTITION_COLUMNS)) == {
        (None, None, "web"),
        *[(june_date(1), "US", d) for d in devices],
    }
    assert table.data_files().count() == len(devices) + 1
    [parquet_path] = data_files(table, "event_date=2025-06-01/country=US/device=WEB")
    assert (
        pq.ParquetFile(parquet_path).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )


def test_missing_table_returns_typed_empty_results_and_logs_warning(
    table, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        report = write_report(table, str(tmp_path / "report"))
    assert [df.count() for df in report] == [0, 0, 0, 0]
    assert dict(report.panels.dtypes)["total_hours"] == "double"
    assert "holds no dated metrics" in caplog.text
    assert (
        collect_rows(metrics.list_partitions(table))
        == collect_rows(metrics.read_last_partition(table))
        == []
    )


def test_reading_corrupt_file_raises(spark, table):
    table.append(cells(spark, make_cell()))
    data_files(table).pop().write_bytes(b"made up for the test, and not Parquet")
    with pytest.raises(Py4JJavaError):
        table.read().collect()


def test_report_filters_apply_to_all_outputs_except_options(spark, table, tmp_path):
    table.append(
        cells(
            spark,
            make_cell(1, country="FR"),
            make_cell(2, total_views=5),
            make_cell(2, country="DE"),
            make_cell(None),
        )
    )
    report = write_report(table, str(tmp_path / "report"), country="DE")
    assert collect_rows(report.options) == [
        ("country", 1, "DE"),
        ("country", 2, "US"),
        ("device", 1, "web"),
    ]
    assert collect_rows(report.cells, "event_date", "country") == [(june_date(2), "DE")]
    assert collect_rows(report.points) == [(None, 0, 1, "DE")]
    assert collect_rows(
        report.panels.filter("panel = 'total'"), "total_views", "view_share"
    ) == [(1, 1.0)]


def test_last_file_metrics_selects_last_partition_by_date_country_and_device(
    spark, tmp_path
):
    other_rows = [
        make_cell(None),
        make_cell(1),
        make_cell(2, country="DE"),
        make_cell(2, device="mobile"),
    ]
    data_dir = write_tables(
        tmp_path,
        stored_metrics=[
            *other_rows,
            make_cell(2, total_views=5),
            make_cell(2, total_views=6),
        ],
    )
    assert collect_rows(last_file_metrics(spark, data_dir), "total_views") == [
        (5,),
        (6,),
    ]


def test_read_last_partition_returns_all_rows_across_multiple_files(spark, table):
    cells_df = cells(
        spark, *[make_cell(movie_id=f"movie_{n}") for n in range(3000)]
    ).repartition(4)
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        table.append(cells_df)
    assert (
        len(data_files(table)) > 1
        and metrics.read_last_partition(table).count() == 3000
    )


def test_partition_listing_includes_row_and_file_counts(spark, awkward_dir):
    expected_sql = """
        SELECT event_date, nullif(country, '') AS country, nullif(device, '') AS device, count(*) AS cells,
            1::BIGINT AS data_files, coalesce(event_date = max(event_date) OVER (), false) AS is_latest
        FROM stored_metrics GROUP BY 1, 2, 3
    """
    assert_matches_sql(
        list_metric_partitions(spark, awkward_dir), expected_sql, awkward_dir
    )


def test_backfill_fully_overwrites_only_dates_in_range(spark, table):
    table.append(
        cells(
            spark,
            make_cell(1),
            make_cell(2, total_views=9),
            make_cell(2, country="FR"),
            make_cell(3),
        )
    )
    unaffected_files = data_files(table, "event_date=2025-06-01")
    archive_df = events(
        spark,
        make_event("play", at(1)),
        make_event("play", at(2, "00:00")),
        make_event("play", at(4, "00:00")),
    )
    for start_day, end_day in [(2, 3), (2, 2), (3, 3)]:
        metrics.backfill(archive_df, table, june_date(start_day), june_date(end_day))
        assert collect_rows(table.read(), "event_date", "country", "total_views") == [
            (june_date(1), "US", 1),
            (june_date(2), "US", 1),
        ]
    assert data_files(table, "event_date=2025-06-01") == unaffected_files
    assert collect_rows(metrics.read_latest_day(table), "event_date") == [
        (june_date(2),)
    ]
    assert (
        pq.read_table(table.path).num_rows
        == spark.read.parquet(table.path).count()
        == 2
    )


def test_restatement_is_idempotent_and_rewrites_only_dates_with_late_events(
    spark, table
):
    archive_df = events(
        spark, make_event("rate", at(1), rating=5), make_event("play", at(2))
    )
    table.append(daily_metrics(archive_df))
    unaffected_files = data_files(table, "event_date=2025-06-02")
    late_df = make_messages_df(
        spark,
        make_event("rate", at(1), rating=2),
        make_event("play", at(1), device=""),
        make_event("play", at(9)),
    )
    columns = ("device", "total_views", "avg_rating", "previous_views")
    assert collect_rows(
        metrics.restate_late_days(archive_df, late_df, table), *columns
    ) == [("web", 2, 3.5, 1), (None, 1, None, None)]
    first_run_rows = collect_rows(table.read())
    metrics.restate_late_days(archive_df, late_df, table)
    assert collect_rows(table.read()) == first_run_rows
    assert data_files(table, "event_date=2025-06-02") == unaffected_files


def test_restatement_skips_published_dates_missing_from_archive(spark, table):
    table.append(cells(spark, make_cell(1), make_cell(2, total_views=800)))
    unaffected_files = data_files(table, "event_date=2025-06-02")
    late_df = make_messages_df(
        spark, make_event("play", at(1)), make_event("play", at(2))
    )
    assert collect_rows(
        metrics.restate_late_days(events(spark, make_event()), late_df, table),
        "event_date",
    ) == [(june_date(1),)]
    assert collect_rows(table.read(), "event_date", "total_views") == [
        (june_date(1), 2),
        (june_date(2), 800),
    ]
    assert data_files(table, "event_date=2025-06-02") == unaffected_files


def test_compaction_merges_files_and_never_increases_file_count(spark, table):
    day_2_rows = [make_cell(2, movie_id=f"movie_{n}") for n in range(50)]
    for batch in (
        [make_cell(), *day_2_rows],
        [make_cell()],
        [make_cell(total_views=2)],
    ):
        table.append(cells(spark, *batch))
    assert collect_rows(metrics.list_partitions(table), "cells", "data_files") == [
        (3, 3),
        (50, 1),
    ]
    metrics.compact(table, [june_date(2)], file_bytes=1)
    assert collect_rows(metrics.list_partitions(table), "cells", "data_files") == [
        (3, 3),
        (50, 1),
    ]
    metrics.compact(table)
    assert collect_rows(metrics.list_partitions(table), "cells", "data_files") == [
        (2, 1),
        (50, 1),
    ]


def test_interrupted_compaction_recovers_without_data_loss(spark, table, monkeypatch):
    table.append(
        cells(spark, make_cell(1), make_cell(1), make_cell(None, country=None))
    )
    run_with_injected_failure(monkeypatch, lambda: metrics.compact(table))
    with pytest.raises(IncompleteCommitError):
        metrics.read_latest_day(table)
    table.append(cells(spark, make_cell(1, total_views=7)))
    metrics.compact(table)
    assert collect_rows(table.read(), "event_date", "total_views") == [
        (june_date(1), 1),
        (june_date(1), 7),
        (None, 1),
    ]


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    table = upserts.merged_cells_table(spark, str(tmp_path / "cells"))
    upserts.load_cells(
        cells(
            spark,
            make_cell(country=None),
            make_cell(country=None),
            make_cell(country=""),
            make_cell(country=""),
        ),
        table,
    )
    updates_df = cells(spark, make_cell(country=None, total_views=5), make_cell(2))
    run_with_injected_failure(
        monkeypatch, lambda: upserts.merge_cells(updates_df, table)
    )
    upserts.merge_cells(updates_df, table)
    assert collect_rows(table.read(), "country", "total_views") == [
        ("", 1),
        ("", 1),
        ("US", 1),
        (None, 5),
    ]


def test_upsert_reads_only_affected_partitions(spark, table):
    table.append(
        cells(
            spark,
            make_cell(1, country="DE"),
            make_cell(1, country=None),
            make_cell(1, device="tv/box"),
            make_cell(2),
        )
    )
    # Corrupt the unaffected partitions so that the upsert fails if it reads them.
    unaffected_files = data_files(table, "event_date=*/country=DE") | data_files(
        table, "event_date=2025-06-02"
    )
    for file in unaffected_files:
        file.write_bytes(b"not parquet")
    changes = [
        make_cell(1, country="", movie_id="movie_2"),
        make_cell(1, device="tv/box", movie_id="movie_3"),
    ]
    table.upsert(cells(spark, *changes), CELL_KEY)
    affected_df = table.read(["2025-06-01"]).filter("country IS DISTINCT FROM 'DE'")
    expected = [
        ("movie_1", "US"),
        ("movie_1", None),
        ("movie_2", None),
        ("movie_3", "US"),
    ]
    assert collect_rows(affected_df, "movie_id", "country") == expected
    assert len(unaffected_files) == 2 and unaffected_files < data_files(table)


def test_stale_rating_does_not_overwrite_newer_rating(spark, tmp_path):
    table = upserts.ratings_table(spark, str(tmp_path / "ratings"))
    for day, rating, expected in [
        (2, 3, (3, "inserted")),
        (1, 5, (3, "inserted")),
        (2, 4, (4, "updated")),
    ]:
        upserts.merge_ratings(
            events(spark, make_event("rate", at(day), rating=rating)), table
        )
        assert collect_rows(table.read(), "rating", "change_kind") == [expected]


def test_merge_writes_only_changed_ratings(spark, tmp_path):
    def make_ratings_df(users, day):
        return events(
            spark,
            *[
                make_event("rate", at(day), user_id=f"user_{n}", rating=day)
                for n in users
            ],
        )

    table = upserts.ratings_table(spark, str(tmp_path / "ratings"))
    upserts.load_ratings(make_ratings_df(range(2000), 1), table, buckets=3)
    base_files = data_files(table.base, "user_bucket=*")
    for _ in range(2):
        upserts.merge_ratings(make_ratings_df(range(1950, 2050), 2), table)
        assert (
            table.corrections.read().count() == 100
            and data_files(table.base, "user_bucket=*") == base_files
        )
    expected = [("inserted", 2, 50), ("kept", 1, 1950), ("updated", 2, 50)]
    assert (
        collect_rows(table.read().groupBy("change_kind", "rating").count()) == expected
    )
    table.settle()
    assert (
        collect_rows(table.base.read().groupBy("change_kind", "rating").count())
        == expected
    )
    assert table.base.slices() == ["0", "1", "2"] and table.corrections.slices() == []


@pytest.mark.parametrize("moves", [1, 2, 3])
def test_expired_days_roll_up_exactly_once_regardless_of_failure_point(
    spark, table, tmp_path, monkeypatch, moves
):
    monthly_table = retention.monthly_table(spark, str(tmp_path / "months"))
    expired_rows = [
        make_cell(1, avg_rating=1.0),
        make_cell(1, avg_rating=1.0),
        make_cell(2, avg_rating=4.0),
        make_cell(3, avg_rating=float("nan")),
    ]
    table.append(
        cells(spark, *expired_rows, make_cell(4), make_cell(10), make_cell(None))
    )
    retained_files = data_files(table, "event_date=2025-06-04")
    original_move = files.move
    completed_moves = []
    retention.expire_old_days(table, monthly_table, retention_days=9)

    def move_with_injected_failure(*args):
        if len(completed_moves) == moves:
            raise InterruptedError
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, contextlib.suppress(InterruptedError):
        patch.setattr(files, "move", move_with_injected_failure)
        retention.expire_old_days(table, monthly_table)
    retention.expire_old_days(table, monthly_table)
    periods_df = retention.read_all_periods(table, monthly_table)
    assert collect_rows(
        periods_df, "grain", "period_start", "cells", "rated_cells", "avg_rating"
    ) == [
        ("day", june_date(4), 1, 0, None),
        ("day", june_date(10), 1, 0, None),
        ("day", None, 1, 0, None),
        ("month", june_date(1), 4, 3, 2.0),
    ]
    assert data_files(table, "event_date=2025-06-04") == retained_files


def test_interrupted_erasure_deletes_user_data_and_completes_receipt_on_retry(
    spark, tmp_path, monkeypatch
):
    lake = erasure.Lake.at(spark, str(tmp_path))
    accounts_df = events(spark, make_event()).select("user_id")
    retained_events = [
        make_event("rate", at(1), rating=4),
        make_event(user_id=None),
        make_event("play", at(3)),
    ]
    erased_events = [
        make_event("rate", at(1), user_id="gone", rating=1),
        make_event("play", at(2), user_id=""),
    ]
    erased_events.append(make_event("play", None, user_id="gone"))
    lake.load(
        events(spark, *retained_events, *erased_events),
        events(spark, retained_events[0], erased_events[0], erased_events[0]),
    )
    unaffected_files = data_files(lake.metrics, "event_date=2025-06-03")

    def run_erasure():
        return erasure.erase_unlisted_users(
            lake, accounts_df, str(tmp_path / "receipt")
        )

    run_with_injected_failure(
        monkeypatch,
        run_erasure,
        "reeltally.sources.partitioned.PartitionedTable._overwrite_from",
    )
    assert collect_rows(run_erasure()) == [
        (june_date(1), 1, 2, 2, 1, 0, 1, 1, 4.0),
        (june_date(2), 1, 0, 0, 0, 1, 0, 0, None),
        (june_date(3), 0, 1, 0, 0, 0, 0, 1, None),
        (None, 1, 0, 0, 0, 1, 0, 0, None),
    ]
    assert data_files(lake.metrics, "event_date=2025-06-03") == unaffected_files
    arrow_tables = [
        pq.ParquetFile(path).read()
        for table in lake[:2]
        for path in Path(table.path).rglob("*.parquet")
    ]
    assert {
        user
        for arrow_table in arrow_tables
        for user in arrow_table["user_id"].to_pylist()
    } == {"user_1", None}


def test_erasure_finds_and_counts_affected_rows_in_single_scan(spark, tmp_path):
    lake = erasure.Lake.at(spark, str(tmp_path))
    accounts_df = events(spark, make_event()).select("user_id")
    events_df = events(spark, *[make_event()] * 999, make_event(user_id="gone"))
    lake.load(events_df, events_df)
    with counted_rows(spark) as counts:
        erasure.erase_unlisted_users(lake, accounts_df, str(tmp_path / "receipt"))
    # Both tables are read three times: to count rows, to stage the retained rows, and to commit them.
    assert counts["read"] // 1000 == 2 * 3


def test_metrics_after_erasure_match_rollup_of_retained_events(spark, tmp_path):
    lake = erasure.Lake.at(spark, str(tmp_path))
    accounts_df = events(
        spark, make_event(), make_event(), make_event(user_id=None)
    ).select("user_id")
    sparse_event = make_event(
        user_id=None, duration_seconds=None, watchlist_added=None, country=""
    )
    retained_events = [
        sparse_event,
        sparse_event,
        make_event("rate", None, movie_id=None, rating=2),
        make_event("play", at(2)),
    ]
    erased_fields = {"user_id": "gone", "rating": 5, "watchlist_added": True}
    erased_events = [
        make_event(country=None, **erased_fields),
        make_event("rate", None, movie_id=None, **erased_fields),
        make_event(device="", **erased_fields),
    ] * 2
    lake.load(
        events(spark, *retained_events, *erased_events), events(spark, *erased_events)
    )
    receipt_df = erasure.erase_unlisted_users(
        lake, accounts_df, str(tmp_path / "receipt")
    )
    assert collect_rows(receipt_df) == [
        (june_date(1), 4, 2, 4, 0, 1, 1, 0, None),
        (june_date(2), 0, 1, 0, 0, 0, 0, 1, None),
        (None, 2, 1, 2, 0, 0, 1, 1, 2.0),
    ]
    assert collect_rows(lake.metrics.read()) == collect_rows(
        daily_metrics(lake.metrics.as_stored(events(spark, *retained_events)))
    )


def test_erasure_rerun_uses_current_tables_instead_of_previous_receipt(spark, tmp_path):
    lake = erasure.Lake.at(spark, str(tmp_path))
    receipt_path = str(tmp_path / "receipt")
    events_df = events(
        spark,
        make_event(),
        make_event("play", at(2), user_id="gone"),
        make_event("play", at(40), user_id="leaving"),
    )
    lake.load(events_df, events_df)
    erasure.erase_unlisted_users(
        lake, events_df.filter("user_id != 'gone'"), receipt_path
    )
    first_run_files = set(tmp_path.rglob("*.parquet"))
    erasure.erase_unlisted_users(
        lake, events_df.filter("user_id != 'gone'"), receipt_path
    )
    assert set(tmp_path.rglob("*.parquet")) == first_run_files
    erasure.erase_unlisted_users(
        lake, events_df.filter("user_id = 'user_1'"), receipt_path
    )
    assert [table.read().count() for table in lake] == [1, 1, 1]


def test_staged_rows_overwrite_partitions_without_second_shuffle(spark, tmp_path):
    lake = erasure.Lake.at(spark, str(tmp_path))
    lake.load(
        events(
            spark,
            *[
                make_event("play", timestamp)
                for timestamp in (at(1), at(2), at(3), None)
            ]
            * 25,
        ),
        events(spark),
    )
    original_rows = collect_rows(lake.events.read())
    with counted_rows(spark) as counts:
        lake.events.replace(lake.events.read())
    assert counts["shuffled"] == 100
    assert (
        collect_rows(lake.events.read()) == original_rows
        and len(data_files(lake.events)) == 4
    )


def test_ingest_rerun_writes_only_new_messages(spark, tmp_path):
    accepted = ingest.accepted_table(spark, str(tmp_path / "events"))
    quarantine = ingest.quarantine_table(spark, str(tmp_path / "quarantine"))
    # The malformed payloads are synthetic test data.
    first_batch = [make_event(), b"\xff{", b"{}"]
    ingest.ingest(make_messages_df(spark, *first_batch), accepted, quarantine)
    ingest.ingest(
        make_messages_df(
            spark, *first_batch, make_event(), make_event(country="us", rating=9)
        ),
        accepted,
        quarantine,
    )
    assert collect_rows(accepted.read(), "message_offset", "event_date") == [
        (0, june_date(1)),
        (3, june_date(1)),
    ]
    assert collect_rows(quarantine.read(), "message_offset", "reason") == [
        (1, "unreadable"),
        (2, "user_id"),
        (4, "country"),
    ]
    assert collect_rows(quarantine.read(), "message_offset", "value")[0] == (
        1,
        b"\xff{",
    )
