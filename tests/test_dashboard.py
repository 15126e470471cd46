"""Tests for the daily rollup and dashboard metrics, using datasets small enough to verify by hand."""

import pytest

from reeltally.analytics import dashboard
from reeltally.analytics.rollup import daily_metrics
from reeltally.analytics.sessions import assign_sessions
from reeltally.analytics.trends import view_anomalies
from tests.builders import (
    at,
    make_cell,
    cells,
    make_event,
    events,
    june_date,
    collect_rows,
)


@pytest.fixture
def two_days(spark):
    de_overrides = {"movie_id": "movie_2", "country": "DE"}
    return events(
        spark,
        make_event("pause", at(1, "09:00"), duration_seconds=10),
        make_event(
            "play", at(1, "10:00"), duration_seconds=600, rating=5, watchlist_added=True
        ),
        make_event("seek", at(1, "10:00"), duration_seconds=20, rating=4),
        make_event(
            "like",
            at(1),
            user_id="user_2",
            duration_seconds=None,
            watchlist_added=None,
            **de_overrides
        ),
        make_event(
            "play",
            at(1, "23:59:59.999999"),
            duration_seconds=1170,
            rating=3,
            watchlist_added=None,
        ),
        make_event(
            "stop",
            at(2, "00:00"),
            duration_seconds=1800,
            device="mobile",
            rating=1,
            watchlist_added=True,
        ),
        make_event(
            "play",
            at(2, "08:00"),
            user_id=None,
            duration_seconds=3600,
            rating=2,
            **de_overrides
        ),
    )


def test_daily_metrics_count_events_with_user_id_and_preserve_null_measures(two_days):
    assert collect_rows(daily_metrics(two_days)) == [
        (june_date(1), "movie_1", "US", "web", 4, 1800, 4.0, 1),
        (june_date(1), "movie_2", "DE", "web", 1, None, None, None),
        (june_date(2), "movie_1", "US", "mobile", 1, 1800, 1.0, 1),
        (june_date(2), "movie_2", "DE", "web", 0, 3600, 2.0, 0),
    ]


def test_sessions_start_on_play_include_tied_timestamps_and_span_midnight(two_days):
    session_ids = [
        session_id
        for _, session_id in collect_rows(
            assign_sessions(two_days), "timestamp", "session_id"
        )
    ]
    assert session_ids == [0, 1, 1, 0, 2, 2, 1]


def test_headline_rating_is_mean_of_means_unless_weighted(two_days):
    metrics_df = daily_metrics(two_days, with_weights=True)
    assert collect_rows(dashboard.headline_kpis(metrics_df)) == [(6, 2.0, 2.33, 2)]
    assert collect_rows(dashboard.headline_kpis(metrics_df, weighted=True)) == [
        (6, 2.0, 3.0, 2)
    ]
    by_country = dashboard.country_engagement(metrics_df, weighted=True)
    assert collect_rows(by_country, "country", "avg_rating") == [
        ("DE", 2.0),
        ("US", 3.25),
    ]


@pytest.mark.parametrize(("seconds", "hours"), [(450, 0.12), (54, 0.02), (None, 0.0)])
def test_total_hours_round_half_to_even(spark, seconds, hours):
    assert collect_rows(
        dashboard.headline_kpis(cells(spark, make_cell(total_duration=seconds))),
        "total_hours",
    ) == [(hours,)]


@pytest.mark.parametrize(
    ("country", "device", "kept"),
    [("US", "web", 1), ("All", "web", 3), ("US", None, 2), ("All", "All", 4)],
)
def test_filters_match_exactly_and_can_be_disabled(spark, country, device, kept):
    cells_df = cells(
        spark,
        make_cell(),
        make_cell(country="us"),
        make_cell(country=None),
        make_cell(device="tablet"),
    )
    assert dashboard.filter_cells(cells_df, country, device).count() == kept


def test_rating_histogram_bins_include_lower_bound(spark):
    ratings = [0.99, 1.0, 1.7999999, 1.8, 2.6, 3.4, 4.2, 5.0, 9.0, float("nan"), None]
    cells_df = cells(spark, *[make_cell(avg_rating=rating) for rating in ratings])
    assert collect_rows(dashboard.rating_histogram(cells_df)) == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 3),
    ]
    assert collect_rows(dashboard.rating_histogram(cells_df, bins=2)) == [
        (0, 1),
        (1, 4),
        (2, 4),
    ]


def test_view_anomalies_flag_outage_but_not_day_at_threshold(spark):
    views_by_country = {"US": [9, 11, 9, 11, 9, 11, 10, 13], "DE": [5] * 7}
    rows = [
        make_cell(d, country=c, total_views=v)
        for c, views in views_by_country.items()
        for d, v in enumerate(views, 1)
    ]
    assert collect_rows(view_anomalies(cells(spark, *rows))) == [
        ("DE", june_date(8), 0, 5.0, 0.0, None, True),
        ("US", june_date(8), 13, 10.0, 1.0, 3.0, False),
    ]
