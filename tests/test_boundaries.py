"""Test boundary cases against hand-computed results. Unlike the reference SQL, these share no logic with the queries."""

import pytest

from reeltally.plans.directory import all_queries
from tests.builders import (
    at,
    make_cell,
    make_event,
    june_date,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, user_events=(), **other_tables):
        return collect_rows(
            all_queries()[name](
                spark,
                write_tables(tmp_path, user_events=list(user_events), **other_tables),
            )
        )

    return run_query


def test_peak_concurrency_preserves_gap_after_interval_crossing_midnight(answer):
    starts = [("a", at(1, "23:59:59.200")), ("a", at(2, "00:00:00.700"))]
    starts += [("b", at(1, "23:59:59.600")), ("c", at(2, "00:00:00.500"))]
    actual = answer(
        "peak_concurrency",
        [
            make_event("play", time, user_id=user, duration_seconds=1)
            for user, time in starts
        ],
    )
    assert actual == [
        ("US", june_date(1), 2, at(1, "23:59:59.600")),
        ("US", june_date(2), 2, at(2, "00:00")),
    ]


def test_peak_concurrency_treats_interval_end_as_exclusive(answer):
    starts = [
        ("a", "12:00"),
        ("b", "12:01"),
        ("b", "12:01"),
        ("c", "12:01:59.999999"),
        ("d", "23:59"),
    ]
    actual = answer(
        "peak_concurrency",
        [make_event("seek", at(1, time), user_id=user) for user, time in starts],
    )
    assert actual == [("US", june_date(1), 2, at(1, "12:01:59.999999"))]


def test_hourly_viewing_truncates_start_to_second_and_wraps_into_monday(answer):
    plays = [
        (at(1, "23:59:30.900"), 60),
        (at(2, "00:00"), 3600),
        (at(2, "05:00"), 3601),
        (at(2, "06:00"), 0),
    ]
    actual = answer(
        "viewing_by_hour",
        [make_event("play", time, duration_seconds=seconds) for time, seconds in plays],
    )
    assert actual == [("US", 1, 0, 3630), ("US", 7, 23, 30)]


def test_plays_in_different_countries_conflict_up_to_exactly_one_hour_apart(answer):
    plays = [
        ("a", at(1, "23:30"), "US"),
        ("a", at(2, "00:30"), " de"),
        ("a", at(2, "00:40"), "DE"),
    ]
    plays += [("b", at(1, "10:00"), "US"), ("b", at(1, "11:00:00.000001"), "DE")]
    plays += [("c", at(1), "US"), ("c", at(1), "FR")]
    actual = answer(
        "shared_account_days",
        [make_event("play", time, user_id=user, country=c) for user, time, c in plays],
    )
    assert actual == [
        ("a", june_date(2), 1, at(2, "00:30"), 1),
        ("c", june_date(1), 2, at(1), 2),
    ]


def test_funnel_allows_equal_timestamps_but_not_out_of_order_steps(answer):
    days_by_user = {"a": (2, 2, 2), "b": (2, 1, 3), "c": (1, 3, 2)}
    steps = [
        make_event(a, at(d), user_id=user)
        for user, days in days_by_user.items()
        for a, d in zip(("play", "stop", "rate"), days)
    ]
    assert answer(
        "engagement_funnel", [*steps, make_event("stop", movie_id="unplayed")]
    ) == [("movie_1", 3, 2, 1, 1 / 3)]


def test_watchlist_conversion_window_is_exactly_one_week_from_first_add(answer):
    plays = {
        "a": at(1),
        "b": at(8),
        "c": at(8, "12:00:00.000001"),
        "d": at(1, "11:59:59"),
    }
    adds = [
        make_event("add_to_watchlist", at(day), user_id=user)
        for user in plays
        for day in (1, 7)
    ]
    actual = answer(
        "watchlist_conversion",
        adds + [make_event("play", time, user_id=user) for user, time in plays.items()],
    )
    assert actual == [(june_date(1), 4, 2, 0.5, 302_400.0)]


def test_active_user_windows_span_7_and_28_days(answer):
    visits = [("a", 1), ("b", 7), ("b", 8), ("c", 28), ("c", 29)]
    assert answer(
        "active_users",
        [make_event("like", at(day), user_id=user) for user, day in visits],
    ) == [
        (june_date(1), 1, 1, 1, 1, 1.0),
        (june_date(7), 1, 1, 2, 2, 0.5),
        (june_date(8), 1, 0, 1, 2, 0.5),
        (june_date(28), 1, 1, 1, 3, 1 / 3),
        (june_date(29), 1, 0, 1, 2, 0.5),
    ]


def test_cohort_weeks_start_on_monday_at_midnight(answer):
    visits = [
        ("a", at(1, "23:59:59.999999")),
        ("a", at(2, "00:00")),
        ("b", at(2, "00:00")),
    ]
    visits += [("c", at(8)), ("c", at(16))]
    assert answer(
        "cohort_retention",
        [make_event("like", time, user_id=user) for user, time in visits],
    ) == [
        (june_date(-5), 0, 1, 1, 1.0),
        (june_date(-5), 1, 1, 1, 1.0),
        (june_date(2), 0, 2, 2, 1.0),
        (june_date(2), 2, 2, 1, 0.5),
    ]


def test_user_profiles_break_ties_lexicographically(answer):
    history = [
        make_event("play", at(1, "23:59:59"), device="web", rating=5),
        make_event(
            "play", at(2, "00:00"), device="web", country="US", duration_seconds=None
        ),
        make_event(
            "rate",
            at(2, "00:00"),
            device="tablet",
            country="DE",
            movie_id="movie_2",
            rating=0,
        ),
        make_event("seek", at(4), device="tablet", country=None),
        make_event("seek", None, user_id="untimed", device=None),
    ]
    assert answer("user_profiles", history) == [
        ("untimed", 1, 0, 60, None, None, None, 0, 0, None, None),
        ("user_1", 4, 1, 180, 2.5, at(1, "23:59:59"), at(4), 3, 2, "tablet", "DE"),
    ]


def test_previous_chart_rank_can_exceed_ten_but_is_null_after_date_gap(answer):
    first_day = [make_cell(1, movie_id=name, total_views=0) for name in "abcdefghijk"]
    later_days = [
        make_cell(2, movie_id="k"),
        make_cell(2, movie_id="k", device=None),
        make_cell(2, movie_id="new"),
        make_cell(4, movie_id="k"),
    ]
    assert answer("daily_country_charts", stored_metrics=first_day + later_days)[
        9:
    ] == [
        (june_date(1), "US", 10, "j", 0, None),
        (june_date(2), "US", 1, "k", 2, 11),
        (june_date(2), "US", 2, "new", 1, None),
        (june_date(4), "US", 1, "k", 1, None),
    ]


def test_50_and_90_percent_completion_thresholds_are_inclusive(answer):
    durations = [
        ("a", 499),
        ("a", 499),
        ("b", 500),
        ("b", 3601),
        ("c", 900),
        ("d", 3600),
        ("e", -1),
    ]
    user_events = [
        make_event(user_id=user, duration_seconds=n) for user, n in durations
    ] + [make_event("seek", user_id="never played")]
    actual = answer(
        "completion_rates",
        user_events,
        movie_catalog=[{"movie_id": "movie_1", "runtime_seconds": 1000}],
    )
    assert actual == [("movie_1", 5, 3, 2, pytest.approx(2.899 / 5))]


@pytest.mark.parametrize("baskets", [1000, 1001])
def test_frequent_itemsets_require_five_baskets_and_half_percent_support(
    answer, baskets
):
    histories = ["zab"] * 5 + ["az"] + ["ay"] * 4 + ["y"] * (baskets - 10)
    plays = [
        make_event(user_id=str(user), movie_id=movie)
        for user, history in enumerate(histories)
        for movie in history
    ]
    actual = answer("frequent_movie_sets", plays)
    itemsets = [
        ("a", "b", "z", 5, 10 * 5 * 6 / baskets),
        ("a", "b", None, 5, 10 * 5),
        ("a", "z", None, 6, 10 * 6),
    ]
    itemsets = (
        [*itemsets, ("b", "z", None, 5, 5 * 6)] if baskets == 1000 else itemsets[2:]
    )
    assert actual == [
        (*movies, n, n / baskets, pytest.approx(n * baskets / lift_denominator))
        for *movies, n, lift_denominator in itemsets
    ]


def test_pagerank_runs_exactly_twenty_iterations(answer):
    # "a" links only to "b", and "b" and "c" link only to "a", so the scores of "a" and "b" oscillate for many iterations.
    paths = {"one": "aaba", "two": "ca"}
    plays = [
        make_event("play", at(day), user_id=u, movie_id=m)
        for u, path in paths.items()
        for day, m in enumerate(path)
    ]
    a = b = c = 1 / 3
    for _ in range(20):
        a, b, c = 0.05 + 0.85 * (b + c), 0.05 + 0.85 * a, 0.05
    expected = [
        ("a", 2, 1, pytest.approx(a)),
        ("b", 1, 1, pytest.approx(b)),
        ("c", 0, 1, pytest.approx(c)),
    ]
    assert answer("movie_flow_rank", plays) == expected


def test_rating_debiasing_runs_exactly_ten_iterations(answer):
    records = [
        ("kind", "a", 1, 1),
        ("kind", "a", 2, 4),
        ("kind", "a", 2, 5),
        ("harsh", "b", 1, 1),
        ("harsh", "b", 2, 6),
    ]
    ratings = [
        make_event("rate", at(day), user_id=user, movie_id=movie, rating=r)
        for user, movie, day, r in records
    ]
    movie_bias = user_bias = 0
    for _ in range(10):
        movie_bias = (2 - user_bias) / 6
        user_bias = (2 - movie_bias) / 6
    expected = [
        ("a", 1, 5.0, pytest.approx(3 + movie_bias)),
        ("b", 1, 1.0, pytest.approx(3 - movie_bias)),
    ]
    assert answer("debiased_movie_ratings", movie_ratings=ratings) == expected
