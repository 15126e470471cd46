"""Tests that compare approximate results and samples with exact results."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.analytics import lookalikes, sketches
from reeltally.analytics.audience import sample_events_by_user
from reeltally.analytics.lookalikes import similar_viewers
from reeltally.plans import affinity, audience
from reeltally.sources import tables
from tests.builders import make_event, events, collect_rows
from tests.compare import connect

VALID_PLAYS_SQL = "(FROM user_events WHERE action = 'play' AND user_id IS NOT NULL AND movie_id IS NOT NULL)"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data_dir):
    conn = connect(data_dir)
    return lambda sql: conn.sql(sql).fetchall()


def approx_count(count, scale=None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_unique_viewers(spark, data_dir, exact):
    expected = exact("""
        SELECT movie_id, count(*), count(DISTINCT user_id) FROM user_events
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """)
    assert collect_rows(audience.approx_unique_viewers(spark, data_dir)) == [
        (*key, approx_count(n)) for *key, n in expected
    ]


def test_weekly_reach(spark, data_dir, exact):
    expected = exact("""
        SELECT date_trunc('week', timestamp)::DATE AS week, country, count(DISTINCT timestamp::DATE),
            count(DISTINCT user_id)
        FROM user_events WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY week, ROLLUP (country) HAVING country IS NOT NULL OR grouping(country) = 1 ORDER BY 1, 2
    """)
    assert collect_rows(audience.approx_weekly_reach(spark, data_dir)) == [
        (*key, approx_count(n)) for *key, n in expected
    ]


def test_duration_quantiles(spark, data_dir, exact):
    expected = exact("""
        SELECT action, device, list(duration_seconds ORDER BY duration_seconds) FROM user_events
        WHERE duration_seconds IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
    """)
    actual = collect_rows(audience.approx_duration_quantiles(spark, data_dir))
    for (action, device, n, *estimates), (*key, values) in zip(
        actual, expected, strict=True
    ):
        assert [action, device, n] == [*key, len(values)]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - quantile * n) <= 0.005 * n + 1
            ]


def test_heavy_hitter_movies(spark, data_dir, exact):
    expected = exact("""
        SELECT movie_id, count(*) AS n, sum(count(*)) OVER () AS total FROM user_events
        WHERE movie_id IS NOT NULL GROUP BY 1 QUALIFY n * 200 >= total ORDER BY 1
    """)
    assert collect_rows(audience.approx_heavy_movies(spark, data_dir)) == expected


def test_audience_overlap(spark, data_dir, exact):
    top_movies = exact(
        f"SELECT movie_id, list(user_id) FROM {VALID_PLAYS_SQL} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 50"
    )
    audiences = sorted((movie, set(users)) for movie, users in top_movies)
    assert collect_rows(audience.approx_audience_overlap(spark, data_dir)) == [
        (
            movie_a,
            movie_b,
            approx_count(len(users_a | users_b)),
            approx_count(len(users_a & users_b), len(users_a | users_b)),
        )
        for movie_a, users_a in audiences
        for movie_b, users_b in audiences
        if movie_a < movie_b
    ]


def test_sketches_stay_accurate_and_compact_at_high_cardinality(spark):
    plays_df = spark.range(400_000).selectExpr(
        "concat('user_', id % 300000) AS user_id",
        "concat('movie_', id DIV 200000) AS movie_id",
        "'play' AS action",
        "timestamp_seconds(id DIV 2) AS timestamp",
        "'US' AS country",
    )
    daily_sketches_df = sketches.daily_audience_sketches(plays_df)
    assert daily_sketches_df.agg(F.max(F.length("audience"))).first()[0] < 17_000
    assert (
        collect_rows(sketches.weekly_reach(daily_sketches_df), "reach")
        == [(approx_count(300_000),)] * 2
    )
    assert (
        collect_rows(sketches.unique_viewers(plays_df), "unique_viewers")
        == [(approx_count(200_000),)] * 2
    )
    overlap = collect_rows(sketches.audience_overlap(plays_df))
    assert overlap == [
        ("movie_0", "movie_1", approx_count(300_000), approx_count(100_000, 300_000))
    ]


def test_similar_viewers_have_exact_jaccard_scores_and_are_near_optimal(
    spark, data_dir, exact
):
    histories = {
        user: set(movies)
        for user, movies in exact(
            f"SELECT user_id, list(movie_id) FROM {VALID_PLAYS_SQL} GROUP BY 1"
        )
    }

    def jaccard(user_a, user_b):
        return len(histories[user_a] & histories[user_b]) / len(
            histories[user_a] | histories[user_b]
        )

    matches_by_user = defaultdict(list)
    result = affinity.approx_similar_viewers(spark, data_dir)
    for user, rank, other, score in collect_rows(
        result, "user_id", "place", "other_user_id", "similarity"
    ):
        matches_by_user[user].append((-score, other))
        assert (
            user != other
            and 0 < score == jaccard(user, other)
            and rank == len(matches_by_user[user]) <= 5
        )
    assert all(matches == sorted(set(matches)) for matches in matches_by_user.values())
    optimal_total = sum(
        sum(sorted(jaccard(u, other) for other in histories if other != u)[-5:])
        for u in histories
    )
    assert (
        -sum(score for matches in matches_by_user.values() for score, _ in matches)
        >= 0.95 * optimal_total
    )


def test_similar_viewers_match_brute_force_with_large_audiences(spark):
    rng = random.Random(0)
    histories = {
        f"user_{n}": set(rng.sample(range(14), rng.randint(1, 8))) for n in range(200)
    }
    histories |= {f"twin_{n}": {0, 1} for n in range(300)} | {
        "giant": set(range(600)),
        "loner": {-1},
    }
    histories["collector"] = set(range(10, 700))
    plays = [
        make_event(user_id=user, movie_id=f"movie_{movie}")
        for user, movies in histories.items()
        for movie in movies
    ]
    expected = []
    for user, movies in sorted(histories.items()):
        scores = [
            (-len(movies & other_movies) / len(movies | other_movies), other)
            for other, other_movies in histories.items()
        ]
        top_matches = sorted(
            (score, other) for score, other in scores if score and other != user
        )[:5]
        expected += [
            (user, rank, other, -score)
            for rank, (score, other) in enumerate(top_matches, 1)
        ]
    assert (
        collect_rows(
            similar_viewers(events(spark, *plays)),
            "user_id",
            "place",
            "other_user_id",
            "similarity",
        )
        == expected
    )


def test_similar_viewers_match_brute_force_across_many_bounded_tiles(
    spark, monkeypatch
):
    for name, size in {
        "_PARTNERS_PER_STEP": 9,
        "_PARTNERS_PER_BLOCK": 30,
        "_TILE_WEIGHT": 1_000,
    }.items():
        monkeypatch.setattr(lookalikes, name, size)
    rng = random.Random(1)
    weights = [1 / movie_rank for movie_rank in range(1, 81)]
    histories = {
        f"user_{n}": set(rng.choices(range(80), weights, k=rng.randint(1, 25)))
        for n in range(400)
    }
    plays = [
        make_event(user_id=user, movie_id=f"movie_{movie}")
        for user, movies in histories.items()
        for movie in movies
    ]
    expected = []
    for user, movies in sorted(histories.items()):
        scores = sorted(
            (-len(movies & other_movies) / len(movies | other_movies), other)
            for other, other_movies in histories.items()
        )
        scores.remove((-1, user))
        expected += [
            (user, rank, other, -score)
            for rank, (score, other) in enumerate(scores[:5], 1)
            if score
        ]
    assert (
        collect_rows(
            similar_viewers(events(spark, *plays)),
            "user_id",
            "place",
            "other_user_id",
            "similarity",
        )
        == expected
    )


def test_intersection_sizes_do_not_overflow_one_byte():
    movies = np.r_[0:700, 400:1_000, 5]
    sizes = np.array([700, 600, 1])
    intersection_sizes = lookalikes._intersection_sizes(movies, sizes, movies, sizes)
    assert intersection_sizes.tolist() == [[700, 300, 1], [300, 600, 0], [1, 0, 1]]


def test_user_panel_is_deterministic_ten_percent_sample_with_full_histories(
    spark, data_dir, exact
):
    all_users = exact("""
        SELECT user_id, count(*), coalesce(sum(duration_seconds), 0) FROM user_events
        WHERE user_id IS NOT NULL GROUP BY 1
    """)
    panel = collect_rows(audience.sample_user_panel(spark, data_dir))
    assert set(panel) <= set(all_users)
    assert abs(len(panel) - len(all_users) / 10) <= 1.2 * math.sqrt(len(all_users)) + 1
    deduplicated_df = tables.events(spark, data_dir).dropDuplicates(["user_id"])
    assert collect_rows(sample_events_by_user(deduplicated_df), "user_id") == [
        row[:1] for row in panel
    ]
