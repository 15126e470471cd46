"""Tests for model output structure, accuracy on held-out data and absence of data leakage."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_midnight
from reeltally.models import churn, embeddings, forecast, outliers, recommend, segments
from reeltally.models.ratings import predict_ratings
from reeltally.operators.sizing import TASK_ROWS_SETTING
from reeltally.plans import learning
from reeltally.plans.learning import EVENT_CUTOFF
from reeltally.session import overridden
from reeltally.sources import tables
from tests.builders import at, make_event, events, june_date, collect_rows
from tests.compare import assert_matches_sql, assert_same_frames, connect

VALID_PLAYS_SQL = """(
    FROM user_events WHERE action = 'play' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL
)"""


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, medium_dir):
    """Return whether the dataset has a learnable signal; the ``awkward_dir`` tables are randomly generated."""
    return data_dir == medium_dir


def read_events_before_cutoff(spark, data_dir):
    return tables.events(spark, data_dir).where(
        F.col("timestamp") < utc_midnight(EVENT_CUTOFF)
    )


def test_predicted_ratings_outperform_mean_baseline(spark, data_dir, has_signal):
    latest_ratings_sql = """(
        FROM movie_ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND timestamp IS NOT NULL AND rating BETWEEN 1 AND 5
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY timestamp DESC, rating DESC) = 1
    )"""
    result = learning.predict_ratings(spark, data_dir)
    holdout_sql = f"SELECT user_id, movie_id, rating FROM {latest_ratings_sql} WHERE timestamp >= '2025-06-01'"
    assert_matches_sql(result.drop("predicted_rating"), holdout_sql, data_dir)
    actual, predicted = np.array(
        collect_rows(result, "rating", "predicted_rating"), float
    ).T
    assert ((1 <= predicted) & (predicted <= 5)).all()
    if has_signal:
        [(mean,)] = (
            connect(data_dir)
            .sql(
                f"SELECT avg(rating) FROM {latest_ratings_sql} WHERE timestamp < '2025-06-01'"
            )
            .fetchall()
        )
        assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
            actual - mean
        )


def test_holdout_ratings_do_not_leak_into_training(spark):
    train_events = [
        make_event("rate", at(1), rating=4),
        make_event("rate", at(1), user_id="user_2", rating=2),
    ]
    holdout_event = make_event(
        "rate", at(5), user_id="newcomer", movie_id="premiere", rating=5
    )
    assert collect_rows(
        predict_ratings(events(spark, *train_events, holdout_event), june_date(2))
    ) == [("newcomer", "premiere", 5, 3.0)]


def test_recommendations_are_unplayed_complete_and_outperform_popularity_baseline(
    spark, data_dir, has_signal
):
    def load_histories(comparison_op):
        sql = f"SELECT user_id, list(movie_id) FROM {VALID_PLAYS_SQL} WHERE timestamp {comparison_op} '{EVENT_CUTOFF}' GROUP BY 1"
        return {
            user: set(movies) for user, movies in connect(data_dir).sql(sql).fetchall()
        }

    train_histories = load_histories("<")
    holdout_histories = load_histories(">=")
    viewer_counts = pd.Series(
        [movie for movies in train_histories.values() for movie in movies]
    ).value_counts()
    ranked_movies = sorted(
        viewer_counts.index, key=lambda movie: (-viewer_counts[movie], movie)
    )
    baseline = {
        user: set([movie for movie in ranked_movies if movie not in history][:10])
        for user, history in train_histories.items()
    }

    recommendations = {user: set() for user in train_histories}
    for user, user_recs in (
        learning.recommend_movies(spark, data_dir)
        .toPandas()
        .sort_values("place")
        .groupby("user_id")
    ):
        recommendations[user] = set(user_recs.movie_id)
        assert list(user_recs.place) == list(range(1, len(recommendations[user]) + 1))
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )
    for user, movies in recommendations.items():
        assert (
            len(movies) == len(baseline[user])
            and movies <= set(ranked_movies) - train_histories[user]
        )

    def count_hits(recs_by_user):
        return sum(
            bool(movies & holdout_histories.get(user, set()))
            for user, movies in recs_by_user.items()
        )

    if has_signal:
        assert count_hits(recommendations) > count_hits(baseline)
        assert (
            sum(recommendations[user] != baseline[user] for user in train_histories)
            > len(train_histories) / 2
        )


def test_recommendations_match_brute_force_scoring(spark, two_partitions):
    rng = random.Random(0)
    samples = (
        rng.choices(
            range(60),
            [1 / movie_rank for movie_rank in range(1, 61)],
            k=rng.randint(1, 9),
        )
        for _ in range(150)
    )
    histories = {
        f"u{user}": [f"m{movie}" for movie in dict.fromkeys(history)]
        for user, history in enumerate(samples)
    }
    transition_counts = Counter(
        transition for history in histories.values() for transition in pairwise(history)
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    viewer_counts = Counter(
        movie for history in histories.values() for movie in history
    )

    def score_movie(history, movie):
        return viewer_counts[movie] / 150 + 8 * sum(
            transition_counts[source, movie] / (outgoing_counts[source] + 10)
            for source in history
        ) / len(history)

    plays = [
        make_event("play", at(day), user_id=u, movie_id=m)
        for u, history in histories.items()
        for day, m in enumerate(history)
    ]
    actual = collect_rows(
        recommend.recommend_movies(events(spark, *plays), n=3, first_depth=3)
    )
    assert len(actual) == 3 * 150
    for user, rank, movie, actual_score in actual:
        scores = sorted(
            score_movie(histories[user], candidate)
            for candidate in viewer_counts
            if candidate not in histories[user]
        )
        assert (
            actual_score
            == pytest.approx(scores[-rank])
            == score_movie(histories[user], movie)
        )


def test_candidate_scoring_limits_task_size_without_changing_results(
    spark, two_partitions, monkeypatch
):
    rng = random.Random(1)
    histories = {
        f"u{user}": rng.sample(range(40), 30 if user < 2 else 4) for user in range(60)
    }
    plays = [
        make_event("play", at(i), user_id=u, movie_id=f"m{m}")
        for u in histories
        for i, m in enumerate(histories[u])
    ]
    expected = recommend.recommend_movies(events(spark, *plays), n=3)

    partition_counts = []
    original_leading = recommend._leading

    def record_partition_count(*args):
        scored_df = original_leading(*args)
        partition_counts.append(scored_df.rdd.getNumPartitions())
        return scored_df

    monkeypatch.setattr(recommend, "_leading", record_partition_count)
    with overridden(spark, {TASK_ROWS_SETTING: "200"}):
        actual = recommend.recommend_movies(events(spark, *plays), n=3)
    assert_same_frames(actual.drop("movie_id"), expected.drop("movie_id"))
    assert partition_counts[0] >= 60 * 40 / 200


def test_forecast_includes_countries_without_recent_events(spark):
    plays = [make_event("play", at(day)) for day in range(17, 24)] + [
        make_event("play", at(-10), country="DE")
    ]
    result = forecast.forecast_daily_views(events(spark, *plays), EVENT_CUTOFF)
    assert all(
        0 < views < 0.1
        for (views,) in collect_rows(result.where("country = 'DE'"), "predicted_views")
    )


def test_churn_prediction_uses_only_events_before_cutoff(spark, data_dir, has_signal):
    labels_sql = """
        SELECT user_id, max(timestamp) < '2025-06-24' AS churned FROM user_events
        WHERE user_id IS NOT NULL AND timestamp >= '2025-06-10' AND timestamp < '2025-07-01'
        GROUP BY 1 HAVING min(timestamp) < '2025-06-24'
    """
    result = learning.predict_churn(spark, data_dir)
    assert_matches_sql(result.drop("churn_probability"), labels_sql, data_dir)
    pre_cutoff_result = churn.predict_churn(
        read_events_before_cutoff(spark, data_dir),
        tables.accounts(spark, data_dir),
        EVENT_CUTOFF,
    )
    assert_same_frames(pre_cutoff_result.drop("churned"), result.drop("churned"))
    users = result.toPandas()
    assert users.churn_probability.between(0, 1).all()
    if has_signal:
        churned_probs, retained_probs = (
            users.churn_probability[users.churned == label].to_numpy()
            for label in (True, False)
        )
        assert (churned_probs[:, None] > retained_probs).mean() >= 0.65


def test_forecast_uses_only_events_before_cutoff_and_outperforms_seasonal_naive(
    spark, data_dir, has_signal
):
    def build_views_sql(lag_days):
        return f"""
            WITH views AS (FROM user_events WHERE user_id IS NOT NULL AND country IS NOT NULL)
            SELECT country, event_date, (
                SELECT count(*) FROM views v WHERE v.country = g.country AND timestamp::DATE = event_date - {lag_days}
            ) AS actual_views
            FROM (
                SELECT DISTINCT country, DATE '2025-06-24' + unnest(range(7))::INTEGER AS event_date
                FROM views WHERE timestamp < '2025-06-24'
            ) g ORDER BY 1, 2
        """

    result = learning.forecast_daily_views(spark, data_dir)
    assert_matches_sql(result.drop("predicted_views"), build_views_sql(0), data_dir)
    pre_cutoff_result = forecast.forecast_daily_views(
        read_events_before_cutoff(spark, data_dir), EVENT_CUTOFF
    )
    assert_same_frames(
        pre_cutoff_result.drop("actual_views"), result.drop("actual_views")
    )
    actual, predicted = np.array([row[2:] for row in collect_rows(result)], float).T
    assert (predicted >= 0).all()
    if has_signal:
        previous_week_views = np.array(
            [row[2] for row in connect(data_dir).sql(build_views_sql(7)).fetchall()]
        )
        assert abs(actual - predicted).sum() < abs(actual - previous_week_views).sum()


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, data_dir
):
    features_sql = """
        SELECT user_id, ln(count(*)) AS activity,
            count(*) FILTER (action IN ('like', 'comment', 'rate', 'add_to_watchlist')) / count(*) AS interaction_share,
            count(*) FILTER (device = 'smart_tv') / count(*) AS tv_share,
            count(*) FILTER (device = 'mobile') / count(*) AS mobile_share
        FROM user_events WHERE user_id IS NOT NULL GROUP BY 1
    """
    result = learning.viewer_segments(spark, data_dir)
    assert_matches_sql(result.drop("segment"), features_sql, data_dir)
    users = result.toPandas()
    features = users[list(segments.FEATURES)]
    features = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = features.groupby(users.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[users.index, users.segment].sum()
        <= 0.55 * (features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_one_segment_per_user_profile_when_few_distinct_profiles(spark, kinds):
    identical_user_events = [make_event(user_id=f"alike_{n}") for n in range(200)]
    distinct_user_events = [
        make_event(user_id=f"user_{count}")
        for count in range(2, kinds + 1)
        for _ in range(count)
    ]
    result = (
        segments.segment_viewers(
            events(spark, *identical_user_events, *distinct_user_events)
        )
        .select("segment")
        .distinct()
    )
    assert collect_rows(result) == [(segment_id,) for segment_id in range(kinds)]


def test_embeddings_rank_next_movie_above_others_by_cosine_similarity(
    spark, data_dir, has_signal
):
    conn = connect(data_dir)
    vectors = dict(
        collect_rows(
            embeddings.train_movie_embeddings(
                read_events_before_cutoff(spark, data_dir)
            )
        )
    )
    train_movies = conn.sql(
        f"SELECT DISTINCT movie_id FROM {VALID_PLAYS_SQL} WHERE timestamp < '{EVENT_CUTOFF}' ORDER BY 1"
    )
    assert list(vectors) == [movie for (movie,) in train_movies.fetchall()]
    assert all(
        math.isclose(math.hypot(*vector), 1, rel_tol=1e-5)
        for vector in vectors.values()
    )
    if has_signal:
        holdout_transitions = conn.sql(f"""
            SELECT lag(movie_id) OVER (PARTITION BY user_id ORDER BY min(timestamp)), movie_id FROM {VALID_PLAYS_SQL}
            GROUP BY user_id, movie_id QUALIFY min(timestamp) >= '{EVENT_CUTOFF}'
        """).fetchall()
        matrix = np.array(list(vectors.values()))
        vector_pairs = [
            (vectors[a], vectors[b])
            for a, b in holdout_transitions
            if a in vectors and b in vectors
        ]
        assert (
            np.mean([(matrix @ a < np.dot(a, b)).mean() for a, b in vector_pairs])
            >= 0.65
        )


def test_bot_accounts_are_flagged_as_anomalous(spark, medium_dir):
    # Both bot accounts are synthetic test data.
    burst_events = [
        make_event(user_id="hammer", timestamp=at(5, f"10:{n % 60:02}"))
        for n in range(900)
    ]
    rating_spam_events = [
        make_event("rate", at(5 + n % 3, f"{n % 24:02}:00"), user_id="bomber", rating=1)
        for n in range(72)
    ]
    events_df = tables.events(spark, medium_dir).unionByName(
        events(spark, *burst_events, *rating_spam_events)
    )
    accounts = (
        outliers.detect_anomalous_accounts(events_df).toPandas().set_index("user_id")
    )
    assert set(accounts.anomaly_score.nlargest(3).index) >= {"hammer", "bomber"}
    assert accounts.main_signal["hammer"] in ("events_per_day", "peak_hourly_events")
    assert accounts.main_signal["bomber"] in ("ratings_per_day", "rating_slant")
    assert (
        accounts.is_unusual[["hammer", "bomber"]].all()
        and accounts.is_unusual.mean() < 0.03
    )


def test_bots_sending_invalid_values_are_still_flagged(spark, medium_dir):
    # Both bot accounts are synthetic test data.
    invalid_dimension_events = [
        make_event(
            "play", at(n % 25), user_id="roamer", country=f"c{n}", device=f"d{n}"
        )
        for n in range(50)
    ]
    invalid_rating_events = [
        make_event("seek", at(n % 25, f"{n // 25:02}:00"), user_id="booster", rating=10)
        for n in range(100)
    ]
    events_df = tables.events(spark, medium_dir).unionByName(
        events(spark, *invalid_dimension_events, *invalid_rating_events)
    )
    bots_df = outliers.detect_anomalous_accounts(events_df).where(
        F.col("user_id").isin("roamer", "booster")
    )
    assert collect_rows(bots_df, "countries", "devices", "is_unusual") == [
        (1, 1, True),
        (50, 50, True),
    ]


def test_every_account_has_finite_anomaly_score(spark, awkward_dir):
    result = learning.unusual_accounts(spark, awkward_dir)
    counts_sql = "SELECT user_id, count(*) AS event_count FROM user_events WHERE user_id IS NOT NULL GROUP BY 1"
    assert_matches_sql(result.select("user_id", "event_count"), counts_sql, awkward_dir)
    assert all(
        0 <= score < math.inf for (score,) in collect_rows(result, "anomaly_score")
    )
