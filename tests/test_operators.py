"""Test the skew-safe operators against plain window functions and brute-force references."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reeltally.operators import overlap
from reeltally.operators.graph import find_roots
from reeltally.operators.joins import null_safe_join, repeated_join
from reeltally.operators.quantiles import nearest_rank, values_at_ranks
from reeltally.operators.ranking import rank_globally
from reeltally.operators.skew import HOT_KEY_ROWS_SETTING
from reeltally.operators.timeline import Timelines
from reeltally.plans.directory import all_queries, sql_of
from reeltally.schema import LONG, TEXT, VIEWING_KEY, make_schema
from reeltally.session import overridden
from tests.builders import at, make_event, events, make_df, collect_rows
from tests.compare import assert_matches_sql, assert_same_frames, physical_plan


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed events: a hot key with many duplicates and extreme timestamps, a hot null key, and low-volume users."""
    choice = random.Random(1).choice
    timestamps = [at(1) + dt.timedelta(microseconds=n) for n in range(300)]
    outliers = [
        dt.datetime(year, 1, 1, tzinfo=dt.UTC) for year in (1700, 1701, 9000, 9001)
    ]
    users = ["user_1"] * 40 + [None] * 20 + [f"user_{n}" for n in range(2, 40)]
    random_events = [
        make_event(
            choice(["play", "stop"]),
            choice(timestamps + outliers * 20),
            user_id=choice(users),
        )
        for _ in range(1500)
    ]
    duplicates = [
        make_event(action, ts)
        for action in ("play", "seek")
        for ts in (timestamps[150], None)
    ] * 200
    return events(spark, *random_events, *duplicates)


@pytest.fixture(scope="module")
def sliced(spark, lopsided):
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        return Timelines.of(lopsided, VIEWING_KEY)


def test_only_hot_keys_are_split(lopsided, sliced):
    assert len(sliced.busy) == 2
    assert not Timelines.of(lopsided, VIEWING_KEY).busy


@pytest.mark.parametrize("aggregate", [F.sum, F.min, F.max])
def test_split_running_aggregates_match_plain_window(lopsided, sliced, aggregate):
    value = F.when(F.col("action") == "play", F.hash("timestamp") % 100)
    expected_df = Timelines(VIEWING_KEY).running(lopsided, "so_far", aggregate, value)
    assert_same_frames(
        sliced.running(lopsided, "so_far", aggregate, value), expected_df
    )


def test_split_steps_match_plain_window(lopsided, sliced):
    def compute_steps(timelines):
        return timelines.steps(lopsided, "action").withColumn(
            "previous", F.col("previous").cast("string")
        )

    assert_same_frames(compute_steps(sliced), compute_steps(Timelines(VIEWING_KEY)))
    assert (
        compute_steps(sliced).count()
        == lopsided.select(*VIEWING_KEY, "timestamp", "action").distinct().count()
    )


@pytest.mark.parametrize(
    "micros", ["id", "0", "CAST(NULL AS LONG)"], ids=["spread", "copies", "untimed"]
)
def test_hot_key_is_spread_across_partitions(spark, micros):
    hot_key_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "'u' AS user_id", f"timestamp_micros({micros}) AS timestamp"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        running_count_df = Timelines.of(hot_key_df, ["user_id"]).running(
            hot_key_df, "so_far", F.sum, F.lit(1)
        )
        partition_stats = (
            running_count_df.groupBy(F.spark_partition_id())
            .agg(F.count("so_far"), F.max("so_far"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) <= 20_000
    assert max(row[2] for row in partition_stats) == 40_000


@pytest.mark.parametrize(
    "name",
    [
        "assign_sessions",
        "action_transitions",
        "engagement_funnel",
        "shared_account_days",
        "stream_sessions",
        "movie_flow_rank",
        "debiased_movie_ratings",
    ],
)
def test_queries_match_sql_when_hot_keys_are_split(spark, awkward_dir, name):
    query = all_queries()[name]
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "5"}):
        assert_matches_sql(query(spark, awkward_dir), sql_of(query), awkward_dir)


def test_join_to_own_aggregate_uses_skew_join(spark):
    views_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, id % 1000, 1), 0) AS movie"
    )
    totals_df = views_df.groupBy("movie").count()
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, skew_conf):
        result_df = (
            null_safe_join(views_df, totals_df, ["movie"])
            .groupBy("movie")
            .agg(F.count("*"), F.max("count"), F.sum("id"))
        )
        assert all(
            joined_count == expected_count
            for _, joined_count, expected_count, _ in result_df.collect()
        )
        assert "skew=true" in physical_plan(result_df)


def test_global_rank_and_cumulative_sum_span_range_partitions(spark):
    sorted_rows = sorted(
        ((n, n % 3) for n in range(500)), key=lambda row: (-row[1], row[0])
    )
    cumulative_sums = itertools.accumulate(views for _, views in sorted_rows)
    expected = [
        (*row, rank, total)
        for rank, (row, total) in enumerate(zip(sorted_rows, cumulative_sums), 1)
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.range(500).withColumn("views", F.col("id") % 3)
        assert collect_rows(
            rank_globally(df, [F.desc("views"), "id"], so_far="views")
        ) == sorted(expected)


def test_order_statistics_are_exact(spark):
    randint = random.Random(2).randint
    groups = {
        "close together": [10**15 + randint(0, 50) for _ in range(200)],
        "far apart": [randint(-9, 9) ** randint(1, 19) for _ in range(101)],
        None: [0],
    }
    records = [
        {"name": name, "n": n}
        for name, values in [*groups.items(), ("none", [])]
        for n in [*values, None]
    ]
    value_counts_df = (
        make_df(spark, records, make_schema(name=TEXT, n=LONG))
        .groupBy("name", "n")
        .count()
    )
    percentiles = (1, 50, 99, 100)
    result_df = values_at_ranks(
        value_counts_df, ["name"], "n", {f"p{p}": nearest_rank(p) for p in percentiles}
    )
    assert {name: values for name, *values in collect_rows(result_df)} == {
        name: [
            sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in percentiles
        ]
        for name, values in groups.items()
    }


def test_find_roots_resolves_long_chain_to_min_node_of_two_cycle(spark):
    parents = {n: n + 1 for n in range(40)} | {40: 39, 50: 50, 51: 50}
    parents_df = make_df(
        spark,
        [{"node": n, "parent": p} for n, p in parents.items()],
        make_schema(node=LONG, parent=LONG),
    )
    assert collect_rows(find_roots(parents_df)) == [
        (n, 39 if n <= 40 else 50) for n in sorted(parents)
    ]


def generate_skewed_viewings(spark, num_heavy_users, catalog_size):
    """Return each movie's viewer set and the equivalent DataFrame, with each heavy user playing half the catalog."""
    rng = random.Random(num_heavy_users)
    viewers_by_movie = defaultdict(set)
    for user, history_size in enumerate(
        [catalog_size // 2] * num_heavy_users
        + [rng.randint(1, 9) for _ in range(catalog_size // 2)]
    ):
        for movie in rng.sample(
            range(catalog_size if user < num_heavy_users else catalog_size // 4),
            history_size,
        ):
            viewers_by_movie[f"m{movie}"].add(f"u{user}")
    records = [
        {"user_id": user, "movie_id": movie}
        for movie, users in viewers_by_movie.items()
        for user in users
    ]
    return viewers_by_movie, make_df(
        spark, records, make_schema(user_id=TEXT, movie_id=TEXT)
    )


@pytest.mark.parametrize("giants", [0, 1, 3, 16, 100])
def test_similar_movies_are_exact_for_any_number_of_heavy_users(
    spark, two_partitions, giants
):
    viewers_by_movie, viewings_df = generate_skewed_viewings(spark, giants, 240)
    expected = []
    for movie, viewers in viewers_by_movie.items():
        matches = [
            (
                other,
                len(viewers & other_viewers),
                len(viewers & other_viewers) / len(viewers | other_viewers),
            )
            for other, other_viewers in viewers_by_movie.items()
        ]
        matches = sorted(
            (m for m in matches if m[0] != movie and m[1] >= 2),
            key=lambda m: (-m[2], m[0]),
        )
        expected += [(movie, rank, *match) for rank, match in enumerate(matches[:3], 1)]
    assert collect_rows(
        overlap.find_similar_movies(viewings_df, 3, tile_side=4, masks_per_block=50)
    ) == sorted(expected)


def test_candidate_count_scales_linearly_with_catalog_size(
    spark, two_partitions, monkeypatch
):
    find_candidates = overlap._giant_candidates
    counts = []

    def count_candidates(*args):
        counts[-1] += find_candidates(*args).count()
        return find_candidates(*args)

    monkeypatch.setattr(overlap, "_giant_candidates", count_candidates)
    for catalog_size in (1000, 2000):
        counts.append(0)
        overlap.find_similar_movies(
            generate_skewed_viewings(spark, 16, catalog_size)[1], 10
        )
    assert 0 < counts[1] < 2.2 * counts[0] and counts[1] <= 10 * 2000


def test_repeated_join_disables_aqe_without_changing_session_config(spark):
    with repeated_join(spark.range(3), "id") as join:
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert "AdaptiveSparkPlan" not in physical_plan(join(spark.range(2)))
