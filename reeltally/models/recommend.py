"""Movie recommendations that blend play-to-play transition probabilities with popularity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.analytics.affinity import play_transitions
from reeltally.functions.measures import total
from reeltally.functions.predicates import all_not_null
from reeltally.operators.joins import null_safe_join
from reeltally.operators.ranking import rank_globally, top_n_per_group
from reeltally.operators.sizing import (
    fan_out_join,
    join_with_partitions,
    max_rows_per_shard,
    tasks_for,
)
from reeltally.schema import VIEWING_KEY
from reeltally.sources.workspace import materialize

# Pseudo-count added to each movie's outgoing total, to shrink low-support transition probabilities toward zero.
_SHRINKAGE = 10
_DEEPENING = 4


def recommend_movies(
    events: DataFrame, n: int = 10, transition_weight: float = 8, first_depth: int = 32
) -> DataFrame:
    """Return the top ``n`` unplayed movies for each user with a timestamped play, or all of them if fewer remain.

    A movie's ``score`` is the fraction of users who played it, plus ``transition_weight`` times its mean transition
    probability from the movies in the user's history. All observed transitions count, without a user-catalog cross
    join. Candidates come from the top ``first_depth`` transitions and popularity ranks, and the depth grows only for
    users whose top ``n`` could still change. Candidates are then scored exactly, so depth does not affect the result.
    """
    transitions = materialize(play_transitions(events).distinct())
    user_movies = materialize(
        transitions.select("user_id", F.col("target").alias("movie_id")).distinct()
    )
    users = materialize(
        user_movies.groupBy("user_id").agg(F.count("*").alias("length"))
    )
    chart = user_movies.groupBy("movie_id").agg(
        (F.count("*") / max(users.count(), 1)).alias("popularity")
    )
    chart = materialize(rank_globally(chart, [F.desc("popularity"), "movie_id"]))
    paths = materialize(
        null_safe_join(
            _compute_transitions(transitions, transition_weight),
            chart.drop("place"),
            ["movie_id"],
        )
    )
    histories = materialize(
        null_safe_join(user_movies, users, ["user_id"]).withColumnRenamed(
            "movie_id", "source"
        )
    )

    scored_batches = []
    pending = histories
    depth = max(first_depth, n)
    while not scored_batches or not pending.isEmpty():
        candidates, unresolved_users = _generate_candidates(
            pending, paths, chart, n, depth
        )
        scored_batches.append(
            _compute_full_scores(
                candidates, pending, paths.filter(F.col("rank") > depth)
            )
        )
        pending = materialize(
            null_safe_join(pending, unresolved_users, ["user_id"], "semi")
        )
        depth = depth * _DEEPENING

    return _top_n_per_user(reduce(DataFrame.union, scored_batches), n).select(
        "user_id", "place", "movie_id", "score"
    )


def _compute_transitions(transitions: DataFrame, transition_weight: float) -> DataFrame:
    """Compute the weighted probability (``pull``) and per-source ``rank`` of each ``source, movie_id`` transition.

    Each user counts once per transition.
    """
    counts = (
        transitions.filter(all_not_null("source"))
        .groupBy("source", F.col("target").alias("movie_id"))
        .count()
    )
    source_window = Window.partitionBy("source")
    weighted_probability = (
        transition_weight
        * F.col("count")
        / (F.sum("count").over(source_window) + _SHRINKAGE)
    )
    rank = F.row_number().over(source_window.orderBy(F.desc("count"), "movie_id"))
    return counts.select(
        "source", "movie_id", weighted_probability.alias("pull"), rank.alias("rank")
    )


def _score() -> Column:
    return (F.col("popularity") + F.col("pull") / F.col("length")).alias("score")


def _top_n_per_user(scored: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(scored, ["user_id"], n, [F.desc("score"), "movie_id"])


def _generate_candidates(
    histories: DataFrame, paths: DataFrame, chart: DataFrame, n: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top-``n`` candidates for users resolved at ``depth``, and the users who need a deeper search.

    A user's ``slack`` is an upper bound on what transitions ranked beyond ``depth`` can add to any movie's score.
    """
    next_transitions = paths.filter(F.col("rank") == depth + 1).select("source", "pull")
    users = null_safe_join(histories, next_transitions, ["source"], "left").groupBy(
        "user_id", "length"
    )
    users = materialize(users.agg((total("pull") / F.col("length")).alias("slack")))
    scored = materialize(
        _leading(
            histories, users, paths.filter(F.col("rank") <= depth), chart, n, depth
        )
    )

    thresholds = (
        _top_n_per_user(scored, n)
        .filter(F.col("place") == n)
        .select("user_id", F.col("score").alias("bar"))
    )
    popularity_bounds = chart.select(
        (F.col("place") - depth - 1).alias("length"),
        F.col("popularity").alias("next_popularity"),
    )
    users = (
        null_safe_join(users, popularity_bounds, ["length"], "left")
        .join(thresholds, "user_id", "left")
        .fillna(0.0)
        .drop("length")
    )
    slack, threshold = F.col("slack"), F.col("bar")
    users = materialize(
        users.withColumn(
            "settled", (slack == 0) | (F.col("next_popularity") + slack < threshold)
        )
    )
    candidates = null_safe_join(scored, users.filter("settled"), ["user_id"]).filter(
        F.col("score") + slack >= threshold
    )
    return materialize(
        candidates.select(*VIEWING_KEY, "popularity", "pull", "length")
    ), users.filter("NOT settled")


def _leading(
    histories: DataFrame,
    users: DataFrame,
    paths: DataFrame,
    chart: DataFrame,
    n: int,
    depth: int,
) -> DataFrame:
    """Score unplayed candidates from ``paths`` and ``chart``, keeping those within ``slack`` of the top ``n``.

    Users with many candidates are sharded by movie. A shard's threshold never exceeds the user's overall threshold,
    so sharding can only retain extra candidates.
    """
    spark = histories.sparkSession
    history_length = F.col("length")
    transition_candidates, num_transition_rows = fan_out_join(
        histories, paths.drop("rank"), "source"
    )
    rank_limit = history_length + depth
    num_other_rows, max_rank = users.agg(
        F.sum(history_length + rank_limit), F.max(rank_limit)
    ).first()
    user_ranks = users.repartition(tasks_for(spark, num_other_rows or 0), "user_id")
    user_ranks = user_ranks.withColumn(
        "place", F.explode(F.sequence(F.lit(1), rank_limit))
    )
    popular_candidates, _ = fan_out_join(
        user_ranks, chart.filter(F.col("place") <= (max_rank or 0)), "place"
    )
    played = histories.withColumnRenamed("source", "movie_id").withColumn(
        "played", F.lit(True)
    )
    candidates = transition_candidates.unionByName(
        popular_candidates, allowMissingColumns=True
    ).unionByName(played, allowMissingColumns=True)

    shard = F.pmod(
        F.xxhash64("movie_id"),
        F.ceil(history_length * depth / max_rows_per_shard(spark)),
    )
    score_window = Window.partitionBy("user_id", "part").orderBy(F.desc("score"))
    full_window = score_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_below_threshold = F.col("score") + F.max("slack").over(
        full_window
    ) < F.nth_value("score", n).over(full_window)
    return (
        candidates.withColumn("part", shard)
        .repartition(
            tasks_for(spark, num_transition_rows + (num_other_rows or 0)),
            "user_id",
            "part",
        )
        .groupBy(*VIEWING_KEY, "part")
        .agg(
            total("pull"),
            *[
                F.max(name).alias(name)
                for name in ("popularity", "length", "slack", "played")
            ]
        )
        .filter(~all_not_null("played"))
        .withColumn("score", _score())
        .withColumn("beaten", is_below_threshold)
        .filter("beaten IS NOT TRUE")
        .select(*VIEWING_KEY, "popularity", "pull", "length", "score")
    )


def _compute_full_scores(
    candidates: DataFrame, histories: DataFrame, remaining_paths: DataFrame
) -> DataFrame:
    """Compute exact candidate scores by adding the contribution of the transitions in ``remaining_paths``."""
    if remaining_paths.isEmpty():
        return candidates.select(*VIEWING_KEY, _score())
    sources = null_safe_join(
        histories, remaining_paths.select("source").distinct(), ["source"], "semi"
    ).select("user_id", "source")
    candidate_sources, num_rows = fan_out_join(
        candidates.select(*VIEWING_KEY), sources, "user_id"
    )
    num_partitions = tasks_for(
        candidates.sparkSession, num_rows + remaining_paths.count()
    )
    contributions = join_with_partitions(
        candidate_sources,
        remaining_paths.select("source", "movie_id", "pull"),
        ["source", "movie_id"],
        num_partitions,
        "shuffle_hash",
    )
    adjustments = contributions.groupBy(*VIEWING_KEY).agg(total("pull", "extra"))
    joined = candidates.join(adjustments, list(VIEWING_KEY), "left").fillna(
        {"extra": 0.0}
    )
    return joined.withColumn("pull", F.col("pull") + F.col("extra")).select(
        *VIEWING_KEY, _score()
    )
