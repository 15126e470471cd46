"""Exact top-n Jaccard similarity search over users, without an all-pairs comparison.

Each movie has a posting list of its viewers, ordered by ascending history length. Each entry holds a *prefix* of the
user's history (the ``rest`` column): this movie and the more popular ones. For the least popular movie two users share,
their prefix overlap gives their exact similarity; for any other movie it gives a lower value. The top candidates by
prefix overlap in each list therefore include the true top matches, so no separate verification pass is needed.

Posting lists are split into tiles of bounded size, and tasks emit only each user's top matches. Every user first probes
the first block of each of their lists. Their n-th best match so far sets a *threshold* (the ``bar`` column), and later
blocks that cannot beat it are pruned. Users with *long histories*, whose squared length exceeds the total number of
user-movie pairs, are compared with a join instead.
"""

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.analytics.affinity import user_movie_pairs
from reeltally.functions.generators import explode_symmetric_pair
from reeltally.operators.joins import null_safe_join
from reeltally.operators.ranking import rank_globally, top_n_per_group
from reeltally.operators.sizing import fan_out_join, tasks_for
from reeltally.sources.workspace import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARTNERS_PER_STEP = 256
_PARTNERS_PER_BLOCK = 4_096
# Fixed per-row overhead, added to a user's movie count to estimate the row's size.
_ROW_WEIGHT = 8
_TILE_WEIGHT = 1 << 17
_BUCKETS_PER_TASK = 16
_TILE = ["movie", "block", "group"]


def similar_viewers(events: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's top ``n`` other users by Jaccard ``similarity`` above 0, breaking ties by lowest id."""
    users, views = _index_users_and_movies(user_movie_pairs(events))
    view_count = views.count()
    max_length = math.isqrt(view_count)
    num_partitions = tasks_for(events.sparkSession, n * view_count)
    postings = materialize(
        _build_posting_lists(
            views.filter(F.col("length") <= max_length).repartition(
                num_partitions, "user"
            )
        )
    )
    is_popular = F.col("audience") > _PARTNERS_PER_STEP
    popular_postings = postings.filter(is_popular)
    blocks = (
        popular_postings
        if popular_postings.isEmpty()
        else materialize(_build_candidate_blocks(popular_postings, n))
    )

    first_blocks = postings.filter(~is_popular).unionByName(
        blocks.filter(F.col("block") == 0)
    )
    matches = _score_candidates(
        postings.withColumns({"bar": F.lit(0.0), "bar_user": F.lit(0).cast("long")}),
        first_blocks,
        n,
    )
    if not users.filter(F.col("length") > max_length).isEmpty():
        matches = matches.unionByName(_match_long_histories(views, max_length, n))
    top_matches = _select_top_matches(matches, n, num_partitions)
    if not (later_blocks := blocks.filter(F.col("block") > 0)).isEmpty():
        probes = materialize(
            _get_active_probes(
                popular_postings,
                later_blocks,
                top_matches.filter(F.col("place") == n),
                num_partitions,
            )
        )
        candidates = null_safe_join(
            later_blocks,
            probes.select("movie", "block").distinct(),
            ["movie", "block"],
            "semi",
        )
        top_matches = _select_top_matches(
            top_matches.drop("place").unionByName(
                _score_candidates(probes, candidates, n)
            ),
            n,
            num_partitions,
        )

    user_ids = users.select("user", "user_id")
    result = null_safe_join(
        null_safe_join(top_matches, user_ids, ["user"]),
        user_ids.toDF("other", "other_user_id"),
        ["other"],
    )
    return result.select("user_id", "other_user_id", "place", "similarity")


def _index_users_and_movies(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return users indexed by id, and their views of movies with multiple viewers, indexed by descending popularity.

    Each view includes the user's history ``length``, and the movie's ``audience`` size and number of probe ``groups``.
    """
    history_lengths = views.groupBy("user_id").agg(F.count("*").alias("length"))
    users = materialize(
        rank_globally(history_lengths, ["user_id"]).withColumnRenamed("place", "user")
    )
    views = null_safe_join(views, users, ["user_id"]).drop("user_id")
    num_groups = F.ceil(F.sum(F.col("length") + _ROW_WEIGHT) / _TILE_WEIGHT).alias(
        "groups"
    )
    movies = (
        views.groupBy("movie_id")
        .agg(F.count("*").alias("audience"), num_groups)
        .filter(F.col("audience") > 1)
    )
    movies = rank_globally(movies, [F.desc("audience"), "movie_id"]).withColumn(
        "movie", F.col("place").cast("int")
    )
    return users, materialize(
        null_safe_join(views, movies, ["movie_id"]).drop("movie_id", "place")
    )


def _build_posting_lists(views: DataFrame) -> DataFrame:
    """Return one posting per view, with the user's history prefix (``rest``) and ``block`` set to 0."""
    history = F.sort_array(
        F.collect_list(F.struct("movie", "audience", "groups"))
    ).alias("history")
    histories = (
        views.groupBy("user", "length")
        .agg(history)
        .withColumn("movies", F.col("history.movie"))
    )
    return histories.select("user", "length", "movies", F.posexplode("history")).select(
        "user",
        "length",
        "col.*",
        F.slice("movies", 1, F.col("pos") + 1).alias("rest"),
        F.lit(0).alias("block"),
    )


def _build_candidate_blocks(postings: DataFrame, n: int) -> DataFrame:
    """Prune each posting list and split it into blocks by ascending history length. The first block holds one batch.

    Among users with identical prefixes, only the first ``n + 1`` can be top matches (one may be the probe user).
    """
    candidates = top_n_per_group(
        postings, ["movie", "rest"], n + 1, ["length", "user"]
    ).drop("place")
    ranked = rank_globally(candidates, ["movie", "length", "user"])
    first_ranks = ranked.groupBy("movie").agg(F.min("place").alias("head"))
    block = (
        F.floor(
            (F.col("place") - F.col("head") - _PARTNERS_PER_STEP) / _PARTNERS_PER_BLOCK
        )
        + 1
    )
    return (
        null_safe_join(ranked, first_ranks, ["movie"])
        .withColumn("block", block)
        .select(postings.columns)
    )


def _get_active_probes(
    postings: DataFrame, blocks: DataFrame, last: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each posting with its threshold (``bar``), once per block of its list that could hold a better match."""
    thresholds = last.select(
        "user", F.col("similarity").alias("bar"), F.col("other").alias("bar_user")
    )
    block_stats = blocks.groupBy("movie", "block").agg(
        F.min("length").alias("shortest")
    )
    probes = (
        postings.drop("block")
        .repartition(num_partitions, "user")
        .join(thresholds, "user", "left")
        .fillna(0, ["bar", "bar_user"])
    )
    prefix_size = F.size("rest")
    upper_bound = prefix_size / (
        F.col("length") + F.greatest("shortest", prefix_size) - prefix_size
    )
    # Small enough to broadcast: there is at most one block for every few hundred views.
    return (
        probes.join(F.broadcast(block_stats), "movie")
        .filter(upper_bound >= F.col("bar"))
        .drop("shortest")
    )


def _score_candidates(probes: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Return each probe's top candidates in its block by prefix ``similarity``, if they beat its threshold."""
    total_weight = probes.agg(F.sum(F.size("rest") + _ROW_WEIGHT)).first()[0] or 0
    num_partitions = tasks_for(probes.sparkSession, total_weight / _ROW_WEIGHT)
    salted_probes = probes.withColumns(
        {"group": F.pmod(F.xxhash64("user"), "groups"), "sought": F.lit(0)}
    )
    replicated_candidates = candidates.withColumns(
        {
            "group": F.explode(F.sequence(F.lit(0), F.col("groups") - 1)),
            "sought": F.lit(1),
        }
    )
    tiles = (
        salted_probes.unionByName(replicated_candidates, allowMissingColumns=True)
        .drop("audience", "groups")
        .fillna(0)
    )
    tiles = tiles.withColumn(
        "bucket", F.pmod(F.xxhash64(*_TILE), F.lit(num_partitions * _BUCKETS_PER_TASK))
    )

    def score_bucket(bucket: pa.Table) -> pa.Table:
        empty_columns = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        columns = zip(empty_columns, *_compare_tiles(bucket, n))
        return pa.table(
            [np.concatenate(chunks) for chunks in columns],
            names=["user", "other", "similarity"],
        )

    buckets = tiles.repartition(num_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        score_bucket, "user long, other long, similarity double"
    )


def _compare_tiles(
    tiles: pa.Table, n: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare each tile's probes with its candidates in batches, and yield the matches from each batch."""
    tiles = tiles.sort_by(
        [(name, "ascending") for name in (*_TILE, "sought", "length", "user")]
    )
    user, length, is_candidate = (
        tiles[name].to_numpy() for name in ("user", "length", "sought")
    )
    threshold, threshold_user = (
        tiles[name].to_numpy().copy() for name in ("bar", "bar_user")
    )
    prefixes = tiles["rest"].combine_chunks()
    offsets = prefixes.offsets.to_numpy()
    movies = prefixes.values.to_numpy()
    prefix_size = np.diff(offsets)

    def gather_prefixes(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = prefix_size[indices]
        shifts = np.repeat(offsets[indices + 1] - sizes.cumsum(), sizes)
        return movies[shifts + np.arange(len(shifts))], sizes

    def can_reach_threshold(
        probes: np.ndarray, overlap: np.ndarray, min_length: int
    ) -> np.ndarray:
        return (
            overlap / (length[probes] + np.maximum(min_length, overlap) - overlap)
            >= threshold[probes]
        )

    boundaries = (
        np.flatnonzero(np.diff([tiles[name].to_numpy() for name in _TILE]).any(0)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(tiles)]):
        first_candidate = end - is_candidate[start:end].sum()
        probes = np.arange(start, first_candidate)
        for batch_start in range(first_candidate, end, _PARTNERS_PER_STEP):
            probes = probes[
                can_reach_threshold(probes, prefix_size[probes], length[batch_start])
            ]
            if not len(probes):
                break
            candidates = (
                batch_start
                + user[
                    batch_start : min(batch_start + _PARTNERS_PER_STEP, end)
                ].argsort()
            )
            overlap = _intersection_sizes(
                *gather_prefixes(probes), *gather_prefixes(candidates)
            )
            is_active = can_reach_threshold(probes, overlap.max(1), length[batch_start])
            active_probes, overlap = probes[is_active, None], overlap[is_active]
            similarity = overlap / (
                length[active_probes] + length[candidates] - overlap
            )
            similarity[user[active_probes] == user[candidates]] = -1
            columns, scores = _pop_top_n(similarity, n)
            other_users = user[candidates[columns]]
            beats_threshold = (scores > threshold[active_probes]) | (
                scores == threshold[active_probes]
            ) & (other_users < threshold_user[active_probes])
            yield user[active_probes[beats_threshold.nonzero()[0], 0]], other_users[
                beats_threshold
            ], scores[beats_threshold]
            has_n_matches = beats_threshold[:, -1]
            (
                threshold[active_probes[has_n_matches, 0]],
                threshold_user[active_probes[has_n_matches, 0]],
            ) = (scores[has_n_matches, -1], other_users[has_n_matches, -1])


def _intersection_sizes(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Count the movies each left set shares with each right set. Sets are concatenated and must be non-empty."""
    right_movies = np.unique(right)
    num_right = len(right_sizes)
    membership = np.zeros(
        (len(right_movies) + 1, num_right + -num_right % 8),
        np.min_scalar_type(int(right_sizes.max())),
    )
    membership[
        right_movies.searchsorted(right), np.arange(num_right).repeat(right_sizes)
    ] = 1
    rows = right_movies.searchsorted(left)
    rows[right_movies.take(rows, mode="clip") != left] = len(right_movies)
    # Counts cannot overflow their dtype, so several can be summed at once as a packed 64-bit word.
    sums = np.add.reduceat(
        membership.view(np.uint64)[rows], left_sizes.cumsum() - left_sizes
    )
    return np.ascontiguousarray(sums).view(membership.dtype)[:, :num_right]


def _pop_top_n(scores: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``n`` ``scores``, setting them to -1 in place.

    Ties are broken by lowest column index.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), n), np.int64)
    values = np.empty((len(scores), n))
    for rank in range(n):
        columns[:, rank] = column = scores.argmax(1)
        values[:, rank] = scores[rows, column]
        scores[rows, column] = -1
    return columns, values


def _match_long_histories(views: DataFrame, max_length: int, n: int) -> DataFrame:
    """Return each user's top ``n`` matches among pairs where either history has more than ``max_length`` movies."""
    views = views.select("movie", "user", "length")
    long_history_views = views.filter(F.col("length") > max_length).toDF(
        "movie", "giant", "giant_length"
    )
    co_views, row_count = fan_out_join(views, long_history_views, "movie")
    overlaps = (
        co_views.filter(
            (F.col("length") <= max_length) | (F.col("user") < F.col("giant"))
        )
        .repartition(tasks_for(views.sparkSession, row_count), "user", "giant")
        .groupBy(
            "user",
            "giant",
            (F.col("length") + F.col("giant_length")).alias("both_lengths"),
        )
        .count()
    )
    similarity = (F.col("count") / (F.col("both_lengths") - F.col("count"))).alias(
        "similarity"
    )
    scored = overlaps.select(
        explode_symmetric_pair(F.col("user"), F.col("giant"), ("user", "other")),
        similarity,
    )
    return top_n_per_group(scored, ["user"], n, [F.desc("similarity"), "other"]).drop(
        "place"
    )


def _select_top_matches(matches: DataFrame, n: int, num_partitions: int) -> DataFrame:
    pairs = (
        matches.repartition(num_partitions, "user")
        .groupBy("user", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return materialize(
        top_n_per_group(pairs, ["user"], n, [F.desc("similarity"), "other"])
    )
