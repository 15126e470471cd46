"""Exact audience overlap between movies, computed from distinct ``user_id, movie_id`` pairs.

Counting co-occurrences is quadratic in a user's history length. A *heavy user* is one whose squared history length
exceeds the total row count, so there are fewer heavy users than its square root. All users are counted exactly:

* A regular user's history is split into tiles of bounded size, whose pairs are pre-aggregated before the shuffle.
* A heavy user's history is never expanded into pairs. Each heavy user is one bit in a per-movie bitmask, and the
  bitwise AND of two masks gives the heavy users that the movies share.
* Neighbours that share only heavy users are searched in ascending order of audience size. A movie is pruned once no
  larger audience can enter its top N. Masks are compared within tasks, which emit only top-N candidates.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.generators import explode_symmetric_pair
from reeltally.operators.joins import null_safe_join
from reeltally.operators.ranking import rank_globally, top_n_per_group
from reeltally.sources.workspace import materialize

TILE_SIDE = 256
MASKS_PER_BLOCK = 2_048
MIN_SHARED_VIEWERS = 2

_WORD_BITS = 64
_MATCH = (
    "movie_id string, other_movie_id string, shared_viewers long, similarity double"
)


def find_similar_movies(
    user_movies: DataFrame,
    n: int,
    tile_side: int = TILE_SIDE,
    masks_per_block: int = MASKS_PER_BLOCK,
) -> DataFrame:
    """Return each movie's top ``n`` neighbours by Jaccard ``similarity``, requiring at least two shared viewers.

    ``user_movies`` is read several times, so it should be materialized.
    """
    history_lengths = materialize(
        user_movies.groupBy("user_id").agg(F.count("*").alias("length"))
    )
    is_heavy_user = F.col("length") > math.isqrt(
        history_lengths.agg(F.sum("length")).first()[0] or 0
    )
    num_heavy_users = history_lengths.where(is_heavy_user).count()
    movies = materialize(
        _build_audience_masks(
            user_movies, history_lengths.where(is_heavy_user), num_heavy_users
        )
    )

    pairs = (
        _tiled_cooccurrences(
            null_safe_join(
                user_movies, history_lengths.where(~is_heavy_user), ["user_id"]
            ),
            tile_side,
        )
        .groupBy(
            F.least("one", "two").alias("movie_id"),
            F.greatest("one", "two").alias("other"),
        )
        .count()
        .where(F.col("count") >= MIN_SHARED_VIEWERS - num_heavy_users)
    )
    shared_viewers = F.col("shared_viewers")
    shared_mask = F.zip_with("mask", "mask2", lambda a, b: a.bitwiseAND(b))
    scored = (
        null_safe_join(
            null_safe_join(pairs, movies, ["movie_id"]),
            movies.toDF("other", "audience2", "mask2"),
            ["other"],
        )
        .withColumn("shared_viewers", F.col("count") + _popcount(shared_mask))
        .where(shared_viewers >= MIN_SHARED_VIEWERS)
        .withColumn(
            "similarity",
            shared_viewers / (F.col("audience") + F.col("audience2") - shared_viewers),
        )
        .select(
            explode_symmetric_pair(
                F.col("movie_id"), F.col("other"), ("movie_id", "other_movie_id")
            ),
            shared_viewers,
            "similarity",
        )
    )
    top_matches = _top_n_per_movie(scored, n)
    return (
        _add_heavy_user_matches(top_matches, movies, n, masks_per_block)
        if num_heavy_users >= MIN_SHARED_VIEWERS
        else top_matches
    )


def _top_n_per_movie(matches: DataFrame, n: int) -> DataFrame:
    top_matches = top_n_per_group(
        matches, ["movie_id"], n, [F.desc("similarity"), "other_movie_id"]
    )
    return top_matches.select(
        "movie_id", "place", "other_movie_id", "shared_viewers", "similarity"
    )


def _popcount(mask: Column | str) -> Column:
    return F.aggregate(mask, F.lit(0), lambda acc, word: acc + F.bit_count(word))


def _build_audience_masks(
    user_movies: DataFrame, heavy_users: DataFrame, num_heavy_users: int
) -> DataFrame:
    """Compute the ``audience`` size and heavy-user ``mask`` of each movie with enough viewers to have a match."""
    bit_positions = rank_globally(heavy_users, ["user_id"]).select(
        "user_id", (F.col("place") - 1).cast("int").alias("bit")
    )

    def build_word(word_index: Column) -> Column:
        word_bits = F.filter(
            "bits", lambda bit: F.floor(bit / _WORD_BITS) == word_index
        )
        one = F.lit(1).cast("long")
        return F.aggregate(
            word_bits,
            one - 1,
            lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit)),
        )

    return (
        null_safe_join(user_movies, bit_positions, ["user_id"], "left")
        .groupBy("movie_id")
        .agg(F.count("*").alias("audience"), F.collect_list("bit").alias("bits"))
        .where(F.col("audience") >= MIN_SHARED_VIEWERS)
        .select(
            "movie_id",
            "audience",
            F.transform(_range(0, num_heavy_users // _WORD_BITS + 1), build_word).alias(
                "mask"
            ),
        )
    )


def _range(start: int, end: int) -> Column:
    return F.sequence(F.lit(start), F.lit(end - 1))


def _tiled_cooccurrences(user_movies: DataFrame, tile_side: int) -> DataFrame:
    """Emit a ``one, two`` row for each pair of movies in each user's history, tiled by the history's ``length``."""
    num_buckets = F.ceil(F.col("length") / tile_side)
    tiled = user_movies.where(F.col("length") > 1).select(
        "user_id",
        "movie_id",
        F.pmod(F.xxhash64("movie_id"), num_buckets).alias("strip"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("crossing"),
    )
    tiled = tiled.withColumns(
        {"low": F.least("strip", "crossing"), "high": F.greatest("strip", "crossing")}
    )

    def collect_movies(bucket_col: str) -> Column:
        return F.collect_list(
            F.when(F.col("strip") == F.col(bucket_col), F.col("movie_id"))
        ).alias(f"{bucket_col}_side")

    tile_keys = ["user_id", "low", "high"]
    return (
        tiled.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_movies("low"), collect_movies("high"))
        .withColumn("one", F.explode("low_side"))
        .withColumn("two", F.explode("high_side"))
        .where((F.col("low") < F.col("high")) | (F.col("one") < F.col("two")))
        .select("one", "two")
    )


def _add_heavy_user_matches(
    top_matches: DataFrame, movies: DataFrame, n: int, masks_per_block: int
) -> DataFrame:
    """Merge in matches that share only heavy users, doubling the number of blocks scanned in each iteration."""
    eligible = movies.where(_popcount("mask") >= MIN_SHARED_VIEWERS)
    ranked = rank_globally(eligible, ["audience", "movie_id"])
    partners = materialize(
        ranked.withColumn(
            "block", F.floor((F.col("place") - 1) / masks_per_block)
        ).drop("place")
    )
    query_movies, next_block = eligible, 0
    while (
        min_audience := partners.where(F.col("block") >= next_block)
        .agg(F.min("audience"))
        .first()[0]
    ):
        top_matches = materialize(top_matches)
        thresholds = top_matches.where(F.col("place") == n).select(
            "movie_id", F.col("similarity").alias("bar")
        )
        upper_bound = _popcount("mask") / (
            F.col("audience") + min_audience - _popcount("mask")
        )
        query_movies = (
            query_movies.drop("bar")
            .join(thresholds, "movie_id", "left")
            .fillna({"bar": 0.0})
        )
        query_movies = materialize(query_movies.where(upper_bound >= F.col("bar")))
        if not (num_remaining := query_movies.count()):
            break
        candidates = _giant_candidates(
            query_movies,
            math.ceil(num_remaining / masks_per_block),
            partners,
            next_block,
            2 * next_block + 1,
            n,
        )
        # Masks undercount pairs that also share regular users. Such pairs are already in the top N, or outranked.
        matches = (
            top_matches.drop("place")
            .union(candidates)
            .groupBy("movie_id", "other_movie_id")
        )
        top_matches = _top_n_per_movie(
            matches.agg(
                *[F.max(name).alias(name) for name in ("shared_viewers", "similarity")]
            ),
            n,
        )
        next_block = 2 * next_block + 1
    return top_matches


def _giant_candidates(
    seekers: DataFrame, groups: int, partners: DataFrame, start: int, end: int, n: int
) -> DataFrame:
    """Find the top ``n`` heavy-user matches for each movie in ``seekers``, per ``partners`` block in ``[start, end)``.

    Matches below the movie's similarity threshold (``bar``) are dropped.
    """

    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        queries = tile[tile.bar.notna()]
        candidates = tile[tile.bar.isna()].sort_values("movie_id")
        masks = np.stack(tile["mask"]).view(np.uint64)
        shared_viewers = np.zeros((len(queries), len(candidates)), np.int64)
        for word in masks.T:
            shared_viewers += np.bitwise_count(
                word[queries.index, None] & word[candidates.index]
            )
        query_ids = queries.movie_id.to_numpy()
        candidate_ids = candidates.movie_id.to_numpy()
        similarity = shared_viewers / (
            queries.audience.to_numpy()[:, None]
            + candidates.audience.to_numpy()
            - shared_viewers
        )
        similarity[shared_viewers < MIN_SHARED_VIEWERS] = -1
        similarity[
            np.intersect1d(query_ids, candidate_ids, return_indices=True)[1:]
        ] = -1
        top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :n]
        row, rank = np.nonzero(
            np.take_along_axis(similarity, top_indices, 1)
            >= queries.bar.to_numpy()[:, None]
        )
        column = top_indices[row, rank]
        matches = (
            query_ids[row],
            candidate_ids[column],
            shared_viewers[row, column],
            similarity[row, column],
        )
        return pd.DataFrame(dict(enumerate(matches)))

    query_df = seekers.select(
        "*", F.pmod(F.xxhash64("movie_id"), F.lit(groups)).alias("group")
    )
    candidate_df = partners.where(F.col("block").between(start, end - 1)).withColumn(
        "group", F.explode(_range(0, groups))
    )
    tiles = query_df.withColumn("block", F.explode(_range(start, end))).unionByName(
        candidate_df, allowMissingColumns=True
    )
    return tiles.groupBy("group", "block").applyInPandas(score_tile, _MATCH)
