"""Movie affinity analyses based on co-viewing."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.predicates import is_action, all_not_null
from reeltally.operators.graph import find_roots, page_rank
from reeltally.operators.joins import null_safe_join
from reeltally.operators.overlap import find_similar_movies
from reeltally.operators.ranking import rank_globally
from reeltally.operators.timeline import Timelines
from reeltally.schema import VIEWING_KEY
from reeltally.sources.workspace import materialize


def user_movie_pairs(events: DataFrame) -> DataFrame:
    """Return the distinct (user, movie) pairs from play events, materialized for reuse."""
    return materialize(
        events.filter(is_action("play") & all_not_null(*VIEWING_KEY))
        .select(*VIEWING_KEY)
        .distinct()
    )


def play_transitions(events: DataFrame) -> DataFrame:
    """Return one row per distinct play, with its ``user_id``, movie (``target``) and previous movie (``source``).

    The source is null for a user's first play and for a replay, so every played movie appears as a target.
    """
    plays = events.filter(is_action("play") & all_not_null(*VIEWING_KEY, "timestamp"))
    transitions = Timelines.of(plays, ["user_id"]).steps(plays, "movie_id")
    source = F.nullif("previous.movie_id", "movie_id")
    return transitions.select(
        "user_id", source.alias("source"), F.col("movie_id").alias("target")
    )


def co_viewed_movies(events: DataFrame, n: int = 10) -> DataFrame:
    """Return each movie's top ``n`` matches by audience overlap ('viewers also watched')."""
    return find_similar_movies(user_movie_pairs(events), n)


def movie_clusters(events: DataFrame) -> DataFrame:
    """Cluster related movies, such as series, by linking each to its nearest neighbour by audience similarity."""
    user_movies = user_movie_pairs(events)
    # Similarity is symmetric and ties are broken by id, so a nearest-neighbour chain always ends in a mutual pair.
    parent_pointers = (
        user_movies.select("movie_id")
        .distinct()
        .join(find_similar_movies(user_movies, 1), "movie_id", "left")
        .select(
            F.col("movie_id").alias("node"),
            F.coalesce("other_movie_id", "movie_id").alias("parent"),
        )
    )
    members = find_roots(parent_pointers)
    clusters = members.groupBy("root").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return (
        null_safe_join(members, clusters, ["root"])
        .drop("root")
        .withColumnRenamed("node", "movie_id")
    )


def movie_flow_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the weighted graph of movie-to-movie play transitions."""
    edges = materialize(
        play_transitions(events)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = edges.select(F.col("target").alias("node")).distinct()
    ranks = page_rank(nodes, edges.filter(all_not_null("source")), iterations, damping)
    return ranks.withColumnRenamed("node", "movie_id")


def frequent_movie_sets(
    events: DataFrame, min_viewers: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find frequent itemsets of two or three movies played by the same users, with their support and lift.

    As in FP-growth, frequent movies are ranked by ascending frequency, and each itemset is counted under its least
    frequent item, using *conditional baskets* of the more frequent movies played with it. This limits skew: popular
    movies have the smallest baskets, identical baskets are counted once, and a long viewing history is distributed
    across as many tasks as it has movies.
    """
    user_movies = user_movie_pairs(events)
    user_count = user_movies.select("user_id").distinct().count()
    is_frequent = F.col("viewers") >= max(
        min_viewers, math.ceil(user_count * min_support)
    )

    def sum_viewers(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("viewers").alias("viewers"))

    items = sum_viewers(user_movies.withColumn("viewers", F.lit(1)), "movie_id").filter(
        is_frequent
    )
    items = materialize(
        rank_globally(items, ["viewers", "movie_id"]).withColumn(
            "place", F.col("place").cast("int")
        )
    )
    ranked = null_safe_join(
        user_movies, items.select("movie_id", "place"), ["movie_id"]
    )
    baskets = ranked.groupBy("user_id").agg(
        F.sort_array(F.collect_list("place")).alias("rest")
    )
    conditional = materialize(
        sum_viewers(
            _extend_itemsets(baskets.withColumn("viewers", F.lit(1)), "one"),
            "one",
            "rest",
        )
    )
    pairs = materialize(
        sum_viewers(
            conditional.withColumn("two", F.explode("rest")), "one", "two"
        ).filter(is_frequent)
    )

    candidates = pairs.groupBy("one").agg(F.collect_list("two").alias("partners"))
    pruned = null_safe_join(conditional, candidates, ["one"]).withColumn(
        "rest", F.array_intersect("rest", "partners")
    )
    triples = sum_viewers(
        _extend_itemsets(pruned, "two").withColumn("three", F.explode("rest")),
        "one",
        "two",
        "three",
    )
    return _score_itemsets(
        triples.filter(is_frequent).unionByName(pairs, allowMissingColumns=True),
        items,
        user_count,
    )


def _extend_itemsets(baskets: DataFrame, item_column: str) -> DataFrame:
    """Explode ``rest`` into ``item_column``, keeping only the subsequent items in each row's ``rest``."""
    exploded = baskets.select("*", F.posexplode("rest").alias("index", item_column))
    return exploded.withColumn(
        "rest", F.slice("rest", F.col("index") + 2, F.size("rest"))
    ).drop("index")


def _score_itemsets(
    itemsets: DataFrame, items: DataFrame, user_count: int
) -> DataFrame:
    """Return each itemset's movies sorted by id, its ``support``, and its ``lift`` relative to independent viewing."""
    support = F.try_divide("viewers", F.lit(user_count))
    item_columns = ("one", "two", "three")
    itemsets = itemsets.withColumns({"support": support, "lift": support})
    for column in item_columns:
        item_support = items.select(
            F.col("place").alias(column), "movie_id", support.alias("own")
        )
        updates = {
            column: F.col("movie_id"),
            "lift": F.col("lift") / F.coalesce("own", F.lit(1)),
        }
        itemsets = (
            null_safe_join(itemsets, item_support, [column], "left")
            .withColumns(updates)
            .drop("movie_id", "own")
        )
    sorted_ids = F.array_sort(F.array(*item_columns))
    movie_columns = [
        sorted_ids[i].alias(f"{name}_movie")
        for i, name in enumerate(("first", "second", "third"))
    ]
    return itemsets.select(*movie_columns, "viewers", "support", "lift")
