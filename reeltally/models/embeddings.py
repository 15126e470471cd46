"""A vector for each movie, such that movies played one after the other lie close together.

Every movie starts at a random point and moves, again and again, to the weighted mean of its neighbours. This
is the random projection of Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random
Projection" (2019). Each pass is one join and one sum, so no machine ever holds all the vectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.analytics.affinity import play_transitions
from reeltally.functions.predicates import all_not_null
from reeltally.operators.joins import null_safe_join, repeated_join
from reeltally.sources import tables
from reeltally.sources.workspace import materialize


def train_movie_embeddings(
    events: DataFrame, dimensions: int = 32, passes: int = 4
) -> DataFrame:
    """Return an ``embedding`` for every movie with a timestamped play.

    Embeddings are L2-normalised, so dot products are cosine similarities.
    """
    edges = materialize(_compute_neighbour_weights(events))
    initial_vector = F.array(
        *[
            F.xxhash64("movie_id", F.lit(dim)).cast("double")
            for dim in range(dimensions)
        ]
    )
    sums = F.array(
        *[F.sum(F.col("embedding")[dim] * F.col("pull")) for dim in range(dimensions)]
    )

    vectors = _l2_normalise(
        edges.filter(F.col("movie_id") == F.col("neighbour")).withColumn(
            "vector", initial_vector
        )
    )
    with repeated_join(edges, "neighbour") as join_edges:
        for _ in range(passes):
            updated = (
                join_edges(vectors.toDF("neighbour", "embedding"))
                .groupBy("movie_id")
                .agg(sums.alias("vector"))
            )
            vectors = materialize(_l2_normalise(updated))
    return tables.empty_dataframe(events.sparkSession, vectors.schema).union(vectors)


def _compute_neighbour_weights(events: DataFrame) -> DataFrame:
    """Compute the edge weight (``pull``) for each movie and ``neighbour``, including self-loops.

    The weight increases with the number of users who played the two consecutively. Each user counts once per
    direction so that no account dominates, and high-degree neighbours are down-weighted.
    """
    transition_counts = materialize(
        play_transitions(events).distinct().groupBy("source", "target").count()
    )
    directed_edges = transition_counts.filter(all_not_null("source"))
    edges = (
        directed_edges.union(directed_edges.select("target", "source", "count"))
        .union(
            transition_counts.select("target")
            .distinct()
            .select("target", "target", F.lit(1))
        )
        .toDF("movie_id", "neighbour", "viewers")
    )
    degrees = edges.groupBy("neighbour").agg(F.sum("viewers").alias("traffic"))
    weight = F.col("viewers") / F.sqrt("traffic")
    return null_safe_join(edges, degrees, ["neighbour"]).select(
        "movie_id", "neighbour", weight.alias("pull")
    )


def _l2_normalise(movies: DataFrame) -> DataFrame:
    l2_norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    normalised = F.zip_with(
        "vector", F.array_repeat(l2_norm, F.size("vector")), lambda x, norm: x / norm
    )
    return movies.select("movie_id", normalised.alias("embedding"))
