"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import null_safe_join
from reeltally.sources.workspace import Store


def find_connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` must have the same two columns, with ``root < node``. The iteration count is logarithmic in component
    size. To limit skew, high-degree nodes are only used as keys in partial aggregations or splittable joins.
    """
    edges_df = store(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(store(_large_star(edges_df))))
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints_df = edges_df.select("node", F.lit(1).alias("is_leaf")).union(
        edges_df.select("root", F.lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees_df.filter("is_leaf = 1 AND links > 1").isEmpty()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = null_safe_join(
        edges_df,
        _min_neighbours(edges_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = null_safe_join(edges_df, _min_neighbours(edges_df), ["node"])
    return joined_df.select(
        relinked_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
