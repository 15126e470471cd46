"""Ranking operators: top N overall, top N per group, and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``n`` rows with their rank in a leading ``place`` column. Each task emits only its top ``n``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def rank_globally(df: DataFrame, order_by: SortOrder, **running_sums: str) -> DataFrame:
    """Add a global row number as ``place``, and a running sum for each ``name=column`` argument.

    Rows are range-partitioned and numbered in parallel, then offset by the totals of the preceding partitions.
    """
    terms = {
        "place": F.lit(1),
        **{name: F.col(column) for name, column in running_sums.items()},
    }
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned_df.groupBy("_range").agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    )
    offset = F.struct(
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in terms
        ]
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = [
        (F.col("_shift")[name] + F.sum(term).over(running_window)).alias(name)
        for name, term in terms.items()
    ]
    # Safe to broadcast: there is one offset row per shuffle partition, regardless of data size.
    offsets = F.broadcast(totals.select("_range", offset.alias("_shift")))
    return partitioned_df.join(offsets, "_range").select(*df.columns, *sums)
