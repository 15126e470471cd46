"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.joins import null_safe_join

# Each log-scale bucket is about 0.1% wider than the previous one, so 64-bit values need fewer than 90,000 buckets.
_BUCKETS_PER_LOG_UNIT = 1024

Position = Callable[[Column], Column]


def nearest_rank(percentile: int) -> Position:
    """Return a function giving the percentile's rank among ``n`` sorted values: ``ceil(n * percentile / 100)``."""
    return lambda n: F.call_function("div", n * percentile + 99, F.lit(100))


def values_at_ranks(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's values at the given 1-based positions in ascending order.

    ``value_counts`` has one row per group and ``value_col`` value, with its ``count``. Each position is a function
    of the group's non-null count; groups with only nulls are omitted. A histogram first locates the bucket
    containing each position, so only those buckets are sorted.
    """
    numeric_value = F.col(value_col).cast("double")
    bucketed = value_counts.select(
        *keys,
        value_col,
        F.floor(
            F.signum(numeric_value)
            * F.log1p(F.abs(numeric_value))
            * _BUCKETS_PER_LOG_UNIT
        ).alias("_band"),
        F.when(numeric_value.isNotNull(), F.col("count")).otherwise(0).alias("_count"),
    )

    def contains_position(position: Position) -> Column:
        return position(F.col("_size")).between(
            F.col("_last") - F.col("_count") + 1, F.col("_last")
        )

    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumn("_last", F.sum("_count").over(group_window.orderBy("_band")))
        .withColumn("_size", F.sum("_count").over(group_window))
        .filter(
            F.array_contains(F.array(*map(contains_position, positions.values())), True)
        )
        .select(
            *keys, "_band", "_size", (F.col("_last") - F.col("_count")).alias("_before")
        )
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        null_safe_join(bucketed, target_buckets, [*keys, "_band"])
        .withColumn("_last", F.col("_before") + F.sum("_count").over(bucket_window))
        .groupBy(*keys)
        .agg(
            *[
                F.max(F.when(contains_position(position), F.col(value_col))).alias(name)
                for name, position in positions.items()
            ]
        )
    )
