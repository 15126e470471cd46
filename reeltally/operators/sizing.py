"""Shuffle sizing by output row count, to keep per-task memory bounded as the data grows.

Adaptive query execution sizes tasks by input bytes, and never exceeds the session's shuffle partition count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.sources.workspace import materialize

TASK_ROWS_SETTING = "spark.reeltally.rowsPerTask"
_DEFAULT_TASK_ROWS = 500_000
_SHARDS_PER_TASK = 4


def tasks_for(spark: SparkSession, rows: float) -> int:
    """Return the task count needed to process ``rows`` within the per-task row limit, at least one per core."""
    return max(
        math.ceil(rows / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def max_rows_per_shard(spark: SparkSession) -> float:
    """Return the row count above which a key should be split into shards."""
    return _get_rows_per_task(spark) / _SHARDS_PER_TASK


def join_with_partitions(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    strategy: str = "merge",
) -> DataFrame:
    """Inner join on non-null ``keys`` using exactly ``num_partitions`` partitions."""
    # Rename after repartitioning, as Spark would otherwise resize a shuffle that sits directly under a join.
    aliases = {key: f"_right_{key}" for key in keys}
    right = (
        right.repartition(num_partitions, *keys)
        .withColumnsRenamed(aliases)
        .hint(strategy)
    )
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    return (
        left.repartition(num_partitions, *keys)
        .join(right, conditions)
        .drop(*aliases.values())
    )


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Perform a high fan-out inner join on a non-null ``key``, returning the result and its row count.

    Keys with large output are salted to spread their left rows over several tasks. Both inputs are read twice.
    """
    spark = left.sparkSession
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    output_count = (F.count_if("is_left") * F.count_if(~F.col("is_left"))).alias("made")
    key_sizes = materialize(tagged_keys.groupBy(key).agg(output_count))
    num_rows = key_sizes.agg(F.sum("made")).first()[0] or 0
    # Safe to broadcast: only a few keys per task can be this large.
    hot_keys = key_sizes.select(
        key, F.ceil(F.col("made") / max_rows_per_shard(spark)).alias("_shards")
    ).filter("_shards > 1")
    num_shards = F.coalesce("_shards", F.lit(1))
    hashed_salt = F.pmod(F.xxhash64(*left.columns), num_shards)
    exploded_salt = F.explode(F.sequence(F.lit(0), num_shards - 1))
    left, right = (
        df.join(F.broadcast(hot_keys), key, "left").select(
            *df.columns, salt.alias("_shard")
        )
        for df, salt in ((left, hashed_salt), (right, exploded_salt))
    )
    return (
        join_with_partitions(
            left, right, [key, "_shard"], tasks_for(spark, num_rows)
        ).drop("_shard"),
        num_rows,
    )


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
