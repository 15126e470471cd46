"""Skew-tolerant joins: a null-safe join, and a reusable join for iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.skew import find_hot_keys, key_hash_in
from reeltally.session import SHUFFLE_PARTITIONS, get_shuffle_partitions, with_settings
from reeltally.sources.workspace import cached


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality. Supports inner, left, semi and anti joins.

    Also use this when a join key may be skewed. A plain join shares its partitioning with an adjacent aggregation
    on the same key, which prevents adaptive query execution (AQE) from splitting skewed partitions. This join
    always gets its own shuffle, so AQE is free to split them.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


@contextmanager
def repeated_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to a table with one row per ``key``, for reuse across iterations.

    ``rows`` is shuffled once and cached, so each iteration shuffles only the small table. Hot keys are salted across
    all partitions, and their rows in the small table are replicated per salt. Materialize the loop's result before
    exiting the context, and use it on the right side of later joins, since it belongs to a separate SparkSession.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = find_hot_keys(rows, [key])
    join_keys = [key, "_shard"] if hot_keys else [key]
    if hot_keys:
        num_shards = F.when(key_hash_in([key], hot_keys), num_partitions).otherwise(1)
        rows = rows.withColumn("_shard", F.pmod(F.hash(*rows.columns), num_shards))

    # Every iteration has the same balanced plan, so AQE is unnecessary and the generated code can be reused.
    fixed_plan_conf = {
        SHUFFLE_PARTITIONS: str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with cached(
        with_settings(rows, fixed_plan_conf).repartition(num_partitions, *join_keys)
    ) as partitioned_df:

        def join(lookup_df: DataFrame) -> DataFrame:
            if hot_keys:
                lookup_df = lookup_df.withColumn(
                    "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
                )
            return partitioned_df.join(lookup_df.hint("shuffle_hash"), join_keys).drop(
                "_shard"
            )

        yield join
