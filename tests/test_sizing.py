"""Test shuffle partition sizing based on output row counts."""

from pyspark.sql import functions as F

from reeltally.operators.sizing import TASK_ROWS_SETTING, fan_out_join
from reeltally.session import overridden
from tests.builders import collect_rows


def test_high_fan_out_key_is_spread_across_partitions(spark):
    left_df = spark.range(1_000).select(
        F.greatest(F.col("id") - 990, F.lit(0)).alias("key"), F.col("id").alias("one")
    )
    right_df = spark.range(100).select(
        (F.col("id") % 5).alias("key"), F.col("id").alias("two")
    )
    with overridden(spark, {TASK_ROWS_SETTING: "1000"}):
        joined_df, row_count = fan_out_join(left_df, right_df, "key")
    assert (
        collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key"))
        and row_count == joined_df.count()
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < row_count / 4
    )
