"""Data quality checks for duplicates, invalid values, late arrivals and missing messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import HOUR, MICROS, micros_between, utc_day
from reeltally.functions.codec import parse_messages
from reeltally.functions.generators import explode_rows
from reeltally.functions.predicates import in_domain
from reeltally.operators.joins import null_safe_join
from reeltally.operators.quantiles import nearest_rank, values_at_ranks
from reeltally.operators.sizing import tasks_for
from reeltally.operators.skew import find_hot_keys, key_hash_in
from reeltally.operators.timeline import with_previous
from reeltally.schema import EVENT, TEXT

OFFSET_BLOCK_BITS = 16


def dedupe_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and count the ``copies`` of each. Events have no id, so all fields must match.

    Nearly all events are distinct, so map-side aggregation would only hold each task's whole input in memory.
    It is used for hot keys only; other events are first repartitioned into tasks of bounded size.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*EVENT.names).agg(F.count("*").alias("copies"))

    if events.isStreaming:
        return count_copies(events)
    hot_keys = find_hot_keys(events, EVENT.names)
    num_partitions = tasks_for(events.sparkSession, events.count())
    is_hot_key = key_hash_in(EVENT.names, hot_keys) if hot_keys else F.lit(False)
    return count_copies(
        events.filter(~is_hot_key).repartition(num_partitions, *EVENT.names)
    ).union(count_copies(events.filter(is_hot_key)))


def event_quality_profile(events: DataFrame) -> DataFrame:
    """Profile each event field: total rows, null rows, exact distinct values and invalid rows.

    A single pass counts every value of every field, so validation rules run once per distinct value.
    """

    def unpivot_field(name: str) -> dict[str, Column]:
        defaults = {
            "column_name": F.lit(name),
            "text": F.lit(None),
            "number": F.lit(None),
        }
        if EVENT[name].dataType == TEXT:
            return defaults | {"text": F.col(name)}
        return defaults | {
            "number": (
                F.unix_micros(name) if name == "timestamp" else F.col(name).cast("long")
            )
        }

    def is_invalid(name: str) -> Column:
        value = F.col("text" if EVENT[name].dataType == TEXT else "number")
        return F.when(F.col("column_name") == name, ~in_domain(name, value))

    values = events.select(explode_rows(*map(unpivot_field, EVENT.names)))
    # Emit a row for every field even when the input is empty.
    fields = events.sparkSession.range(1).select(
        F.explode(F.lit(EVENT.names)).alias("column_name")
    )
    is_null = F.col("text").isNull() & F.col("number").isNull()
    return (
        values.groupBy(values.columns)
        .count()
        .unionByName(fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _weighted_count_if(F.lit(True)).alias("total_rows"),
            _weighted_count_if(is_null).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            _weighted_count_if(F.coalesce(*map(is_invalid, EVENT.names))).alias(
                "invalid_rows"
            ),
        )
    )


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Compute exact event-to-broker lag statistics, in microseconds, per arrival date and topic partition."""
    group_cols = ["arrival_date", "partition_id"]
    lag = F.col("lag")
    histogram = (
        parse_messages(messages, ["timestamp"])
        .withColumns(
            {
                "arrival_date": utc_day("broker_time"),
                "lag": micros_between("timestamp", "broker_time"),
            }
        )
        .groupBy(*group_cols, lag)
        .count()
    )
    counts = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("messages"),
        _weighted_count_if(lag.isNull()).alias("untimed"),
        _weighted_count_if(lag < 0).alias("early"),
        _weighted_count_if(lag > HOUR * MICROS).alias("over_one_hour"),
    )
    ranks = {
        "median_lag": nearest_rank(50),
        "p99_lag": nearest_rank(99),
        "max_lag": nearest_rank(100),
    }
    return null_safe_join(
        counts, values_at_ranks(histogram, group_cols, "lag", ranks), group_cols, "left"
    )


def offset_gaps(messages: DataFrame, block_bits: int = OFFSET_BLOCK_BITS) -> DataFrame:
    """Find the missing offset ranges in each partition, with the broker times before and after each gap.

    A topic has few partitions, so each is split into blocks of ``2 ** block_bits`` offsets scanned in parallel.
    """
    order_cols = ["message_offset", "broker_time"]
    block = F.shiftright("message_offset", block_bits).alias("_slice")
    lagged = with_previous(
        messages.select("partition_id", *order_cols, block),
        ["partition_id"],
        order_cols,
    )
    previous_offset = F.col("previous.message_offset")
    offset = F.col("message_offset")
    return lagged.filter(offset - previous_offset > 1).select(
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing_messages"),
        F.col("previous.broker_time").alias("time_before"),
        F.col("broker_time").alias("time_after"),
    )


def _weighted_count_if(condition: Column) -> Column:
    """Sum ``count`` over the pre-aggregated rows that match ``condition``, returning 0 if none do."""
    return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
