"""Ingest the topic into the lake: store valid events by day and quarantine everything else."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_day
from reeltally.functions.codec import parse_messages
from reeltally.functions.predicates import all_not_null, in_domain
from reeltally.schema import DATE, EVENT, LONG, MESSAGE, MESSAGE_POSITION, TEXT, extend
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.workspace import cached


def accepted_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of valid events with their topic partition and offset, partitioned by event date."""
    schema = extend(EVENT, partition_id=LONG, message_offset=LONG, event_date=DATE)
    return PartitionedTable(spark, path, schema, ("event_date",))


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of rejected messages with their raw bytes and rejection reason, partitioned by arrival date."""
    schema = extend(MESSAGE, reason=TEXT, event_date=DATE, arrival_date=DATE)
    return PartitionedTable(spark, path, schema, ("arrival_date",))


def rejection_reason() -> Column:
    """Return the first check that a parsed message fails, or null. The rating is the only optional field checked."""
    checks = {
        "unreadable": F.col("readable"),
        "user_id": F.col("user_id") != "",
        "movie_id": F.col("movie_id") != "",
        "action": in_domain("action"),
        "timestamp": all_not_null("timestamp"),
        "duration_seconds": in_domain("duration_seconds"),
        "country": in_domain("country"),
        "device": in_domain("device"),
        "platform": in_domain("platform"),
        "rating": F.col("rating").isNull() | in_domain("rating"),
    }
    return F.coalesce(
        *[F.when(~passed.eqNullSafe(True), reason) for reason, passed in checks.items()]
    )


def ingest(
    messages: DataFrame, accepted: PartitionedTable, quarantine: PartitionedTable
) -> None:
    """Route each message to either the accepted or the quarantine table, skipping those already ingested."""
    is_rejected = all_not_null("reason")
    validated = (
        parse_messages(messages)
        .withColumns({"reason": rejection_reason(), "event_date": utc_day()})
        .withColumns(
            {
                "arrival_date": utc_day("broker_time"),
                "value": F.when(is_rejected, F.col("value")),
            }
        )
    )
    with cached(validated):
        accepted.append_new(validated.filter(~is_rejected), MESSAGE_POSITION)
        quarantine.append_new(validated.filter(is_rejected), MESSAGE_POSITION)


def read_ingest_outcomes(
    accepted: PartitionedTable, quarantine: PartitionedTable
) -> DataFrame:
    """Return the ingestion outcome of every message in either table."""
    stored = accepted.read().unionByName(quarantine.read(), allowMissingColumns=True)
    return stored.select(
        *MESSAGE_POSITION,
        F.col("reason").isNull().alias("accepted"),
        "reason",
        "event_date"
    )
