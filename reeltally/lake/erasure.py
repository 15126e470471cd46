"""Erase users without an account from the lake and recompute the affected metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.analytics.rollup import daily_metrics
from reeltally.functions.clock import utc_day
from reeltally.functions.measures import mean_rating, total
from reeltally.functions.predicates import all_not_null
from reeltally.lake.metrics import metrics_table
from reeltally.operators.joins import null_safe_join
from reeltally.schema import CELL_KEY, DATE, EVENT, RATING, extend
from reeltally.sources import tables
from reeltally.sources.partitioned import PartitionedTable
from reeltally.sources.workspace import materialize

_RECEIPT_COUNT_COLUMNS = (
    "events_erased",
    "events_left",
    "ratings_erased",
    "ratings_left",
    "cells_removed",
    "cells_corrected",
)


class Lake(NamedTuple):
    """Events partitioned by day, ratings by month, and event metrics. The first two do not retain overwritten data."""

    events: PartitionedTable
    ratings: PartitionedTable
    metrics: PartitionedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Lake":
        """Return the lake at ``root``, with each table in a subdirectory of the same name."""
        event_schema = extend(EVENT, event_date=DATE)
        rating_schema = extend(RATING, month=DATE)
        return cls(
            PartitionedTable(
                spark,
                f"{root}/events",
                event_schema,
                ("event_date",),
                keeps_retired=False,
            ),
            PartitionedTable(
                spark, f"{root}/ratings", rating_schema, ("month",), keeps_retired=False
            ),
            metrics_table(spark, f"{root}/metrics"),
        )

    def load(self, events: DataFrame, ratings: DataFrame) -> None:
        """Run the initial load of all three tables."""
        self.events.append(events.withColumn("event_date", utc_day()))
        self.ratings.append(ratings.withColumn("month", F.trunc(utc_day(), "month")))
        self.metrics.append(daily_metrics(self.metrics.as_stored(events)))


def erase_unlisted_users(
    lake: Lake, accounts: DataFrame, receipt_path: str
) -> DataFrame:
    """Erase every event and rating whose user is not null and not in ``accounts``, and return a receipt per UTC day.

    Only affected partitions are rewritten. Erasure counts are saved to ``receipt_path`` first, and the metrics are
    corrected before deleting the events that identify the affected days. An interrupted erasure can therefore be
    retried with the same path and returns the same receipt.
    """
    for table in lake:
        table.recover()
    listed_users = accounts.select("user_id", F.lit(True).alias("listed")).distinct()

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        return null_safe_join(df, listed_users, ["user_id"], "left").withColumn(
            "erased", all_not_null("user_id") & ~all_not_null("listed")
        )

    def read_retained_rows(
        table: PartitionedTable, partitions: list[str | None]
    ) -> DataFrame:
        return flag_for_erasure(table.read(partitions)).filter(~F.col("erased"))

    cells = materialize(
        _recompute_cells(lake.metrics.as_stored(flag_for_erasure(lake.events.read())))
    )
    erasure_counts = materialize(
        _count_erasures(cells, flag_for_erasure(lake.ratings.read()))
    )
    # The receipt may come from an earlier attempt, so only ``erasure_counts`` reflects what is left to erase.
    receipt = tables.save_if_absent(erasure_counts, receipt_path)
    affected_dates = erasure_counts.filter("events_erased > 0").select("event_date")
    if days := lake.events.slices_of(affected_dates):
        lake.metrics.replace(
            null_safe_join(
                cells.filter("lost < held"),
                F.broadcast(affected_dates),
                ["event_date"],
                "semi",
            ),
            days,
        )
        lake.events.replace(read_retained_rows(lake.events, days), days)
    month = F.trunc("event_date", "month").alias("month")
    if months := lake.ratings.slices_of(
        erasure_counts.filter("ratings_erased > 0").select(month)
    ):
        lake.ratings.replace(read_retained_rows(lake.ratings, months), months)

    summaries = [
        _count_per_day(lake.events.read(), "events_left"),
        _count_per_day(lake.ratings.read(), "ratings_left"),
        lake.metrics.read()
        .groupBy("event_date")
        .agg(total("total_views"), mean_rating()),
    ]
    for summary in summaries:
        receipt = receipt.unionByName(summary, allowMissingColumns=True)
    return receipt.groupBy("event_date").agg(
        *map(total, _RECEIPT_COUNT_COLUMNS), total("total_views"), mean_rating()
    )


def _count_per_day(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy(utc_day().alias("event_date")).agg(F.count("*").alias(alias))


def _recompute_cells(events: DataFrame) -> DataFrame:
    """Recompute every cell from its retained events, adding its original (``held``) and erased (``lost``) counts."""
    # Null out all but the grouping columns of erased events, since the measures ignore nulls.
    non_key_fields = [
        name for name in EVENT.names if name not in (*CELL_KEY, "timestamp")
    ]
    masked = events.withColumns(
        {name: F.when(~F.col("erased"), F.col(name)) for name in non_key_fields}
    )
    return daily_metrics(
        masked, extra=[F.count_if("erased").alias("lost"), F.count("*").alias("held")]
    )


def _count_erasures(cells: DataFrame, ratings: DataFrame) -> DataFrame:
    erased_count = F.col("lost")
    original_count = F.col("held")
    daily_counts = cells.groupBy("event_date").agg(
        total("lost", "events_erased"),
        F.count_if(erased_count == original_count).alias("cells_removed"),
        F.count_if((erased_count > 0) & (erased_count < original_count)).alias(
            "cells_corrected"
        ),
    )
    return daily_counts.unionByName(
        _count_per_day(ratings.filter("erased"), "ratings_erased"),
        allowMissingColumns=True,
    )
