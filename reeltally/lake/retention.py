"""Keep the daily metrics table small by rolling up expired days into a monthly table."""

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import cell_rating
from reeltally.schema import DATE, DOUBLE, LONG, TEXT, extend, make_schema
from reeltally.sources import files
from reeltally.sources.partitioned import PartitionedTable

RETENTION_DAYS = 7

_PERIOD_KEY = ("period_start", "movie_id", "country", "device")
_PERIOD_SCHEMA = make_schema(
    period_start=DATE,
    movie_id=TEXT,
    country=TEXT,
    device=TEXT,
    cells=LONG,
    rated_cells=LONG,
    total_views=LONG,
    total_duration=LONG,
    avg_rating=DOUBLE,
    watchlist_count=LONG,
)


def monthly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the monthly rollup of expired cells. ``rated_cells`` is the weight used to combine mean ratings."""
    return PartitionedTable(
        spark, path, extend(_PERIOD_SCHEMA, last_lot=TEXT), ("period_start",)
    )


def expire_old_days(
    daily: PartitionedTable,
    monthly: PartitionedTable,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Roll up old days by month, keeping undated cells and the ``retention_days`` ending on the latest day.

    Expired days are first staged as one batch, and each month it is merged into records the batch ID in ``last_lot``.
    If a run fails at any point, the next run still merges each batch exactly once.
    """
    if retention_days < 1:
        raise ValueError("the newest day is always kept")
    daily.recover()
    monthly.recover()
    _merge_staged_batches(daily, monthly)
    days = sorted(map(dt.date.fromisoformat, filter(None, daily.slices())))
    expired = [str(day) for day in days if (days[-1] - day).days >= retention_days]
    daily.detach(expired, f"{daily.path}/_expiring/{uuid.uuid4().hex}")
    _merge_staged_batches(daily, monthly)


def read_all_periods(daily: PartitionedTable, monthly: PartitionedTable) -> DataFrame:
    """Union the daily and monthly tables under a common schema with a ``grain`` column."""
    days = _to_period_schema(daily.read()).select(F.lit("day").alias("grain"), "*")
    return days.union(monthly.read().select(F.lit("month"), *_PERIOD_SCHEMA.names))


def _to_period_schema(cells: DataFrame) -> DataFrame:
    counts = {
        "cells": F.lit(1).cast(LONG),
        "rated_cells": cell_rating().isNotNull().cast(LONG),
    }
    periods = cells.withColumns(
        {"period_start": F.col("event_date"), "avg_rating": cell_rating(), **counts}
    )
    return periods.select(_PERIOD_SCHEMA.names)


def _merge_staged_batches(daily: PartitionedTable, monthly: PartitionedTable) -> None:
    for batch_id in files.list_children(daily.spark, f"{daily.path}/_expiring"):
        staged = dataclasses.replace(daily, path=f"{daily.path}/_expiring/{batch_id}")
        incoming = _to_period_schema(staged.read()).withColumn(
            "period_start", F.trunc("period_start", "month")
        )
        existing = monthly.read(monthly.slices_of(incoming))
        if existing.filter(F.col("last_lot") == batch_id).isEmpty():
            monthly.replace(
                _aggregate_periods(
                    existing.drop("last_lot").union(incoming)
                ).withColumn("last_lot", F.lit(batch_id))
            )
        files.move(daily.spark, staged.path, daily.retirement_folder())


def _aggregate_periods(periods: DataFrame) -> DataFrame:
    sums = [
        F.sum(field.name).alias(field.name)
        for field in _PERIOD_SCHEMA
        if field.dataType == LONG
    ]
    rating = F.try_divide(
        F.sum(F.col("avg_rating") * F.col("rated_cells")), F.sum("rated_cells")
    )
    return periods.groupBy(*_PERIOD_KEY).agg(*sums, rating.alias("avg_rating"))
