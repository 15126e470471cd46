"""Scheduled runs with bounded state, each of which writes an audit record of its message counts.

Micro-batches only add daily partial aggregates to the state. Unlike with Spark's watermark, days close at the end of a
run rather than between batches, so the batching of a backlog never affects which events count as late.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_day
from reeltally.functions.codec import decode_events
from reeltally.functions.measures import cell_measures, headline_figures, rating_weights
from reeltally.lake.metrics import read_latest_day
from reeltally.schema import (
    CELL,
    CELL_KEY,
    DATE,
    DOUBLE,
    TIMESTAMP,
    LONG,
    TEXT,
    extend,
    make_schema,
)
from reeltally.sources.partitioned import PartitionedTable
from reeltally.streaming.runner import Run, start_update_stream

_PARTIAL_CELL_SCHEMA = extend(
    CELL,
    rating_sum=LONG,
    rating_count=LONG,
    events=LONG,
    newest=TIMESTAMP,
    batch_id=LONG,
)
_RUN_SCHEMA = make_schema(
    run_id=TEXT,
    messages=LONG,
    untimed=LONG,
    dropped_late=LONG,
    accepted=LONG,
    open_events=LONG,
    reported_date=DATE,
    total_views=LONG,
    total_hours=DOUBLE,
    avg_rating=DOUBLE,
    watchlist_adds=LONG,
    first_open_day=DATE,
    last_batch=LONG,
    run_number=LONG,
)


def run_history_table(spark: SparkSession, checkpoint: str) -> PartitionedTable:
    """Return the table of completed runs: message counts by outcome, events still in state, and the day reported."""
    return PartitionedTable(spark, f"{checkpoint}/runs", _RUN_SCHEMA, ("run_number",))


def open_days_table(spark: SparkSession, checkpoint: str) -> PartitionedTable:
    """Return the state table of per-batch partial cells. Between runs it contains only open days."""
    return PartitionedTable(
        spark,
        f"{checkpoint}/open_days",
        _PARTIAL_CELL_SCHEMA,
        ("event_date", "batch_id"),
    )


def close_days(
    messages: DataFrame,
    run_id: str,
    table: PartitionedTable,
    checkpoint: str,
    lateness: str,
) -> None:
    """Consume new messages and write each day that ended at least ``lateness`` before the latest event.

    Late events for days closed by an earlier run are dropped. A run that is already in the history is a no-op, and one
    that failed before being recorded is safe to retry.
    """
    history = run_history_table(table.spark, checkpoint)
    state = open_days_table(table.spark, checkpoint)
    history.recover()
    history_aggs = [
        F.count_if(F.col("run_id") == run_id),
        F.count("*"),
        F.max("first_open_day"),
        F.max("last_batch"),
    ]
    already_recorded, run_count, prev_watermark, last_batch = (
        history.read().agg(*history_aggs).first()
    )
    if already_recorded:
        return
    last_batch = -1 if last_batch is None else last_batch

    def write_batch_state(events: DataFrame, batch_id: int) -> None:
        state.replace(
            _aggregate_partial_cells(table.as_stored(events)).withColumn(
                "batch_id", F.lit(batch_id)
            )
        )

    start_update_stream(
        decode_events(messages), table, write_batch_state, Run(f"{checkpoint}/closing")
    ).awaitTermination()

    days = _collect_day_totals(state.read(), last_batch, lateness)
    non_null_days = [day for day in days if day.event_date]
    accepted_days = [
        day
        for day in non_null_days
        if day.event_date >= (prev_watermark or day.event_date)
    ]
    watermark = max(
        filter(None, [prev_watermark, *(day.closes_before for day in non_null_days)]),
        default=None,
    )
    open_days = [day for day in accepted_days if day.event_date >= watermark]
    if days_to_close := [
        str(day.event_date) for day in accepted_days if day.event_date < watermark
    ]:
        table.replace(_merge_partial_cells(state.read(days_to_close)))

    counts = {
        "messages": _count_new_events(days),
        "untimed": _count_new_events(days) - _count_new_events(non_null_days),
        "dropped_late": _count_new_events(non_null_days)
        - _count_new_events(accepted_days),
        "accepted": _count_new_events(accepted_days),
        "open_events": sum(day.held for day in open_days),
        "last_batch": max([last_batch, *(day.last_batch for day in days)]),
    }
    run_record = counts | {
        "run_id": run_id,
        "run_number": run_count + 1,
        "first_open_day": watermark,
    }
    history.replace(
        _get_latest_day_kpis(table).withColumns(
            {k: F.lit(v).cast(_RUN_SCHEMA[k].dataType) for k, v in run_record.items()}
        )
    )
    state.detach(set(state.slices()) - {str(day.event_date) for day in open_days})


def _aggregate_partial_cells(events: DataFrame) -> DataFrame:
    measures = [
        *cell_measures(),
        *rating_weights(),
        F.count("*").alias("events"),
        F.max("timestamp").alias("newest"),
    ]
    return events.withColumn("event_date", utc_day()).groupBy(*CELL_KEY).agg(*measures)


def _merge_partial_cells(partial_cells: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("total_views", "total_duration", "watchlist_count")
    ]
    rating = F.try_divide(F.sum("rating_sum"), F.sum("rating_count"))
    return partial_cells.groupBy(*CELL_KEY).agg(*sums, rating.alias("avg_rating"))


def _collect_day_totals(
    partial_cells: DataFrame, last_batch: int, lateness: str
) -> list[Row]:
    """Collect one row per day with its event count in state (``held``), its event count after ``last_batch``
    (``arrived``), and the watermark date implied by its latest event (``closes_before``).
    """
    lateness_micros = F.unix_micros(
        F.timestamp_micros(F.lit(0)) + F.lit(lateness).cast("interval")
    )
    totals = partial_cells.groupBy("event_date").agg(
        F.sum("events").alias("held"),
        F.sum(
            F.when(F.col("batch_id") > last_batch, F.col("events")).otherwise(0)
        ).alias("arrived"),
        F.max("batch_id").alias("last_batch"),
        utc_day(
            F.timestamp_micros(F.unix_micros(F.max("newest")) - lateness_micros)
        ).alias("closes_before"),
    )
    return totals.collect()


def _count_new_events(days: list[Row]) -> int:
    return sum(day.arrived for day in days)


def _get_latest_day_kpis(table: PartitionedTable) -> DataFrame:
    """Return one row with the latest day and its KPIs, all null if the table has no dated cells."""
    kpis = [F.when(F.count("*") > 0, kpi) for kpi in headline_figures()]
    summary = read_latest_day(table).agg(F.max("event_date"), *kpis)
    return summary.toDF(
        "reported_date", "total_views", "total_hours", "avg_rating", "watchlist_adds"
    )
