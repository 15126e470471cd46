"""The scheduled daily pipeline: publish events, update the metrics, write a report and exit."""

import uuid

from pyspark.sql import DataFrame

from reeltally.lake.closing import close_days
from reeltally.lake.metrics import metrics_table
from reeltally.lake.report import Report, write_report
from reeltally.sources.topic import Topic
from reeltally.streaming.metrics import start_metrics
from reeltally.streaming.runner import Run


def run_daily_pipeline(
    events: DataFrame,
    run_id: str,
    topic: Topic,
    metrics_path: str,
    checkpoint: str,
    reports_path: str,
    lateness: str | None = None,
) -> Report:
    """Publish ``events``, update the table at ``metrics_path`` from the topic, and report on its latest day.

    By default all late events are counted and the latest day is still open. With a ``lateness`` such as
    ``"1 hour"``, only closed days are written, state is bounded, and each run writes an audit record; see
    :mod:`reeltally.lake.closing`. A checkpoint must always be used in the same mode.

    A failed stage raises, so later stages do not run. Retries are idempotent: a repeated ``run_id`` is not republished
    and the stream resumes from its checkpoint. Each attempt writes its report to a new directory in ``reports_path``.
    """
    spark = events.sparkSession
    if not events.isEmpty():
        topic.publish_once(events, run_id, checkpoint)
    messages = topic.stream(spark, checkpoint, "earliest")
    table = metrics_table(spark, metrics_path)
    if lateness:
        close_days(messages, run_id, table, checkpoint, lateness)
    else:
        start_metrics(messages, metrics_path, Run(checkpoint)).awaitTermination()
    return write_report(table, f"{reports_path}/{run_id}/{uuid.uuid4().hex}")
