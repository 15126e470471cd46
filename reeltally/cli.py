"""Run the jobs from a shell or a scheduler. A job that fails is logged and ends with status 1."""

import datetime as dt
import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally import schema
from reeltally.analytics.dashboard import ALL_OPTION
from reeltally.functions.codec import decode_events
from reeltally.lake import erasure, ingest, metrics, retention
from reeltally.lake.daily_run import run_daily_pipeline
from reeltally.lake.report import write_report
from reeltally.plans.directory import all_queries
from reeltally.session import build_session
from reeltally.sources import connectors, tables
from reeltally.sources.object_store import object_store_settings
from reeltally.sources.topic import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from reeltally.streaming import delivery, serving, sessions, visits
from reeltally.streaming.metrics import start_closed_days, start_metrics
from reeltally.streaming.runner import Run

log = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "metrics": start_metrics,
    "closed-days": start_closed_days,
    "tail": delivery.start_tail,
    "dedupe": delivery.start_dedupe,
    "sessions": sessions.start_sessions,
    "ratings-after-play": sessions.start_ratings_after_play,
    "visits": lambda messages, path, run: visits.start_visits(
        decode_events(messages), path, run
    ),
    "live-metrics": serving.start_live_metrics,
    "genre-hours": serving.start_genre_hours,
    "trending": serving.start_trending,
    "continue-watching": serving.start_continue_watching,
}
_PATH_OPTION_HELP = {
    "events": "Parquet table of typed events",
    "table": "root of the partitioned table",
    "checkpoint": "folder in which the stream keeps its progress",
    "output": "folder to write into",
    "quarantine": "root of the table of rejected messages",
    "monthly": "root of the table of expired months",
    "lake": "folder that holds the events, ratings and metrics tables",
    "accounts": "Parquet table of the accounts whose users stay",
    "receipt": "folder for this erasure's counts; name the same one to resume it",
    "data": "folder that holds the input tables",
}
_MAX_DISPLAY_ROWS = 50


def _create_topic(args: Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(
            args.brokers,
            args.topic,
            args.partitions,
            batch_messages=args.batch_messages,
        )
    return FolderTopic(args.topic_folder, args.partitions, args.batch_bytes)


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schema.EVENT).parquet(args.events)


def _save_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        tables.save(result, output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish typed events to the topic."""
    _create_topic(args).publish(_read_events(spark, args))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the topic."""
    catalog = (
        spark.read.schema(schema.MOVIE).parquet(args.catalog) if args.catalog else None
    )
    options = {
        name: value
        for name, value in (("lateness", args.lateness), ("catalog", catalog))
        if value
    }
    messages = _create_topic(args).stream(spark, args.checkpoint, args.start)
    query = _STREAMING_JOBS[args.job](
        messages, path=args.table, run=Run(args.checkpoint, args.interval), **options
    )
    query.awaitTermination()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard's tables for the newest day of the metrics table."""
    write_report(
        metrics.metrics_table(spark, args.table), args.output, args.country, args.device
    )


def _daily_run(spark: SparkSession, args: Namespace) -> None:
    """Publish events, bring the metrics table up to date and report, in that order."""
    run_daily_pipeline(
        _read_events(spark, args),
        args.run_id,
        _create_topic(args),
        args.table,
        args.checkpoint,
        args.output,
        args.lateness,
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a range of days of the metrics table from archived events."""
    metrics.backfill(
        _read_events(spark, args),
        metrics.metrics_table(spark, args.table),
        args.first,
        args.last,
    )


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Recompute the published days that the topic's late messages belong to."""
    table = metrics.metrics_table(spark, args.table)
    metrics.restate_late_days(
        _read_events(spark, args), _create_topic(args).read(spark), table
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the metrics table and drop exact copies."""
    metrics.compact(metrics.metrics_table(spark, args.table), args.days)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Fold the days that are past their retention into the monthly table."""
    monthly = retention.monthly_table(spark, args.monthly)
    retention.expire_old_days(
        metrics.metrics_table(spark, args.table), monthly, args.retention_days
    )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the users who have no account from the lake, and correct its metrics."""
    accounts = spark.read.parquet(args.accounts)
    _save_or_show(
        erasure.erase_unlisted_users(
            erasure.Lake.at(spark, args.lake), accounts, args.receipt
        ),
        args.output,
    )


def _partitions(spark: SparkSession, args: Namespace) -> None:
    """List the partitions of the metrics table."""
    listed = metrics.list_partitions(metrics.metrics_table(spark, args.table))
    _save_or_show(
        listed.orderBy(*metrics.PARTITION_COLUMNS, ascending=False), args.output
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Store the topic's valid events by day, and quarantine the other messages."""
    accepted = ingest.accepted_table(spark, args.table)
    quarantine = ingest.quarantine_table(spark, args.quarantine)
    ingest.ingest(_create_topic(args).read(spark), accepted, quarantine)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _save_or_show(all_queries()[args.name](spark, args.data), args.output)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _add_topic_options(command: ArgumentParser) -> None:
    place = command.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka bootstrap servers")
    place.add_argument("--topic-folder", help="folder that stands in for the topic")
    command.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="name of the Kafka topic"
    )
    command.add_argument(
        "--partitions",
        type=int,
        default=DEFAULT_PARTITIONS,
        help="partitions of the topic",
    )
    command.add_argument(
        "--batch-messages",
        type=int,
        help="most messages that a stream takes from Kafka at once",
    )
    command.add_argument(
        "--batch-bytes",
        type=int,
        help="most bytes that a stream takes from the folder at once",
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reeltally", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    parser.add_argument(
        "--s3-endpoint",
        help="object store behind s3a:// paths; keys come from the environment",
    )
    parser.add_argument("--s3-path-style", action=BooleanOptionalAction, default=True)
    parser.add_argument("--s3-ssl", action=BooleanOptionalAction, default=True)
    commands = parser.add_subparsers(dest="command", required=True)

    def add(action: Callable, *paths: str, on_topic: bool = False) -> ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for path in paths:
            command.add_argument(
                f"--{path}", required=True, help=_PATH_OPTION_HELP[path]
            )
        if on_topic:
            _add_topic_options(command)
        return command

    add(_publish, "events", on_topic=True)

    stream = add(_stream, "table", "checkpoint", on_topic=True)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="where to first attach",
    )
    stream.add_argument(
        "--interval",
        help="keep running, with a batch this often; else catch up and end",
    )
    stream.add_argument(
        "--lateness", help="drop events later than this, which bounds the state"
    )
    stream.add_argument("--catalog", help="Parquet table of movies, for genre-hours")

    report = add(_report, "table", "output")
    report.add_argument("--country", default=ALL_OPTION)
    report.add_argument("--device", default=ALL_OPTION)

    daily = add(_daily_run, "events", "table", "checkpoint", "output", on_topic=True)
    daily.add_argument(
        "--run-id",
        required=True,
        help="names these events, so that a rerun does not resend them",
    )
    daily.add_argument(
        "--lateness",
        help="write only days that ended this long ago, which bounds the state",
    )

    backfill = add(_backfill, "events", "table")
    backfill.add_argument("--first", type=dt.date.fromisoformat, required=True)
    backfill.add_argument("--last", type=dt.date.fromisoformat, required=True)

    add(_restate, "events", "table", on_topic=True)
    add(_compact, "table").add_argument(
        "--days", type=dt.date.fromisoformat, nargs="+", help="default: all"
    )
    add(_partitions, "table").add_argument(
        "--output", help="write the list here instead of showing its start"
    )
    add(_expire, "table", "monthly").add_argument(
        "--retention-days", type=int, default=retention.RETENTION_DAYS
    )
    add(_erase, "lake", "accounts", "receipt").add_argument(
        "--output", help="write the receipt per day here"
    )
    add(_ingest, "table", "quarantine", on_topic=True)

    query = add(_query, "data")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output", help="write the result here instead of showing its start"
    )
    return parser


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream":
        taken = inspect.signature(_STREAMING_JOBS[args.job]).parameters
        if args.lateness and "lateness" not in taken:
            parser.error(
                f"{args.job} never drops late events, so it takes no --lateness"
            )
        if bool(args.catalog) != ("catalog" in taken):
            parser.error("--catalog goes with genre-hours, and only with it")
    return args


def _build_spark_conf(args: Namespace) -> dict[str, str]:
    """The connectors and store that the command needs. Whatever ``--conf`` sets takes precedence."""
    given = dict(args.conf)
    settings = (
        object_store_settings(args.s3_endpoint, args.s3_path_style, args.s3_ssl)
        if args.s3_endpoint
        else {}
    )
    brokers = getattr(args, "brokers", None)
    needs = {
        connectors.kafka_package: brokers,
        connectors.object_store_package: args.s3_endpoint,
    }
    if any(needs.values()) and connectors.PACKAGES_SETTING not in given:
        settings[connectors.PACKAGES_SETTING] = ",".join(
            package() for package, needed in needs.items() if needed
        )
    return settings | given


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.action(build_session(args.master, _build_spark_conf(args)), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
