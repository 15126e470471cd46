"""Test the CLI end to end, from publishing events to generating reports."""

import pytest

from reeltally.cli import main
from reeltally.lake.erasure import Lake
from reeltally.lake.metrics import metrics_table
from tests.builders import at, make_event, events, june_date, collect_rows, write_tables

pytestmark = pytest.mark.usefixtures("two_partitions")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command on the test Spark session, replacing ``@`` with ``tmp_path``."""
    monkeypatch.setattr("reeltally.cli.build_session", lambda *_: spark)
    write_tables(
        tmp_path,
        user_events=[
            make_event("play", at(1)),
            make_event("play", at(2)),
            make_event("stop", at(2)),
        ],
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_publish_stream_and_report(spark, tmp_path, run):
    assert run("publish --events @/user_events.parquet --topic-folder @/topic") == 0
    assert (
        run(
            "stream metrics --topic-folder @/topic --start earliest --table @/metrics --checkpoint @/state"
        )
        == 0
    )
    assert run("report --table @/metrics --output @/report --country US") == 0
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report/cells")), "event_date", "total_views"
    ) == [(june_date(2), 2)]
    assert (
        run("ingest --topic-folder @/topic --table @/accepted --quarantine @/rejected")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == 3


def test_maintenance_commands(spark, tmp_path, run, capsys):
    assert (
        run(
            "backfill --events @/user_events.parquet --table @/metrics --first 2025-06-02 --last 2025-06-02"
        )
        == 0
    )
    assert run("publish --events @/user_events.parquet --topic-folder @/topic") == 0
    assert (
        run(
            "restate --events @/user_events.parquet --table @/metrics --topic-folder @/topic"
        )
        == 0
    )
    assert run("compact --table @/metrics --days 2025-06-02") == 0
    assert run("partitions --table @/metrics") == 0
    assert "2025-06-02" in capsys.readouterr().out
    assert collect_rows(
        metrics_table(spark, str(tmp_path / "metrics")).read(), "total_views"
    ) == [(4,)]


def test_erase_and_expire_commands(spark, tmp_path, run):
    lake = Lake.at(spark, str(tmp_path / "lake"))
    lake.load(
        events(
            spark,
            make_event("play", at(1)),
            make_event("play", at(2)),
            make_event(user_id="gone"),
        ),
        events(spark),
    )
    assert (
        run("erase --lake @/lake --accounts @/user_events.parquet --receipt @/receipt")
        == 0
    )
    assert (
        run("expire --table @/lake/metrics --monthly @/months --retention-days 1") == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "months")), "total_views"
    ) == [(1,)]


def test_connector_versions_match_spark_runtime(spark, monkeypatch):
    def capture_conf_and_abort(_, settings):
        captured_conf.update(settings)
        raise InterruptedError

    captured_conf = {}
    monkeypatch.setattr("reeltally.cli.build_session", capture_conf_and_abort)
    main(
        "--s3-endpoint http://store.example publish --events in --brokers broker.example:9092".split()
    )
    scala_version = spark._jvm.scala.util.Properties.versionNumberString().rpartition(
        "."
    )[0]
    assert captured_conf["spark.jars.packages"].split(",") == [
        f"org.apache.spark:spark-sql-kafka-0-10_{scala_version}:{spark.version}",
        f"org.apache.hadoop:hadoop-aws:{spark._jvm.org.apache.hadoop.util.VersionInfo.getVersion()}",
    ]


def test_runs_predefined_query_by_name(spark, tmp_path, run):
    assert run("query daily_metrics --data @ --output @/result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_stream_failure_is_logged_and_exits_with_status_1(tmp_path, run, caplog):
    (tmp_path / "topic/segment=0").mkdir(parents=True)
    (tmp_path / "topic/segment=0/part.parquet").write_bytes(
        b"made up for the test, and not Parquet"
    )
    assert (
        run(
            "stream metrics --topic-folder @/topic --start earliest --table @/metrics --checkpoint @/state"
        )
        == 1
    )
    assert "stream failed" in caplog.text


def test_daily_run_skips_downstream_stages_after_failure(tmp_path, run):
    command = "daily-run --run-id first --topic-folder @/topic --table @/metrics --checkpoint @/state --output @/reports"
    assert run(f"{command} --events @/absent.parquet") == 1
    assert not (tmp_path / "metrics").exists() and not (tmp_path / "reports").exists()
    assert run(f"{command} --events @/user_events.parquet") == 0
    assert list(tmp_path.glob("reports/first/*/panels"))


@pytest.mark.parametrize(
    "job", ["sessions --lateness 1h", "genre-hours", "metrics --catalog @/movies"]
)
def test_stream_rejects_unsupported_or_missing_job_options(run, job):
    with pytest.raises(SystemExit):
        run(f"stream {job} --topic-folder @/topic --table @/table --checkpoint @/state")
