"""Helpers to build a Spark session and to read or temporarily override its configuration.

Results do not depend on these settings: every job also runs on a caller-provided session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Also the minimum scan split size. The default 4 MiB takes seconds to decode while other cores sit idle.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each streaming query clones the session on start. Disabling isolation lets the clones share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("reeltally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a fixed-size shuffle: the configured value, or one per core if unset.

    A cluster's executors may not all have registered yet, so there the fallback is at least Spark's default.
    """
    min_partitions = (
        1 if is_local_mode(spark) else int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or max(spark.sparkContext.defaultParallelism, min_partitions)
    )


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session with ``settings`` applied, leaving concurrent jobs unaffected.

    Derived DataFrames inherit the cloned session. A join or union uses the session of its left side.
    """
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in settings}
    # Skip settings that already match, so that overlapping blocks in two threads do not leak overrides.
    to_restore = {
        key: value for key, value in current.items() if value != settings[key]
    }
    try:
        for key in to_restore:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in to_restore.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
