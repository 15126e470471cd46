"""Maven coordinates for the Kafka and S3A connectors, matching the installed Spark version."""

import os
from pathlib import Path

import pyspark

PACKAGES_SETTING = "spark.jars.packages"


def kafka_package() -> str:
    """Return the Kafka connector coordinates for the installed Spark and Scala versions."""
    scala_version, spark_version = _jar_version("spark-core_").split("-", 1)
    return f"org.apache.spark:spark-sql-kafka-0-10_{scala_version}:{spark_version}"


def object_store_package() -> str:
    """Return the S3 connector coordinates for the Hadoop version bundled with Spark."""
    return f"org.apache.hadoop:hadoop-aws:{_jar_version('hadoop-client-api-')}"


def _jar_version(prefix: str) -> str:
    """Parse the version from a bundled JAR's filename, since packages must be configured before the JVM starts."""
    jars_dir = Path(
        os.environ.get("SPARK_HOME") or Path(pyspark.__file__).parent, "jars"
    )
    for jar in jars_dir.glob(f"{prefix}*.jar"):
        return jar.stem.removeprefix(prefix)
    raise FileNotFoundError(
        f"{jars_dir} has no {prefix}*.jar; name the connectors yourself in {PACKAGES_SETTING}"
    )
