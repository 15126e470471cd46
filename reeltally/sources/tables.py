"""Parquet I/O for the six input tables (each ``NAME.parquet`` in one directory) and write-once outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally import schema
from reeltally.sources import files


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded events."""
    return spark.read.schema(schema.EVENT).parquet(f"{data_dir}/user_events.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages still retained by the topic."""
    return spark.read.schema(schema.MESSAGE).parquet(
        f"{data_dir}/event_messages.parquet"
    )


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored daily metrics."""
    return spark.read.schema(schema.CELL).parquet(f"{data_dir}/stored_metrics.parquet")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ratings submitted through channels other than the player."""
    return spark.read.schema(schema.RATING).parquet(f"{data_dir}/movie_ratings.parquet")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read user accounts, one row per account."""
    return spark.read.schema(schema.ACCOUNT).parquet(
        f"{data_dir}/user_accounts.parquet"
    )


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the movie catalog, one row per movie."""
    return spark.read.schema(schema.MOVIE).parquet(f"{data_dir}/movie_catalog.parquet")


def empty_dataframe(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, built so that Spark can optimise it away."""
    return (
        spark.range(1)
        .filter(F.lit(False))
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema])
    )


def save(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Snappy-compressed Parquet table and read it back. Fails if ``path`` already exists."""
    spark = df.sparkSession
    df.write.options(**options, **files.write_options(spark, path)).parquet(
        path, compression="snappy"
    )
    return spark.read.schema(df.schema).parquet(path)


def save_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Atomically write ``df`` under ``path`` unless an earlier attempt already did, then read the table back."""
    spark = df.sparkSession
    if not files.exists(spark, f"{path}/rows"):
        staging_dir = files.ScratchFolder(spark, f"{path}/_drafts")
        save(df, f"{staging_dir.path}/rows")
        files.move(spark, f"{staging_dir.path}/rows", f"{path}/rows")
        staging_dir.discard()
    return spark.read.schema(df.schema).parquet(f"{path}/rows")
