"""Build small configuration DataFrames from literals, so reading them needs no Python worker."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small number of ``rows``, with ``schema`` given as ``name: type, ...``."""
    structs = F.array(
        *[F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )
