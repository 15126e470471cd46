"""Broadcast helper for joining results back to the document texts, which are expensive to shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES_CONF_KEY = "spark.reeltally.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64


def broadcast_if_small(
    materialized_df: DataFrame, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within the session's limit.

    A larger DataFrame is returned unchanged, to be shuffled.
    """
    max_bytes = int(
        materialized_df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    estimated_bytes = (
        materialized_df.agg(F.sum(F.lit(_ROW_BYTES) + extra_row_bytes)).first()[0] or 0
    )
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= max_bytes
        else materialized_df
    )
