"""Deduplication of ratings per user and movie."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.predicates import all_not_null, in_domain
from reeltally.schema import VIEWING_KEY


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid ``rating`` and its ``rated_at`` per user and movie. Ties go to the highest rating."""
    latest = F.max(F.struct("timestamp", "rating"))
    return (
        ratings.filter(all_not_null(*VIEWING_KEY, "timestamp") & in_domain("rating"))
        .groupBy(*VIEWING_KEY)
        .agg(latest["rating"].alias("rating"), latest["timestamp"].alias("rated_at"))
    )
