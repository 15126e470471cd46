"""Daily metrics rollup. Each row, or *cell*, aggregates one day, movie, country and device."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.clock import utc_day
from reeltally.functions.generators import explode_with_total
from reeltally.functions.measures import cell_measures, rating_weights, total
from reeltally.functions.predicates import all_not_null
from reeltally.schema import CELL_KEY


def daily_metrics(
    events: DataFrame, with_weights: bool = False, extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate views, watch time, rating and watchlist adds per UTC day, movie, country and device.

    Null keys form their own groups. ``with_weights`` adds the columns needed for weighted ratings, and
    ``extra`` supplies additional aggregate expressions.
    """
    measures = cell_measures() + (rating_weights() if with_weights else [])
    return (
        events.withColumn("event_date", utc_day())
        .groupBy(*CELL_KEY)
        .agg(*measures, *extra)
    )


def weighted_ratings(events: DataFrame) -> DataFrame:
    """Compute the weighted mean rating and the unweighted mean of cell means, per country and overall (null country)."""
    metrics = daily_metrics(events.filter(all_not_null("rating")), with_weights=True)
    # Emit the grand total row even when there are no ratings.
    total_row = events.sparkSession.range(1).select(F.lit(None).alias("country"))
    return (
        metrics.withColumn("country", explode_with_total("country"))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("country")
        .agg(
            total("rating_count", "ratings"),
            F.count("avg_rating").alias("rated_cells"),
            F.avg("avg_rating").alias("cell_mean"),
            (F.sum("rating_sum") / F.sum("rating_count")).alias("weighted_mean"),
        )
    )
